"""Registry and history tables: latest row per key, pages, per-key pages, JSON flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``key`` (an upsert log read as a table).

    Planned as one hash aggregate ``max_by(row, (order...))`` with a map-side partial step, so
    a session re-registered millions of times is reduced inside each task before the shuffle
    (a ``row_number`` window would sort every version of a hot key in one task).
    """
    others = [c for c in df.columns]
    best = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_r")
    )
    return best.select("_r.*")


def current_registry(uploads: DataFrame) -> DataFrame:
    """Current registry row per session: latest ``upload_time``, ties to the larger ``upload_id``."""
    return latest_per_key(uploads, "session_id", ["upload_time", "upload_id"]).select(*uploads.columns)


def top_page(df: DataFrame, order: list[Column], n: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` in ``order`` with a 1-based ``pos``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (top n per task, then a merge of
    n rows per task), so a page never sorts the table.
    """
    top = df.orderBy(*order).limit(offset + n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("pos"), *df.columns).where(F.col("pos") > offset)


def page_per_key(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows per ``key`` in ``order`` with ``pos``.

    Spark 3.5+ plans ``row_number() <= n`` as a WindowGroupLimit below the shuffle, so each
    task keeps at most n rows per key before the exchange; a hot key sends n rows per task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n).withColumn("pos", F.col("pos").cast("int"))


def _json_field(v: Column, path: str, kind: str) -> Column:
    """Typed value of a JSON key from a parsed variant; NULL when absent, null or mistyped."""
    item = F.try_variant_get(v, path, "variant")
    t = F.schema_of_variant(item)
    number = t.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    if kind == "double":
        return F.when(number, F.try_variant_get(v, path, "double"))
    if kind == "bigint":
        as_long = F.try_variant_get(v, path, "bigint")
        as_dbl = F.try_variant_get(v, path, "double")
        integral = number & as_long.isNotNull() & (as_long.cast("double") == as_dbl)
        return F.when(integral, as_long)
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(v, path, "string"))
    if kind == "array<double>":
        is_arr = t.startswith("ARRAY")
        arr = F.try_variant_get(v, path, "array<variant>")
        ok = F.forall(arr, lambda e: F.schema_of_variant(e).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"))
        return F.when(is_arr & ok, F.try_variant_get(v, path, "array<double>"))
    raise ValueError(kind)


def json_key(name: str) -> str:
    """A variant path selecting one top-level key exactly (any characters)."""
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def json_object(text: str) -> Column:
    """The JSON object in a text column as a variant; NULL when it does not parse or is no object."""
    parsed = F.try_parse_json(F.col(text))
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def json_fields(parsed: str, fields: dict[str, tuple[str, str]]) -> list[Column]:
    """Typed columns of a variant column; ``fields`` maps an output name to its key and type."""
    return [_json_field(F.col(parsed), json_key(key), kind).alias(out) for out, (key, kind) in fields.items()]


ANALYSIS_PARAM_FIELDS = {
    "n_clusters": ("n_clusters", "bigint"),
    "eps": ("eps", "double"),
    "min_samples": ("min_samples", "bigint"),
    "n_components": ("n_components", "bigint"),
}
ANALYSIS_METRIC_FIELDS = {
    "silhouette_score": ("silhouette_score", "double"),
    "calinski_harabasz_score": ("calinski_harabasz_score", "double"),
    "davies_bouldin_score": ("davies_bouldin_score", "double"),
    "noise_points": ("noise_points", "bigint"),
    "metric_n_clusters": ("n_clusters", "bigint"),
    "explained_variance_ratio": ("explained_variance_ratio", "array<double>"),
}


def flatten_analysis_runs(runs: DataFrame) -> DataFrame:
    """Typed parameter and metric columns of every analysis run."""
    keep = ["run_id", "session_id", "method", "created_at", "inertia"]
    # a projection of its own, so that each text is parsed once
    parsed = runs.select(*keep, json_object("params_json").alias("_params"), json_object("metrics_json").alias("_metrics"))
    return parsed.select(*keep, *json_fields("_params", ANALYSIS_PARAM_FIELDS), *json_fields("_metrics", ANALYSIS_METRIC_FIELDS))


def best_runs(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Each dataset with the number of its analysis runs, the last one's time and the run with the best silhouette score.

    Equal scores go to the later run, then to the larger id. Datasets without runs stay.
    """
    scored = flatten_analysis_runs(runs).select("session_id", "run_id", "method", "created_at", F.col("silhouette_score").alias("score"))
    rank = F.when(F.col("score").isNotNull(), F.struct("score", "created_at", "run_id"))
    per_session = scored.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.max("created_at").alias("last_run_at"), F.max_by(F.struct("run_id", "method", "score"), rank).alias("best")
    )
    return datasets.join(per_session, "session_id", "left").select(
        "session_id", "file_name", "row_count", F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"), "last_run_at",
        F.col("best.run_id").alias("best_run_id"), F.col("best.method").alias("best_method"), F.col("best.score").alias("best_silhouette_score"),
    )


def runs_of_session(runs: DataFrame, session_id: str, n: int = 100, offset: int = 0) -> DataFrame:
    """One session's analysis runs, newest first (created_at, then run_id), paged.

    The session filter is pushed to the scan; the page is a top-n per task.
    """
    mine = runs.where(F.col("session_id") == F.lit(session_id))
    return top_page(mine, [F.col("created_at").desc(), F.col("run_id").desc()], n, offset)
