"""One-call chart preparation and analysis, dispatched by name.

``prepare_chart`` and ``analyze`` are the service-level entry points: they validate the
request before any Spark job runs (ValueError for unknown types, methods or columns) and
return DataFrames, never collected rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import is_numeric_type, numeric_columns, require_columns
from tabulon.operators import charts, clustering, correlation, metrics, pca

CHART_TYPES = ("histogram", "scatter", "line", "box", "bar", "pie", "heatmap", "scatter_matrix")
METHODS = ("kmeans", "dbscan", "agglomerative", "pca")


def prepare_chart(
    df: DataFrame,
    chart_type: str,
    x: str | None = None,
    y: str | None = None,
    color: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Chart-ready DataFrame for one chart type (see :mod:`tabulon.operators.charts`)."""
    if chart_type not in CHART_TYPES:
        raise ValueError(f"unknown chart type: {chart_type!r}; expected one of {', '.join(CHART_TYPES)}")
    if chart_type in ("histogram", "bar", "pie", "scatter", "line") and not x:
        raise ValueError(f"{chart_type} needs an x column")
    if chart_type in ("scatter", "line") and not y:
        raise ValueError(f"{chart_type} needs a y column")
    if chart_type == "histogram":
        return charts.histogram(df, x)
    if chart_type == "scatter":
        return charts.scatter(df, x, y, color)
    if chart_type == "line":
        return charts.line(df, x, y)
    if chart_type == "bar":
        return charts.bar_mean(df, x, y) if y else charts.bar_count(df, x)
    if chart_type == "pie":
        return charts.pie(df, x)
    if chart_type == "box":
        require_columns(df, columns or [])
        numbers = [c for c in numeric_columns(df) if not columns or c in columns]
        if not numbers:
            raise ValueError("at least 1 numeric column is needed")
        return charts.box(df, numbers)
    cols = analysis_columns(df, columns or [], include_bool=True)
    if chart_type == "heatmap":
        return correlation.heatmap(df, cols)
    return charts.scatter_matrix(df, cols, color)


def analysis_columns(df: DataFrame, columns: list[str], include_bool: bool = False) -> list[str]:
    """Requested columns that exist (ValueError naming missing ones), numeric ones kept;
    an empty request means every numeric column; fewer than 2 numeric is a ValueError."""
    if columns:
        require_columns(df, columns)
        chosen = [c for c in columns if is_numeric_type(df.schema[c].dataType, include_bool)]
    else:
        chosen = numeric_columns(df, include_bool)
    if len(chosen) < 2:
        raise ValueError("at least 2 numeric columns are needed")
    return chosen


def pick_plot_columns(available: list[str], x: str | None, y: str | None) -> tuple[str, str]:
    """The requested plot axes when available, else the first and second columns."""
    px = x if x in available else available[0]
    py = y if y in available and y != px else next(c for c in available if c != px)
    return px, py


@dataclass
class AnalysisResult:
    method: str
    labelled: DataFrame
    chart: DataFrame
    summary: DataFrame | None
    metrics: dict = field(default_factory=dict)
    inertia: float | None = None
    extra: dict = field(default_factory=dict)


def analyze(
    df: DataFrame,
    method: str,
    columns: list[str] | None = None,
    params: dict | None = None,
    plot_x: str | None = None,
    plot_y: str | None = None,
    n_clusters: int | None = None,
) -> AnalysisResult:
    """Cluster or project the rows: labelled rows, a chart frame, a summary and metrics.

    ``n_clusters`` at top level is accepted for older callers; the one in ``params`` wins.
    Metrics are the squared-distance silhouette, Calinski-Harabasz and Davies-Bouldin on
    the standardised features, absent when their guards fail.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method: {method!r}; expected one of {', '.join(METHODS)}")
    cols = analysis_columns(df, columns or [])
    p = dict(params or {})
    if n_clusters is not None:
        p.setdefault("n_clusters", n_clusters)
    zcols = ["z_" + c for c in cols]

    def quality(labelled):
        return metrics.linear_quality(labelled, zcols, "cluster")

    if method == "pca":
        res = pca.fit_pca(df, cols, int(p.get("n_components", 2)))
        names = [f"PC{i + 1}" for i in range(len(res.components))]
        scores = pca.project(res, list(df.columns), prefix="PC")
        px, py = pick_plot_columns(names, plot_x, plot_y)
        chart = scores.select(F.col(px).alias("x"), F.col(py).alias("y"))
        return AnalysisResult(method, scores, chart, None, {"explained_variance_ratio": res.explained_variance_ratio})
    if method == "kmeans":
        k = int(p.get("n_clusters", 3))
        res = clustering.kmeans(df, cols, k=k, n_init=int(p.get("n_init", 10)), seed=int(p.get("random_state", 42)), keep=list(df.columns))
        labelled, inertia, extra = res.labelled, res.inertia, {"centers_z": res.centers_z, "centers": clustering.cluster_means(res.labelled, "cluster", cols, prefix="center_")}
    elif method == "dbscan":
        id_col = p.get("id_column") or "_row"
        source = df if id_col in df.columns else df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
        labelled = clustering.dbscan(source, cols, id_col, float(p.get("eps", 0.5)), int(p.get("min_samples", 5)))
        inertia, extra = None, {}
    else:
        labelled = clustering.ward(df, cols, k=int(p.get("n_clusters", 3)), keep=list(df.columns))
        inertia, extra = None, {}
    px, py = pick_plot_columns(cols, plot_x, plot_y)
    chart = labelled.select(F.col(px).cast("double").alias("x"), F.col(py).cast("double").alias("y"), F.col("cluster").cast("int"))
    summary = clustering.cluster_means(labelled, "cluster", cols)
    q = quality(labelled)
    if method == "dbscan":
        counts = labelled.agg(
            F.countDistinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("k"), F.count_if(F.col("cluster") == -1).alias("noise")
        ).first()
        q.update({"n_clusters": counts["k"], "noise_points": counts["noise"]})
    return AnalysisResult(method, labelled, chart, summary, q, inertia, extra)
