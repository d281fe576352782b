"""End-to-end housing report: one long table of (section, item, metric, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import charts, cleaning, clustering, correlation, metrics, pca
from tabulon.plans.common import HOUSING_FEATURES, read_table

REPORT_SCHEMA = "section string, item string, metric string, value double"


def _rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(s, i, m, None if v is None else float(v)) for s, i, m, v in rows], REPORT_SCHEMA)


def housing_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts, cleaning effect, chart statistics, clustering, PCA and correlation
    ranking of the housing table, every step over the whole table."""
    df = read_table(spark, data_dir, "housing_blocks")
    parts = []
    miss = cleaning.missing_report(df)
    parts.append(miss.select(F.lit("missing").alias("section"), F.col("column_name").alias("item"), F.lit("missing").alias("metric"), F.col("missing").cast("double").alias("value")))
    parts.append(cleaning.outlier_report(df, HOUSING_FEATURES).select(
        F.lit("cleaning").alias("section"), F.col("method").alias("item"), F.lit("removed").alias("metric"), F.col("removed").cast("double").alias("value")))
    hist = charts.histogram(df, "median_house_value")
    parts.append(hist.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("chart").alias("section"), F.lit("median_house_value").alias("item"), F.lit("histogram_bins").alias("metric"), "value"))
    box = charts.box(df, ["median_income", "housing_median_age"])
    for m in ["median", "outlier_count"]:
        parts.append(box.select(F.lit("chart").alias("section"), F.col("label").alias("item"), F.lit(f"box_{m}").alias("metric"), F.col(m).cast("double").alias("value")))
    parts.append(charts.bar_mean(df, "ocean_proximity", "median_house_value").select(
        F.lit("chart").alias("section"), F.col("label").alias("item"), F.lit("mean_house_value").alias("metric"), F.col("value")))
    km = clustering.kmeans(df, ["longitude", "latitude"], k=3, n_init=3, keep=["block_id", "longitude", "latitude"])
    zc = ["z_longitude", "z_latitude"]
    parts.append(_rows(spark, [
        ("kmeans", "longitude,latitude", "inertia", km.inertia),
        ("kmeans", "longitude,latitude", "silhouette_sq", metrics.silhouette_sq(km.labelled, zc, "cluster")),
        ("kmeans", "longitude,latitude", "calinski_harabasz", metrics.calinski_harabasz(km.labelled, zc, "cluster")),
        ("kmeans", "longitude,latitude", "davies_bouldin", metrics.davies_bouldin(km.labelled, zc, "cluster")),
    ]))
    res = pca.fit_pca(df, HOUSING_FEATURES[:-1], 2)
    parts.append(_rows(spark, [("pca", f"PC{i + 1}", "explained_variance_ratio", r) for i, r in enumerate(res.explained_variance_ratio)]))
    rank = correlation.corr_rank(df, HOUSING_FEATURES, "median_house_value")
    parts.append(rank.select(F.lit("correlation").alias("section"), F.col("feature").alias("item"), F.lit("r").alias("metric"), F.col("r").alias("value")))
    parts.append(df.agg(F.count_if(F.col("median_house_value") >= 500000).cast("double").alias("value")).select(
        F.lit("data").alias("section"), F.lit("median_house_value").alias("item"), F.lit("censored_rows").alias("metric"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
