"""Clustering, PCA and quality-metric jobs over the ingested tables.

Fitting jobs append an entry to the analysis history (method, parameters, inertia and
metrics as JSON), as the service does after every analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import col
from tabulon.operators import cleaning, clustering, metrics, pca
from tabulon.plans.common import SUBJECTS, read_table
from tabulon.sources.logs import ServiceLogs

SEGMENT_FEATURES = ["annual_income", "spending_score"]
PCA_FEATURES = [
    "longitude", "latitude", "housing_median_age", "total_rooms", "total_bedrooms", "population", "households", "median_income",
]
GIVEN_CENTERS = [[35.0, 25.0], [65.0, 55.0], [95.0, 80.0]]

_SEG_POINTS_SQL = (
    "SELECT * FROM shoppers WHERE annual_income IS NOT NULL AND NOT isnan(annual_income) AND spending_score IS NOT NULL"
)
STANDARDIZED_SEGMENT_FEATURES_SQL = f"""
WITH p AS ({_SEG_POINTS_SQL}),
s AS (SELECT avg(annual_income) AS ma, stddev_pop(annual_income) AS sa, avg(spending_score) AS ms, stddev_pop(spending_score) AS ss FROM p)
SELECT shopper_id,
  CASE WHEN sa = 0 THEN 0.0 ELSE (annual_income - ma) / sa END AS z_annual_income,
  CASE WHEN ss = 0 THEN 0.0 ELSE (spending_score - ms) / ss END AS z_spending_score
FROM p, s
"""
ASSIGN_GIVEN_CENTERS_SQL = f"""
WITH p AS ({_SEG_POINTS_SQL}),
d AS (SELECT shopper_id,
  (annual_income - 35) * (annual_income - 35) + (spending_score - 25) * (spending_score - 25) AS d0,
  (annual_income - 65) * (annual_income - 65) + (spending_score - 55) * (spending_score - 55) AS d1,
  (annual_income - 95) * (annual_income - 95) + (spending_score - 80) * (spending_score - 80) AS d2 FROM p)
SELECT shopper_id,
  CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster,
  CASE WHEN d0 <= d1 AND d0 <= d2 THEN d0 WHEN d1 <= d2 THEN d1 ELSE d2 END AS dist_sq
FROM d
"""
_GRADE_POINTS_SQL = " AND ".join(f"{s} IS NOT NULL AND NOT isnan({s})" for s in SUBJECTS)
CLASS_SUMMARY_SQL = f"""
SELECT class_name AS cluster, count(*) AS n, avg(chinese) AS mean_chinese, avg(math) AS mean_math, avg(english) AS mean_english
FROM student_scores WHERE {_GRADE_POINTS_SQL} GROUP BY class_name
"""
_GRADE_Z_SQL = f"""
WITH p AS (SELECT * FROM student_scores WHERE {_GRADE_POINTS_SQL}),
mom AS (SELECT avg(chinese) AS mc, stddev_pop(chinese) AS sc, avg(math) AS mm, stddev_pop(math) AS sm,
             avg(english) AS me, stddev_pop(english) AS se FROM p),
z AS (SELECT class_name AS l,
        CASE WHEN sc = 0 THEN 0.0 ELSE (chinese - mc) / sc END AS x1,
        CASE WHEN sm = 0 THEN 0.0 ELSE (math - mm) / sm END AS x2,
        CASE WHEN se = 0 THEN 0.0 ELSE (english - me) / se END AS x3 FROM p, mom)
"""
CALINSKI_HARABASZ_CLASSES_SQL = _GRADE_Z_SQL + """,
g AS (SELECT avg(x1) AS g1, avg(x2) AS g2, avg(x3) AS g3, count(*) AS n, count(DISTINCT l) AS k FROM z),
c AS (SELECT l, count(*) AS nj, avg(x1) AS c1, avg(x2) AS c2, avg(x3) AS c3 FROM z GROUP BY l),
b AS (SELECT sum(nj * ((c1 - g1) ^ 2 + (c2 - g2) ^ 2 + (c3 - g3) ^ 2)) AS bb FROM c, g),
w AS (SELECT sum((x1 - c1) ^ 2 + (x2 - c2) ^ 2 + (x3 - c3) ^ 2) AS ww FROM z JOIN c USING (l))
SELECT CASE WHEN k < 2 OR n <= k THEN NULL WHEN ww = 0 THEN 1.0 ELSE round((bb / (k - 1)) / (ww / (n - k)), 4) END
  AS calinski_harabasz_score FROM g, b, w
"""
DAVIES_BOULDIN_CLASSES_SQL = _GRADE_Z_SQL + """,
g AS (SELECT count(*) AS n, count(DISTINCT l) AS k FROM z),
c AS (SELECT l, avg(x1) AS c1, avg(x2) AS c2, avg(x3) AS c3 FROM z GROUP BY l),
spread AS (SELECT l, avg(sqrt((x1 - c1) ^ 2 + (x2 - c2) ^ 2 + (x3 - c3) ^ 2)) AS sj FROM z JOIN c USING (l) GROUP BY l),
r AS (SELECT a.l, max(CASE WHEN d = 0 THEN 0 ELSE (sa.sj + sb.sj) / d END) AS worst FROM
       (SELECT a.l, b.l AS lb, sqrt((a.c1 - b.c1) ^ 2 + (a.c2 - b.c2) ^ 2 + (a.c3 - b.c3) ^ 2) AS d FROM c a JOIN c b ON a.l <> b.l) a
       JOIN spread sa ON sa.l = a.l JOIN spread sb ON sb.l = a.lb GROUP BY a.l)
SELECT CASE WHEN k < 2 OR n <= k THEN NULL ELSE round(avg(worst), 4) END AS davies_bouldin_score FROM r, g GROUP BY k, n
"""
SILHOUETTE_SQ_CLASSES_SQL = _GRADE_Z_SQL + """,
z2 AS (SELECT row_number() OVER () AS pid, * FROM z),
c AS (SELECT l, count(*) AS nj, avg(x1) AS c1, avg(x2) AS c2, avg(x3) AS c3, avg(x1 * x1 + x2 * x2 + x3 * x3) AS sq FROM z GROUP BY l),
m AS (SELECT z2.pid, z2.l AS own, c.l, c.nj,
        (z2.x1 * z2.x1 + z2.x2 * z2.x2 + z2.x3 * z2.x3) - 2 * (z2.x1 * c.c1 + z2.x2 * c.c2 + z2.x3 * c.c3) + c.sq AS msd
      FROM z2, c),
per AS (SELECT pid, max(CASE WHEN own = l AND nj > 1 THEN msd * nj / (nj - 1) END) AS a,
               min(CASE WHEN own <> l THEN msd END) AS b, max(CASE WHEN own = l THEN nj END) AS na
        FROM m GROUP BY pid),
g AS (SELECT count(*) AS n, count(DISTINCT l) AS k FROM z)
SELECT CASE WHEN k < 2 OR n <= k THEN NULL
            ELSE round(avg(CASE WHEN na <= 1 THEN 0 ELSE coalesce((b - a) / greatest(a, b), 0) END), 4) END AS silhouette_sq
FROM per, g GROUP BY k, n
"""
SILHOUETTE_EUCLIDEAN_CLASSES_SQL = _GRADE_Z_SQL + """,
z2 AS (SELECT row_number() OVER () AS pid, * FROM z),
m AS (SELECT a.pid, a.l AS own, b.l AS other, avg(sqrt((a.x1 - b.x1) ^ 2 + (a.x2 - b.x2) ^ 2 + (a.x3 - b.x3) ^ 2)) AS md
      FROM z2 a JOIN z2 b ON a.pid <> b.pid GROUP BY a.pid, a.l, b.l),
per AS (SELECT pid, max(CASE WHEN own = other THEN md END) AS a, min(CASE WHEN own <> other THEN md END) AS b FROM m GROUP BY pid),
g AS (SELECT count(*) AS n, count(DISTINCT l) AS k FROM z)
SELECT CASE WHEN k < 2 OR n <= k THEN NULL
            ELSE round(avg(CASE WHEN a IS NULL THEN 0 ELSE coalesce((b - a) / greatest(a, b), 0) END), 4) END AS silhouette_score
FROM per, g GROUP BY k, n
"""


def _fit_segments(df: DataFrame, k: int = 3) -> clustering.KMeansResult:
    return clustering.kmeans(df, SEGMENT_FEATURES, k=k, n_init=10, seed=42, keep=["shopper_id", *SEGMENT_FEATURES])


def _segments(spark: SparkSession, df: DataFrame, session: str, k: int = 3) -> clustering.KMeansResult:
    res = _fit_segments(df, k)
    zcols = ["z_" + f for f in SEGMENT_FEATURES]
    quality = metrics.linear_quality(res.labelled, zcols, "cluster")
    ServiceLogs(spark).log_analysis(session, "kmeans", {"n_clusters": k, "columns": SEGMENT_FEATURES}, res.inertia, quality)
    return res


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised income and spending score of every complete customer row."""
    z, _ = clustering.standardize(read_table(spark, data_dir, "shoppers"), SEGMENT_FEATURES, keep=["shopper_id"])
    return z


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 3) customer segments on standardised income and spending score."""
    res = _segments(spark, read_table(spark, data_dir, "shoppers"), "shoppers")
    return res.labelled.select("shopper_id", F.col("annual_income").cast("double"), F.col("spending_score").cast("double"), "cluster")


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means centres in original units, sizes and inertia."""
    res = _fit_segments(read_table(spark, data_dir, "shoppers"))
    means = clustering.cluster_means(res.labelled, "cluster", SEGMENT_FEATURES, prefix="center_")
    return means.select(
        F.col("cluster").cast("int"), F.col("n").alias("size"), "center_annual_income", "center_spending_score",
        F.lit(res.inertia).alias("inertia"),
    )


def compare_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segmentations into 2 to 10 clusters side by side, with inertia and quality scores of each."""
    found = clustering.compare_counts(read_table(spark, data_dir, "shoppers"), SEGMENT_FEATURES, range(2, 11))
    ServiceLogs(spark).log_analyses(
        [("shoppers", "kmeans", {"n_clusters": c.k, "columns": SEGMENT_FEATURES}, c.inertia, c.scores) for c in found]
    )
    rows = [(c.k, label, size, *center, c.inertia, *c.scores.values()) for c in found for label, (size, center) in enumerate(zip(c.sizes, c.centers))]
    return spark.createDataFrame(
        rows,
        "k int, cluster int, size bigint, center_annual_income double, center_spending_score double, inertia double, "
        "silhouette_score double, calinski_harabasz_score double, davies_bouldin_score double",
    )


def assign_to_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of three given centres for every complete customer row."""
    return clustering.assign_to_centers(read_table(spark, data_dir, "shoppers"), SEGMENT_FEATURES, GIVEN_CENTERS, ["shopper_id"])


def _dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "shoppers")
    return clustering.dbscan(df, SEGMENT_FEATURES, "shopper_id", eps=0.5, min_samples=5)


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN (eps 0.5, min_samples 5) labels and core flags of every complete customer row."""
    labelled = _dbscan(spark, data_dir).select("shopper_id", "cluster", "is_core", "annual_income", "spending_score").checkpoint(eager=True)
    summary = labelled.agg(
        F.countDistinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("k"), F.count_if(F.col("cluster") == -1).alias("noise")
    ).first()
    ServiceLogs(spark).log_analysis(
        "shoppers", "dbscan", {"eps": 0.5, "min_samples": 5}, None, {"n_clusters": summary["k"], "noise_points": summary["noise"]}
    )
    return labelled.select("shopper_id", "cluster", "is_core")


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, noise, core and point counts of the customer DBSCAN."""
    return _dbscan(spark, data_dir).agg(
        F.countDistinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).cast("bigint").alias("n_clusters"),
        F.count_if(F.col("cluster") == -1).cast("bigint").alias("noise_points"),
        F.count_if(F.col("is_core")).cast("bigint").alias("core_points"),
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
    )


def dbscan_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean income and score per DBSCAN label, noise included."""
    labelled = _dbscan(spark, data_dir)
    return clustering.cluster_means(labelled, "cluster", SEGMENT_FEATURES).select(
        F.col("cluster").cast("int"), "n", "mean_annual_income", "mean_spending_score"
    )


def agglomerative_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward clustering (k = 3) of housing blocks on standardised location, income and value.

    One row per complete block: block_id, cluster, and the cluster's mean of each feature in
    original units.
    """
    features = ["longitude", "latitude", "median_income", "median_house_value"]
    df = read_table(spark, data_dir, "housing_blocks")
    labelled = clustering.ward(df, features, k=3, keep=["block_id", *features])
    means = clustering.cluster_means(labelled, "cluster", features)
    ServiceLogs(spark).log_analysis("housing_blocks", "agglomerative", {"n_clusters": 3, "columns": features}, None, {})
    return labelled.select("block_id", "cluster").join(means, "cluster").select(
        "block_id", F.col("cluster").cast("int"), "n", *[f"mean_{f}" for f in features]
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores on the first two principal components of the standardised housing features."""
    res = pca.fit_pca(read_table(spark, data_dir, "housing_blocks"), PCA_FEATURES, 2)
    ServiceLogs(spark).log_analysis(
        "housing_blocks", "pca", {"n_components": 2}, None, {"explained_variance_ratio": res.explained_variance_ratio}
    )
    return pca.project(res, ["block_id"])


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained-variance ratio of the first two housing components."""
    return pca.explained_variance(pca.fit_pca(read_table(spark, data_dir, "housing_blocks"), PCA_FEATURES, 2))


def _grade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "student_scores")
    z, _ = clustering.standardize(df, SUBJECTS, keep=["class_name"])
    return z


ZSUBJECTS = ["z_" + s for s in SUBJECTS]


def _one_value(spark: SparkSession, name: str, value: float | None) -> DataFrame:
    return spark.createDataFrame([(value,)], f"{name} double")


def silhouette_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Euclidean silhouette of the class labels on standardised scores."""
    return _one_value(spark, "silhouette_score", metrics.silhouette_euclidean(_grade_points(spark, data_dir), ZSUBJECTS, "class_name"))


def silhouette_sq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-distance silhouette of the class labels on standardised scores."""
    return _one_value(spark, "silhouette_sq", metrics.silhouette_sq(_grade_points(spark, data_dir), ZSUBJECTS, "class_name"))


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz score of the class labels."""
    return _one_value(spark, "calinski_harabasz_score", metrics.calinski_harabasz(_grade_points(spark, data_dir), ZSUBJECTS, "class_name"))


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin score of the class labels."""
    return _one_value(spark, "davies_bouldin_score", metrics.davies_bouldin(_grade_points(spark, data_dir), ZSUBJECTS, "class_name"))


def cluster_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quality metrics of the class labelling in one row."""
    rep = metrics.quality_report(_grade_points(spark, data_dir), ZSUBJECTS, "class_name")
    return spark.createDataFrame(
        [(rep["n_points"], rep["n_labels"], rep["silhouette_score"], rep["calinski_harabasz_score"], rep["davies_bouldin_score"])],
        "n_points bigint, n_labels bigint, silhouette_score double, calinski_harabasz_score double, davies_bouldin_score double",
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean scores per class over complete grade rows."""
    df = clustering.complete_rows(read_table(spark, data_dir, "student_scores"), SUBJECTS)
    return clustering.cluster_means(df, "class_name", SUBJECTS).select(
        F.col("class_name").alias("cluster"), "n", "mean_chinese", "mean_math", "mean_english"
    )


def clean_then_segment_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the customer table, segment it with k-means and profile each segment."""
    cleaned, _ = cleaning.clean(read_table(spark, data_dir, "shoppers"), cleaning.CleanSpec("mean", "iqr", None, True))
    cleaned = cleaned.checkpoint(eager=True)
    res = _segments(spark, cleaned, "shoppers")
    cols = ["annual_income", "spending_score", "age", "purchase_frequency"]
    z = res.scaling
    label, _ = clustering.nearest_center([z.z(i, col(f)) for i, f in enumerate(SEGMENT_FEATURES)], res.centers_z)
    seg = cleaned.withColumn("cluster", label)
    return clustering.cluster_means(seg, "cluster", cols).select(F.col("cluster").cast("int"), "n", *[f"mean_{c}" for c in cols])


def kmeans_cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster-scatter chart data of the k-means segmentation: x = annual income,
    y = spending score (original units), cluster label, one row per clustered customer row."""
    res = clustering.kmeans(read_table(spark, data_dir, "shoppers"), SEGMENT_FEATURES, k=3, n_init=10, seed=42, keep=SEGMENT_FEATURES)
    return res.labelled.select(
        F.col("annual_income").cast("double").alias("x"), F.col("spending_score").cast("double").alias("y"), F.col("cluster").cast("int")
    )
