"""Whitening vectors with distributed block matrices.

The different vectors of a table, less their mean, are the rows of a matrix cut into blocks. The
matrix times its own transpose is the scatter of the components; its eigenvectors, each
over the root of its eigenvalue, whiten. Their matrix is only as large as a vector is
wide, so it is found on the driver, and one more block multiplication projects all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabulon.llm.columns import saved
from tabulon.llm.vectors import is_finite, matrix, whole

#: Numbers in one block of the matrix, and blocks of rows whose products one task adds up.
BLOCK, RUN = 1 << 18, 8
#: Directions with less than this share of the largest variance count as constant.
FLAT = 1e-12

_RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` saved, with their positions from 0 in a column ``at``."""
    rows = saved(rows.withColumn("mark", F.monotonically_increasing_id()))
    part, inside = F.shiftrightunsigned("mark", 33), F.col("mark").bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))  # a row per partition
    return rows.join(F.broadcast(starts), part == F.col("part")).withColumn("at", F.col("before") + inside).drop("mark", "part", "before")


def _deviation(n: int, sums: list[int]):
    """The sum of ``(n * x - sum) ** 2`` over the components of each vector; null beyond 38 digits."""
    most = max(map(abs, sums), default=0)

    @F.arrow_udf("string")
    def of(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors, len(sums))
        bound = n * float(np.abs(x.astype(float)).max(initial=0)) + most
        if len(sums) * bound * bound < 2.0**62:
            return pa.array(((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1)).cast(pa.string())
        exact = (sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist())
        return pa.array([str(e) if e < 10**38 else None for e in exact], pa.string())

    return of


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """The ``components`` leading whitened components of each vector, a row for each.

    Vector components x count as floor(scale * x). Each different vector counts once in means and variances,
    however many rows hold it. Vectors that are null or hold a null or non-finite component give no row; a component
    missing at the end counts as 0. Repeated rows are returned each time, null keys stay null. Directions
    without variance are left out, so a table of equal vectors gives no rows, like an empty one.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (different vectors), ``deviation`` (squared
    distance from the mean times n squared, a whole number), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error`` (how far the covariance of the result is from the identity).
    """
    spark = df.sparkSession
    rows = df.where(is_finite(vector)).select(F.col(key).alias("key"), whole(vector, scale).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    none = spark.createDataFrame([], f"key {df.schema[key].dataType.simpleString()}, {_RESULT}").withColumnRenamed("key", key)
    if not width:
        return none
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    fit = _numbered(rows.select("x").distinct())
    total = fit.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
    sums = sorted((r["pos"], r["n"], int(r["sum"])) for r in total.collect())  # a row per component
    n, sums = sums[0][1], [s for _, _, s in sums]

    means = F.array(*[F.lit(s / n) for s in sums])
    centred = fit.select("at", array_to_vector(F.zip_with("x", means, lambda x, mean: x.cast("double") - mean)).alias("row"))
    height = max(1, BLOCK // width)
    # both products read the blocks several times; on disk they take no memory from the tasks
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "row"), n, width).toBlockMatrix(height, width).persist(StorageLevel.DISK_ONLY)
    scatter = _product(blocks.transpose(), blocks, runs=-(-n // (height * RUN))).toLocalMatrix().toArray()

    variances, directions = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    kept = int(np.count_nonzero(variances > FLAT * variances[0])) if variances[0] > 0 else 0
    if not kept:
        _drop(blocks)
        return none
    whitening = directions[:, :kept] / np.sqrt(variances[:kept])
    local = Matrices.dense(width, kept, whitening.ravel(order="F").tolist())
    projected = _rows(_product(blocks, BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, kept)))
    projected = saved(projected)
    _drop(blocks)

    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    found = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))

    share = F.array(*[F.lit(float(v / (np.trace(scatter) / n))) for v in variances[:kept]])
    known = fit.join(projected, "at").select("x", "whitened", _deviation(n, sums)("x").cast("decimal(38,0)").alias("deviation"))
    out = rows.join(known, "x").select("key", "deviation", F.posexplode("whitened").alias("pos", "value"))
    return out.select(
        F.col("key").alias(key), (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), share[F.col("pos")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def _product(left: BlockMatrix, right: BlockMatrix, runs: int = 1) -> BlockMatrix:
    """``left`` times ``right``; the blocks that are summed into one are dealt over ``runs`` tasks."""
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, runs)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def _drop(blocks: BlockMatrix) -> None:
    """Frees what ``persist`` keeps of a block matrix, for which PySpark's wrapper has no method."""
    blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)


def _rows(blocks: BlockMatrix) -> DataFrame:
    """The rows of a block matrix: ``at`` and ``whitened``, an array."""
    rows = callMLlibFunc("getIndexedRows", blocks.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))
