"""Seeded synthetic customer tables with planted groups, gaps, outliers and duplicates.

Every random value is a hash of (seed, row id, stream), so a row's content does not depend
on partitioning or task order and the table is generated in parallel by ``range``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Planted spending groups: (income mean, income sd, score mean, score sd), share of rows.
GROUPS = [((30.0, 8.0, 25.0, 8.0), 0.3), ((60.0, 10.0, 55.0, 10.0), 0.4), ((95.0, 12.0, 80.0, 8.0), 0.3)]
MEMBERSHIP = [("Bronze", 0.4), ("Silver", 0.3), ("Gold", 0.2), ("Platinum", 0.1)]
AREAS = [("Central", 0.34), ("North", 0.14), ("South", 0.14), ("East", 0.12), ("West", 0.12), ("东区", 0.06), ("Zürich", 0.04), ("Île", 0.04)]


def uniform(seed: int, stream: int, rid: Column) -> Column:
    """Uniform [0, 1) from a 53-bit slice of xxhash64(seed, stream, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), rid)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, stream: int, rid: Column) -> Column:
    """Standard normal by Box-Muller from two hash uniforms."""
    u1 = F.greatest(uniform(seed, stream, rid), F.lit(1e-12))
    u2 = uniform(seed, stream + 1, rid)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def categorical(u: Column, choices: list[tuple[object, float]]) -> Column:
    """Pick by cumulative weights."""
    expr = None
    acc = 0.0
    for value, w in choices[:-1]:
        acc += w
        expr = F.when(u < F.lit(acc), F.lit(value)) if expr is None else expr.when(u < F.lit(acc), F.lit(value))
    return expr.otherwise(F.lit(choices[-1][0]))


def spread(rid: Column, n: int, stream: int) -> Column:
    """A number from 0 to n - 1 for each id from 0 to n - 1, none twice, in scattered order.

    The ids with a number below m are thus exactly m ids, found without sorting.
    """
    if n < 2:
        return rid * 0
    step = int(n * (math.sqrt(stream + 2) % 1)) or 1
    while math.gcd(step, n) != 1:
        step += 1
    # a decimal holds the product of two large ids
    return F.pmod(rid.cast("decimal(19,0)") * F.lit(step).cast("decimal(19,0)") + F.lit(stream).cast("decimal(19,0)"), F.lit(n).cast("decimal(19,0)")).cast("bigint")


def rows_with_copies(spark: SparkSession, n: int, copies: int) -> DataFrame:
    """``n`` rows with an ``id``; ``copies`` of them repeat the id, and so the content, of another row."""
    own = n - copies
    rid = F.col("id")
    return spark.range(n).select(F.when(rid < own, rid).otherwise(spread(rid - own, own, 30)).alias("id"))


def planted_customers(spark: SparkSession, n: int, seed: int = 42, gap_rate: float = 0.025, outlier_rate: float = 0.002, dup_rate: float = 0.01) -> DataFrame:
    """``n`` customers in three planted (income, score) groups; a ``dup_rate`` share of them copies another row."""
    rid = F.col("id")
    g = categorical(uniform(seed, 1, rid), [(i, w) for i, (_, w) in enumerate(GROUPS)])
    base = rows_with_copies(spark, n, int(n * dup_rate)).withColumn("g", g)
    mu_i = categorical(uniform(seed, 1, rid), [(p[0], w) for p, w in GROUPS])
    sd_i = categorical(uniform(seed, 1, rid), [(p[1], w) for p, w in GROUPS])
    mu_s = categorical(uniform(seed, 1, rid), [(p[2], w) for p, w in GROUPS])
    sd_s = categorical(uniform(seed, 1, rid), [(p[3], w) for p, w in GROUPS])
    income = F.round(F.greatest(F.lit(10.0), F.least(F.lit(150.0), mu_i + sd_i * normal(seed, 2, rid))), 2)
    income = F.when(uniform(seed, 4, rid) < F.lit(outlier_rate), F.round(income * 6, 2)).otherwise(income)
    score = F.greatest(F.lit(1), F.least(F.lit(100), F.round(mu_s + sd_s * normal(seed, 5, rid)))).cast("bigint")
    age = F.round(F.greatest(F.lit(18.0), F.least(F.lit(75.0), F.lit(42.0) + F.lit(13.0) * normal(seed, 7, rid))))
    freq = F.greatest(F.lit(1), F.round(F.lit(12.0) + F.lit(4.0) * normal(seed, 9, rid))).cast("bigint")
    freq = F.when(uniform(seed, 11, rid) < F.lit(outlier_rate), F.lit(60).cast("bigint")).otherwise(freq)
    aov = F.round(F.greatest(F.lit(5.0), F.lit(60.0) + F.lit(25.0) * normal(seed, 12, rid)), 2)
    days = F.round(F.greatest(F.lit(0.0), F.lit(40.0) + F.lit(30.0) * normal(seed, 14, rid)), 1)
    return base.select(
        (F.col("id") + 1).alias("shopper_id"),
        F.when(uniform(seed, 16, rid) < F.lit(gap_rate), F.lit(None)).otherwise(age).cast("double").alias("age"),
        income.alias("annual_income"),
        score.alias("spending_score"),
        freq.alias("purchase_frequency"),
        aov.alias("avg_order_value"),
        categorical(uniform(seed, 17, rid), MEMBERSHIP).alias("membership_level"),
        categorical(uniform(seed, 18, rid), AREAS).alias("area"),
        F.when(uniform(seed, 19, rid) < F.lit(gap_rate), F.lit(None)).otherwise(days).cast("double").alias("last_purchase_days"),
    )


#: Class, share of students, mean and deviation of the mathematics score.
CLASSES = [("A", 0.35, 75.0, 8.0), ("B", 0.35, 65.0, 12.0), ("C", 0.3, 70.0, 10.0)]


def planted_grades(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """A grade sheet of ``n`` rows with class differences, a total taken before scores went missing, gaps and outliers.

    One row in 51 copies another. Of the others, exactly 2 % lack the Chinese score, 3 % the mathematics and 2 % the
    English score, 1 % have a mathematics score of 5 and 1 % an attendance of 0.2 (all rounded down).
    """
    copies = n // 51
    m = n - copies
    rid = F.col("id")

    def drawn(mean: Column, deviation: Column, stream: int, low: float, high: float, digits: int) -> Column:
        return F.greatest(F.lit(low), F.least(F.lit(high), F.round(mean + deviation * normal(seed, stream, rid), digits)))

    in_class = uniform(seed, 1, rid)
    mean = categorical(in_class, [(c[2], c[1]) for c in CLASSES])
    deviation = categorical(in_class, [(c[3], c[1]) for c in CLASSES])
    rows = rows_with_copies(spark, n, copies).select(
        "id",
        (rid + 2024001).alias("student_id"),
        F.concat(F.lit("Student "), rid + 1).alias("student_name"),
        categorical(in_class, [(c[0], c[1]) for c in CLASSES]).alias("class_name"),
        categorical(uniform(seed, 2, rid), [("男", 0.5), ("女", 0.5)]).alias("gender"),
        drawn(mean + 2, deviation, 3, 0.0, 100.0, 1).alias("chinese"),
        drawn(mean, deviation, 5, 0.0, 100.0, 1).alias("math"),
        drawn(mean + 1, deviation, 7, 0.0, 100.0, 1).alias("english"),
        drawn(F.lit(0.88), F.lit(0.08), 9, 0.5, 1.0, 2).alias("attendance"),
        drawn(F.lit(6.0), F.lit(2.5), 11, 0.0, 12.0, 1).alias("study_hours"),
        *[spread(rid, m, s).alias(f"_s{s}") for s in range(4)],
    )
    gaps, low = 3 * m // 100, m // 100
    return rows.select(
        "student_id", "student_name", "class_name", "gender",
        F.when(F.col("_s0") >= m // 50, F.col("chinese")).alias("chinese"),
        F.when(F.col("_s1") >= gaps + low, F.col("math")).when(F.col("_s1") >= gaps, F.lit(5.0)).alias("math"),
        F.when(F.col("_s2") >= m // 50, F.col("english")).alias("english"),
        F.when(F.col("_s3") < low, F.lit(0.2)).otherwise(F.col("attendance")).alias("attendance"),
        "study_hours",
        (F.col("chinese") + F.col("math") + F.col("english")).alias("total"),
    )
