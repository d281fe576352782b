"""Clustering on standardised features: k-means, nearest-centre assignment, DBSCAN, Ward.

Only bounded data reaches the driver: column moments, k centres and
the last clusters of a Ward tree. Points stay DataFrames throughout.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import col, present, require_numeric
from tabulon.functions.ranking import with_global_position
from tabulon.functions.stats import moments
from tabulon.operators import metrics
from tabulon.session import checkpoint_root, fresh_folder


@dataclass
class Scaling:
    features: list[str]
    means: list[float]
    stds: list[float]

    def z(self, i: int, source: Column) -> Column:
        """Standardised value: (v - mean) / std_pop, 0 when the deviation is 0."""
        if not self.stds[i]:
            return F.lit(0.0)
        return (source.cast("double") - F.lit(self.means[i])) / F.lit(self.stds[i])


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows where every feature is present (not NULL, not NaN); duplicates kept."""
    require_numeric(df, features)
    cond = F.lit(True)
    for f in features:
        cond = cond & present(df, f)
    return df.where(cond)


def fit_scaling(df: DataFrame, features: list[str]) -> Scaling:
    """Means and population deviations of the features over ``df`` (one job)."""
    m = moments(df, features)
    if any(m[f].n == 0 for f in features):
        raise ValueError("no complete rows to standardise")
    return Scaling(features, [m[f].mean for f in features], [m[f].std_pop or 0.0 for f in features])


def standardize(df: DataFrame, features: list[str], keep: list[str] | None = None, prefix: str = "z_") -> tuple[DataFrame, Scaling]:
    """Standardise ``features`` over the complete rows; adds ``z_<feature>`` columns."""
    pts = complete_rows(df, features)
    sc = fit_scaling(pts, features)
    keep_cols = [col(c) for c in (keep if keep is not None else df.columns)]
    return pts.select(*keep_cols, *[sc.z(i, col(f)).alias(prefix + f) for i, f in enumerate(features)]), sc


# ---------------------------------------------------------------- assignment to centres


def nearest_center(zcols: list[Column], centers: list[list[float]]) -> tuple[Column, Column]:
    """(label, squared distance) of the nearest centre; ties go to the lower label."""
    dists = [sum(((z - F.lit(float(c[j]))) * (z - F.lit(float(c[j]))) for j, z in enumerate(zcols)), F.lit(0.0)) for c in centers]
    if len(dists) == 1:
        return F.lit(0), dists[0]
    arr = F.array(*dists)
    best = F.array_min(arr)
    return (F.array_position(arr, best) - 1).cast("int"), best


def assign_to_centers(df: DataFrame, features: list[str], centers: list[list[float]], keep: list[str]) -> DataFrame:
    """Nearest given centre (original units) for every complete row: ``keep..., cluster, dist_sq``."""
    pts = complete_rows(df, features)
    label, dist = nearest_center([col(f).cast("double") for f in features], centers)
    return pts.select(*[col(c) for c in keep], label.alias("cluster"), dist.alias("dist_sq"))


# ---------------------------------------------------------------- k-means


@dataclass
class KMeansResult:
    labelled: DataFrame  # input columns + z columns + cluster
    centers_z: list[list[float]]  # sorted lexicographically, label = index
    sizes: list[int]
    inertia: float
    scaling: Scaling


def _hash_uniform(seed: int, *parts: Column) -> Column:
    """Uniform (0, 1] from xxhash64 of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(1.0)) / F.lit(float(1 << 53))


def _sq_dist(zcols: list[str], center: list[float]) -> Column:
    return sum(((F.col(z) - F.lit(float(c))) ** 2 for z, c in zip(zcols, center)), F.lit(0.0))


def _array_sql(values) -> str:
    if isinstance(values, (list, tuple)):
        return "array(" + ", ".join(_array_sql(v) for v in values) + ")"
    return f"CAST({float(values)!r} AS DOUBLE)"


def _array_literal(values) -> Column:
    """A nested double array literal built from one SQL expression.

    It is constant folded into a single literal that generated code reads by reference, so
    the same compiled code serves every iteration.
    """
    return F.expr(_array_sql(values))


def _dists_to(centers: Column, zcols: list[str], k: int) -> Column:
    """Squared distances of the row to the k centres of an array<array<double>> column.

    Fixed element positions keep the expression inside whole-stage codegen (no lambda).
    """
    return F.array(*[sum(((F.col(z) - centers[c][j]) ** 2 for j, z in enumerate(zcols)), F.lit(0.0)) for c in range(k)])


def _seed_kmeanspp(points: DataFrame, zcols: list[str], k: int, n_init: int, seed: int) -> list[list[list[float]]]:
    """k-means++ seeding for ``n_init`` restarts at once, one aggregate job per step.

    A weighted draw is an exponential race: the point with the smallest ``-ln(u) / weight``
    wins with probability proportional to its weight (u a hash uniform of the point, the
    restart and the step), so each step is a ``min_by`` per restart. The centres chosen so
    far enter as one array literal, so every step runs the same generated code.
    """
    coords = F.struct(*[F.col(z) for z in zcols])
    centers: list[list[list[float]]] = [[] for _ in range(n_init)]
    for step in range(k):
        if step == 0:
            rows = points.select("w", *zcols, F.explode(F.sequence(F.lit(0), F.lit(n_init - 1))).alias("r"))
            weight = F.col("w").cast("double")
        else:
            rows = points.select("w", *zcols, F.posexplode(_array_literal(centers)).alias("r", "cs"))
            weight = F.col("w") * F.array_min(_dists_to(F.col("cs"), zcols, step))
        u = _hash_uniform(seed, F.col("r"), F.lit(step), *[F.col(z) for z in zcols])
        key = F.when(weight > 0, -F.log(u) / weight)
        got = {row["r"]: row["c"] for row in rows.groupBy("r").agg(F.min_by(coords, key).alias("c")).collect()}
        for r in range(n_init):
            chosen = got.get(r)
            if chosen is None:
                raise ValueError(f"k-means needs at least k={k} distinct points")
            centers[r].append([float(v) for v in chosen])
    return centers


def _lloyd_all(points: DataFrame, zcols: list[str], runs: list[list[list[float]]]):
    """One Lloyd step for every restart in one job: per (restart, label) size, SSE, means.

    Each task adds up its own points, so only one row for each restart and label leaves it. Ties go to the lower label.
    """
    centers = np.array(runs, float)

    def add_up(batches):
        sums = np.zeros((*centers.shape[:2], len(zcols) + 2))  # size, SSE, weighted coordinates
        for batch in batches:
            w, *z = (column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns)
            for own, total in zip(centers, sums):
                with np.errstate(over="ignore"):
                    apart = sum((a - c[:, None]) ** 2 for a, c in zip(z, own.T))
                label = apart.argmin(axis=0)
                for i, value in enumerate([1.0, apart[label, np.arange(len(w))], *z]):
                    total[:, i] += np.bincount(label, w * value, len(own))
        r, c = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (r, c, *sums[r, c].T)], names=["r", "c", "n", "sse", *zcols])

    kinds = ", ".join(f"`{name}` double" for name in ("n", "sse", *zcols))
    parts = points.select("w", *zcols).mapInArrow(add_up, f"r long, c long, {kinds}")
    out: dict[int, dict[int, tuple[list[float], int, float]]] = {}
    for r, c, n, sse, *z in parts.groupBy("r", "c").agg(*[F.sum(F.col(f"`{name}`")) for name in ("n", "sse", *zcols)]).collect():
        out.setdefault(r, {})[c] = ([total / n for total in z], int(n), sse)
    return out


#: A coordinate of centres that are not there: no point is nearest to them.
_NOWHERE = 1e200


def _fit_runs(points: DataFrame, zcols: list[str], starts: dict) -> tuple[dict, dict]:
    """Lloyd steps from each of ``starts`` until no centre moves, one job a step for all runs together.

    Runs may differ in their number of centres. Returns each run's centres, in lexicographic order, and its
    clusters ``{label: (mean, size, sum of squares)}``.
    """
    runs, most = {key: sorted(centers) for key, centers in starts.items()}, max(map(len, starts.values()))
    step = lambda keys: _lloyd_all(points, zcols, [runs[key] + [[_NOWHERE] * len(zcols)] * (most - len(runs[key])) for key in keys])
    active, sizes_before = list(runs), {}
    while active:
        found, moving = step(active), []
        for place, key in enumerate(active):
            res, old = found.get(place, {}), runs[key]
            sizes = [res[c][1] if c in res else 0 for c in range(len(old))]
            runs[key] = sorted(res[c][0] if c in res else old[c] for c in range(len(old)))
            shift = max(abs(a - b) for c0, c1 in zip(old, runs[key]) for a, b in zip(c0, c1))
            # converged: same cluster sizes and centres moved only by summation-order noise
            if sizes_before.get(key) != sizes or shift >= 1e-7:
                moving.append(key)
            sizes_before[key] = sizes
        active = moving
    return runs, dict(zip(runs, (found for _, found in sorted(step(list(runs)).items()))))


def _sum_of_squares(clusters: dict) -> float:
    return float(sum(sse for _, _, sse in clusters.values()))


def _weighted_points(zdf: DataFrame, zcols: list[str], k: int) -> DataFrame:
    """The different points with their weights, cached; ValueError if there are fewer than ``k``."""
    points = zdf.groupBy(*zcols).agg(F.count(F.lit(1)).alias("w")).cache()
    stats = points.agg(F.count(F.lit(1)).alias("m"), F.sum("w").alias("n")).first()
    if (stats["n"] or 0) < k:
        raise ValueError(f"k-means needs at least k={k} points, got {stats['n'] or 0}")
    if stats["m"] < k:
        raise ValueError(f"k-means needs at least k={k} distinct points, got {stats['m']}")
    return points


def kmeans(
    df: DataFrame,
    features: list[str],
    k: int = 3,
    n_init: int = 10,
    seed: int = 42,
    keep: list[str] | None = None,
) -> KMeansResult:
    """k-means on standardised features: k-means++ seeding, ``n_init`` restarts, best inertia.

    Identical points are collapsed to weights first. All restarts advance in lockstep: one
    aggregate job per seeding step and one per Lloyd step for every restart together, over
    the cached weighted points. Lloyd steps run until no centre moves, so the result is a
    fixed point: every centre is the mean of its points and every point is nearest to its
    own centre (ties to the lower label), with labels in lexicographic order of the centres.
    Random draws are hashes of the points, so the result does not depend on partitioning.
    """
    zdf, sc = standardize(df, features, keep)
    zcols = ["z_" + f for f in features]
    points = _weighted_points(zdf, zcols, k)
    centers, clusters = _fit_runs(points, zcols, dict(enumerate(_seed_kmeanspp(points, zcols, k, n_init, seed))))
    points.unpersist()
    best = min(centers, key=lambda run: (-len(clusters[run]), _sum_of_squares(clusters[run])))
    sizes = [clusters[best][c][1] if c in clusters[best] else 0 for c in range(k)]
    label, _ = nearest_center([F.col(z) for z in zcols], centers[best])
    return KMeansResult(zdf.withColumn("cluster", label), centers[best], sizes, _sum_of_squares(clusters[best]), sc)


@dataclass
class ClusterCount:
    """One clustering among several with other numbers of clusters; sizes and centres in label order."""

    k: int
    sizes: list[int]
    centers: list[list[float]]  # in original units
    inertia: float
    scores: dict[str, float | None]


def compare_counts(df: DataFrame, features: list[str], counts: range = range(2, 11), n_init: int = 10, seed: int = 42) -> list[ClusterCount]:
    """k-means for each number of clusters in ``counts``, with the quality scores of each.

    All restarts of all counts share their jobs: the first ``k`` centres that seed the largest count also seed ``k``, each
    Lloyd step moves every run, and the distances between points are computed once for all silhouettes. Should a
    larger count end with no smaller inertia, it starts again from the centres of the next smaller one and the
    point farthest from them, which lowers it.
    """
    zdf, sc = standardize(df, features, [])
    zcols = ["z_" + f for f in features]
    points = _weighted_points(zdf, zcols, max(counts))
    seeds = _seed_kmeanspp(points, zcols, max(counts), n_init, seed)
    centers, clusters = _fit_runs(points, zcols, {(k, r): own[:k] for k in counts for r, own in enumerate(seeds)})
    best: dict[int, tuple[list[list[float]], dict]] = {}
    for k in sorted(counts):
        run = min((run for run in centers if run[0] == k), key=lambda run: (-len(clusters[run]), _sum_of_squares(clusters[run])))
        best[k] = centers[run], clusters[run]
        before = best.get(k - 1)
        if before and (len(best[k][1]) < k or _sum_of_squares(best[k][1]) >= _sum_of_squares(before[1])):
            _, apart = nearest_center([F.col(z) for z in zcols], before[0])
            far = points.orderBy(apart.desc(), *zcols).select(*zcols).first()
            again, found = _fit_runs(points, zcols, {k: [*before[0], list(far)]})
            best[k] = again[k], found[k]

    nearest = {k: nearest_center([F.col(z) for z in zcols], own) for k, (own, _) in best.items()}
    labelled = points.select("w", *zcols, *[label.alias(f"k{k}") for k, (label, _) in nearest.items()])
    silhouette = dict(zip(best, metrics.silhouettes(labelled, zcols, [f"k{k}" for k in best], weight="w")))
    runs = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), label.alias("label"), F.sqrt(apart).alias("apart")) for k, (label, apart) in nearest.items()]))
    spread = points.select("w", runs.alias("run")).groupBy("run.k", "run.label").agg(F.sum(F.col("w") * F.col("run.apart")) / F.sum("w"))
    spreads = {(k, label): apart for k, label, apart in spread.collect()}
    points.unpersist()

    out = []
    for k, (own, found) in best.items():
        sizes, inertia = [found[c][1] for c in range(k)], _sum_of_squares(found)
        scores = metrics.scores_of_centers(np.array(own), np.array(sizes, float), np.array([spreads[k, c] for c in range(k)]), inertia)
        units = [[z * std + mean for z, std, mean in zip(center, sc.stds, sc.means)] for center in own]
        out.append(ClusterCount(k, sizes, units, inertia, {"silhouette_score": silhouette[k], **scores}))
    return out


# ---------------------------------------------------------------- DBSCAN


def _components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components: ``v, comp`` with comp = smallest node id of the component.

    Min-label propagation along edges plus pointer jumping (a label takes its own label's
    label), which shortens chains geometrically. Each round is checkpointed to the shared
    checkpoint folder, so lineage stays short and a lost executor recomputes one round.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint(eager=True)
    labels = nodes.select(F.col("v"), F.col("v").alias("comp")).checkpoint(eager=True)
    while True:
        pushed = edges.join(labels, edges.src == labels.v).select(F.col("dst").alias("v"), "comp")
        merged = labels.unionByName(pushed).groupBy("v").agg(F.min("comp").alias("comp"))
        parent = merged.select(F.col("v").alias("pv"), F.col("comp").alias("pcomp"))
        hop = merged.join(parent, merged.comp == parent.pv, "left").select(
            "v", F.least(F.col("comp"), F.coalesce(F.col("pcomp"), F.col("comp"))).alias("comp")
        )
        new = hop.checkpoint(eager=True)
        old = labels.select(F.col("v").alias("ov"), F.col("comp").alias("ocomp"))
        changed = new.join(old, new.v == old.ov).where(F.col("comp") != F.col("ocomp")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def _offsets(d: int, reach: int, limit2: float) -> list[tuple[int, ...]]:
    """Integer cell offsets whose cells can hold a point within the neighbourhood radius.

    ``limit2`` bounds the squared minimum distance in cell units between the two cells.
    """
    out = []
    for o in itertools.product(range(-reach, reach + 1), repeat=d):
        gap2 = sum(max(abs(v) - 1, 0) ** 2 for v in o)
        if gap2 <= limit2 + 1e-9:
            out.append(o)
    return out


def dbscan(df: DataFrame, features: list[str], id_col: str, eps: float = 0.5, min_samples: int = 5, sub_cells: int = 4) -> DataFrame:
    """DBSCAN on standardised features: every complete row gets ``cluster`` and ``is_core``.

    Neighbours are points within Euclidean distance <= eps, the point itself included; a
    point is core with >= min_samples neighbours; clusters are connected cores; a non-core
    point next to a core joins the lowest-labelled such cluster, else it is noise (-1).
    Clusters are numbered by their smallest core ``id_col``.

    Exact, without enumerating pairs inside dense regions (up to 3 features):

    * identical points collapse to one weighted point;
    * points go to grid cells of side eps/sqrt(d), whose diameter is eps: a cell holding
      >= min_samples points is entirely core and internally connected, with no pair work;
    * only points of sparse cells (fewer than min_samples points each) are paired with the
      points of their neighbouring cells, so the pair count is linear in the data;
    * all cores of one cell form one graph node; two dense cells are linked when a pair of
      their sub-cells (side eps/sqrt(d)/sub_cells) is entirely within eps;
    * only pairs of dense cells that these links leave in different components are looked at more
      closely: their sub-cells are halved until a pair is within eps, beyond it, or holds few points;
    * connected components of the cell graph give the clusters.

    With more than 3 features the grid covers the first 3 and every candidate pair is
    checked (:func:`dbscan_pairs`).
    """
    if eps <= 0 or min_samples < 1:
        raise ValueError("eps must be > 0 and min_samples >= 1")
    if len(features) > 3:
        return dbscan_pairs(df, features, id_col, eps, min_samples)
    checkpoint_root(df.sparkSession)
    zdf, _ = standardize(df, features)
    zcols = ["z_" + f for f in features]
    d = len(zcols)
    side = eps / math.sqrt(d)
    t = sub_cells
    pts = zdf.groupBy(*zcols).agg(F.min(col(id_col)).alias("min_id"), F.count(F.lit(1)).alias("w"))
    sub = [F.floor(F.col(z) / F.lit(side / t)).cast("bigint") for z in zcols]
    pts = pts.select(
        *zcols, "min_id", "w", F.monotonically_increasing_id().alias("pid"),
        *[u.alias(f"u{i}") for i, u in enumerate(sub)],
    )
    pts = pts.select("*", *[F.floor(F.col(f"u{i}") / F.lit(t)).cast("bigint").alias(f"c{i}") for i in range(d)]).checkpoint(eager=True)
    cell_cols = [f"c{i}" for i in range(d)]
    cells = pts.groupBy(*cell_cols).agg(F.sum("w").alias("W"), F.min("pid").alias("cell_id"))
    cells = cells.withColumn("dense", F.col("W") >= min_samples).checkpoint(eager=True)
    pts = pts.join(cells.select(*cell_cols, "cell_id", "dense"), cell_cols)
    offs = _offsets(d, int(math.ceil(math.sqrt(d))) + 1, d)
    off_arr = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offs])

    def d2(a: str, b: str):
        return sum(((F.col(f"{a}{z}") - F.col(f"{b}{z}")) ** 2 for z in zcols), F.lit(0.0))

    # 1. sparse points paired with every point of their neighbouring cells (linear: a sparse
    #    cell holds fewer than min_samples points)
    sparse = pts.where(~F.col("dense")).select(
        F.col("pid").alias("p"), *[F.col(z).alias("a" + z) for z in zcols], F.col("cell_id").alias("pcell"),
        *[F.col(c) for c in cell_cols], F.explode(off_arr).alias("o"),
    )
    sparse = sparse.select("*", *[(F.col(f"c{i}") + F.col("o")[i]).alias(f"n{i}") for i in range(d)]).drop(*cell_cols, "o")
    others = pts.select(
        F.col("pid").alias("q"), F.col("w").alias("qw"), *[F.col(z).alias("b" + z) for z in zcols],
        F.col("cell_id").alias("qcell"), F.col("dense").alias("qdense"), *[F.col(c).alias(f"n{i}") for i, c in enumerate(cell_cols)],
    )
    pairs = sparse.join(others, [f"n{i}" for i in range(d)]).where(d2("a", "b") <= F.lit(eps * eps))
    pairs = pairs.select("p", "pcell", "q", "qw", "qcell", "qdense").checkpoint(eager=True)
    counts = pairs.groupBy("p").agg(F.sum("qw").alias("nbrs"))
    core_sparse = counts.where(F.col("nbrs") >= min_samples).select(F.col("p").alias("pid"))
    points = (
        pts.join(core_sparse.withColumn("sc", F.lit(True)), "pid", "left")
        .withColumn("is_core", F.col("dense") | F.coalesce(F.col("sc"), F.lit(False)))
        .drop("sc")
        .checkpoint(eager=True)
    )
    core_pids = points.where("is_core").select("pid")
    # 2. edges between cells through sparse cores
    cp = core_pids.select(F.col("pid").alias("p"))
    cq = core_pids.select(F.col("pid").alias("q"))
    e1 = pairs.join(cp, "p", "left_semi").join(cq, "q", "left_semi").where(F.col("pcell") != F.col("qcell")).select(
        F.col("pcell").alias("src"), F.col("qcell").alias("dst")
    )
    # 3. edges between dense cells: sub-cells entirely within eps of each other
    dense = points.where("dense").select("cell_id", *cell_cols, *zcols)
    us = range(d)

    def occupied(unit: float, side_name: str, *more: str) -> DataFrame:
        """The sub-cells of size ``unit`` that hold points, with the number of their points."""
        cut = [F.floor(F.col(z) / F.lit(unit)).cast("bigint").alias(f"u{side_name}{i}") for i, z in enumerate(zcols)]
        return dense.select(F.col("cell_id").alias(side_name), *more, *cut).groupBy(side_name, *more, *[f"u{side_name}{i}" for i in us]).agg(
            F.count(F.lit(1)).alias(f"k{side_name}")
        )

    def compared(pairs_: DataFrame, unit: float) -> DataFrame:
        """Pairs of sub-cells that can hold points within eps; ``full`` where all of them are."""
        apart = [F.abs(F.col(f"uA{i}") - F.col(f"uB{i}")) for i in us]
        least = sum(((F.greatest(v - 1, F.lit(0)).cast("double") * unit) ** 2 for v in apart), F.lit(0.0))
        most = sum((((v + 1).cast("double") * unit) ** 2 for v in apart), F.lit(0.0))
        return pairs_.select(
            "A", "B", *[f"uA{i}" for i in us], *[f"uB{i}" for i in us], "kA", "kB", (most <= eps * eps).alias("full"), (least <= eps * eps).alias("near")
        ).where("near").checkpoint(eager=True)

    unit = side / t
    a_side = occupied(unit, "A", *cell_cols).withColumn("o", F.explode(off_arr))
    a_side = a_side.select("*", *[(F.col(f"c{i}") + F.col("o")[i]).alias(f"n{i}") for i in us]).drop(*cell_cols, "o")
    b_side = occupied(unit, "B", *cell_cols).withColumnsRenamed({f"c{i}": f"n{i}" for i in us})
    sub_pairs = compared(a_side.join(b_side, [f"n{i}" for i in us]).where("A < B"), unit)
    links = sub_pairs.where("full").select(F.col("A").alias("src"), F.col("B").alias("dst"))
    edges = e1.unionByName(links).distinct().checkpoint(eager=True)
    nodes = points.where("is_core").select(F.col("cell_id").alias("v")).distinct()
    comps = _components(edges, nodes)
    # only cells in different components can still need a link
    comp_a = comps.select(F.col("v").alias("A"), F.col("comp").alias("comp_a"))
    comp_b = comps.select(F.col("v").alias("B"), F.col("comp").alias("comp_b"))
    open_pairs = sub_pairs.where("NOT full").join(comp_a, "A").join(comp_b, "B").where("comp_a <> comp_b").drop("comp_a", "comp_b").checkpoint(eager=True)
    found = None
    halvings = 0
    while not open_pairs.isEmpty():
        # doubles cannot be told apart much beyond 40 halvings
        few = (F.col("kA") * F.col("kB") <= 64) | F.lit(halvings >= 40)
        in_a = dense.select(F.col("cell_id").alias("A"), *[F.floor(F.col(z) / F.lit(unit)).cast("bigint").alias(f"uA{i}") for i, z in enumerate(zcols)], *[F.col(z).alias("a" + z) for z in zcols])
        in_b = dense.select(F.col("cell_id").alias("B"), *[F.floor(F.col(z) / F.lit(unit)).cast("bigint").alias(f"uB{i}") for i, z in enumerate(zcols)], *[F.col(z).alias("b" + z) for z in zcols])
        checked = open_pairs.where(few).join(in_a, ["A", *[f"uA{i}" for i in us]]).join(in_b, ["B", *[f"uB{i}" for i in us]])
        checked = checked.where(d2("a", "b") <= F.lit(eps * eps)).select("A", "B")
        crowded = open_pairs.where(~few).drop("kA", "kB", "full", "near")
        unit /= 2
        halvings += 1
        for name in ("A", "B"):
            parts = occupied(unit, name).select("*", *[F.shiftright(f"u{name}{i}", 1).alias(f"p{i}") for i in us])
            crowded = crowded.withColumnsRenamed({f"u{name}{i}": f"p{i}" for i in us}).join(parts, [name, *[f"p{i}" for i in us]]).drop(*[f"p{i}" for i in us])
        split = compared(crowded, unit)
        new = checked.unionByName(split.where("full").select("A", "B")).distinct().checkpoint(eager=True)
        found = new if found is None else found.unionByName(new)
        open_pairs = split.where("NOT full").join(new, ["A", "B"], "left_anti").checkpoint(eager=True)
    if found is not None and not found.isEmpty():
        comps = _components(edges.unionByName(found.select(F.col("A").alias("src"), F.col("B").alias("dst"))), nodes)
    # 4. labels: components numbered by their smallest core id
    core_pts = points.where("is_core").select("pid", F.col("cell_id").alias("v"), "min_id")
    comp_key = core_pts.join(comps, "v").groupBy("comp").agg(F.min("min_id").alias("key"))
    numbered = with_global_position(comp_key, [F.col("key")], "rank").select("comp", (F.col("rank") - 1).cast("int").alias("label"))
    cell_label = comps.join(numbered, "comp").select(F.col("v").alias("cell_id"), "label")
    core_label = core_pts.join(cell_label.withColumnRenamed("cell_id", "v"), "v").select("pid", "label")
    # 5. border points (non-core, hence in sparse cells): lowest label among core neighbours
    nb = pairs.join(core_label.select(F.col("pid").alias("q"), F.col("label").alias("nl")), "q")
    border = nb.groupBy(F.col("p").alias("pid")).agg(F.min("nl").alias("blabel"))
    labelled = (
        points.join(core_label, "pid", "left")
        .join(border, "pid", "left")
        .select(
            *zcols,
            F.when(F.col("is_core"), F.col("label")).otherwise(F.coalesce(F.col("blabel"), F.lit(-1))).cast("int").alias("cluster"),
            F.col("is_core"),
        )
    )
    return zdf.join(labelled, zcols)


def dbscan_pairs(df: DataFrame, features: list[str], id_col: str, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """DBSCAN by checking every candidate pair of a grid of side eps (any dimension).

    Candidate pairs come from an equi-join of each weighted distinct point with the 3^g
    neighbouring cells (g <= 3 gridded dimensions: a pair within eps is within one cell in
    every projection). Pair work grows with the square of local density; :func:`dbscan`
    avoids that for up to 3 features.
    """
    if eps <= 0 or min_samples < 1:
        raise ValueError("eps must be > 0 and min_samples >= 1")
    checkpoint_root(df.sparkSession)
    zdf, _ = standardize(df, features)
    zcols = ["z_" + f for f in features]
    pts = zdf.groupBy(*zcols).agg(F.min(col(id_col)).alias("min_id"), F.count(F.lit(1)).alias("w"))
    pts = pts.withColumn("pid", F.monotonically_increasing_id()).checkpoint(eager=True)
    g = min(len(zcols), 3)
    cells = [F.floor(F.col(z) / F.lit(eps)).cast("bigint") for z in zcols[:g]]
    left = pts.select("pid", "w", *zcols, *[c.alias(f"c{i}") for i, c in enumerate(cells)])
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    right = pts.select(F.col("pid").alias("pid2"), F.col("w").alias("w2"), *[F.col(z).alias(z + "_2") for z in zcols], *[c.alias(f"b{i}") for i, c in enumerate(cells)])
    for i in range(g):
        right = (
            right.select("*", F.explode(offsets).alias(f"o{i}"))
            .withColumn(f"c{i}", F.col(f"b{i}") + F.col(f"o{i}"))
            .drop(f"o{i}", f"b{i}")
        )
    d2 = sum(((F.col(z) - F.col(z + "_2")) * (F.col(z) - F.col(z + "_2")) for z in zcols), F.lit(0.0))
    pairs = left.join(right, [f"c{i}" for i in range(g)]).where(d2 <= F.lit(eps * eps)).select("pid", "pid2", "w2")
    pairs = pairs.checkpoint(eager=True)
    counts = pairs.groupBy("pid").agg(F.sum("w2").alias("nbrs"))
    core = counts.where(F.col("nbrs") >= min_samples).select(F.col("pid").alias("v"))
    core_ids = core.select(F.col("v").alias("cv"))
    edges = (
        pairs.join(core_ids, pairs.pid == core_ids.cv, "left_semi")
        .join(core_ids, pairs.pid2 == core_ids.cv, "left_semi")
        .where(F.col("pid") != F.col("pid2"))
        .select(F.col("pid").alias("src"), F.col("pid2").alias("dst"))
    )
    comps = _components(edges, core)
    # component key: smallest core id of the component, then labels 0.. in that order
    comp_key = comps.join(pts.select(F.col("pid").alias("v"), "min_id"), "v").groupBy("comp").agg(F.min("min_id").alias("key"))
    numbered = with_global_position(comp_key, [F.col("key")], "rank").select("comp", (F.col("rank") - 1).cast("int").alias("label"))
    core_label = comps.join(numbered, "comp").select(F.col("v").alias("pid"), "label")
    # border points: lowest label among neighbouring cores
    nb = pairs.join(core_label.select(F.col("pid").alias("pid2"), F.col("label").alias("nl")), "pid2")
    border = nb.groupBy("pid").agg(F.min("nl").alias("blabel"))
    labelled = (
        pts.join(core_label, "pid", "left")
        .join(border, "pid", "left")
        .select(
            *zcols,
            F.coalesce(F.col("label"), F.col("blabel"), F.lit(-1)).cast("int").alias("cluster"),
            F.col("label").isNotNull().alias("is_core"),
        )
    )
    return zdf.join(labelled, zcols)


# ---------------------------------------------------------------- Ward

#: How much dearer a pair is as a row of a join than as a number in a block.
ROW_COST = 50


def _uncrowded_size(points: DataFrame, zcols: list[str], extent: float) -> float:
    """The largest of the cell sizes ``extent / 2**i`` whose cells hold at most 8 points."""
    sizes = [extent / 2**i for i in range(32)]
    levels = points.select(*zcols, F.posexplode(F.array(*[F.lit(s) for s in sizes])).alias("level", "size"))
    cells = levels.groupBy("level", *[F.floor(F.col(z) / F.col("size")).alias(f"g{i}") for i, z in enumerate(zcols)]).count()
    fit = cells.groupBy("level").agg(F.max("count").alias("most")).where("most <= 8").agg(F.min("level")).first()[0]
    return sizes[-1 if fit is None else fit]


def _grid_pays(clusters: DataFrame, zcols: list[str], size: float, n: int) -> bool:
    """Whether a grid of cells of ``size`` leaves few enough pairs, each of them a row, against all pairs in blocks of numbers."""
    cells = clusters.groupBy(*[F.floor(F.col(z) / F.lit(size)).alias(f"g{i}") for i, z in enumerate(zcols)]).count()
    together = cells.agg(F.sum(F.col("count").cast("double") * F.col("count"))).first()[0]
    return together * (3 ** len(zcols) + 1) / 2 * ROW_COST < float(n) * n


def _cheapest_merges(clusters: DataFrame, zcols: list[str]) -> DataFrame:
    """All pairs of clusters that are each other's cheapest merge: ``lo, hi, cost``.

    Each task compares one block of clusters with all others, block by block; only a cluster's cheapest merge leaves it.
    Of equally cheap ones it is that with the smallest ``cid``.
    """

    def summary(own, others):
        ids, w, at = own.field("cid").to_numpy(), own.field("w").to_numpy().astype(float), [own.field(z).to_numpy() for z in zcols]
        low, near = np.full(len(own), np.inf), np.full(len(own), np.iinfo(np.int64).max)
        for other in others:
            order = np.argsort(other.field("cid").to_numpy())
            other_ids, other_w, *there = (other.field(name).to_numpy()[order] for name in ("cid", "w", *zcols))
            for first in range(0, len(own), metrics.TILE):
                tile = slice(first, first + metrics.TILE)
                apart = sum((a[tile, None] - b) ** 2 for a, b in zip(at, there))
                cost = w[tile, None] * other_w / (w[tile, None] + other_w) * apart
                cost[ids[tile, None] == other_ids] = np.inf
                place = cost.argmin(axis=1)
                found, found_ids = cost[np.arange(len(cost)), place], other_ids[place]
                better = (found < low[tile]) | ((found == low[tile]) & (found_ids < near[tile]))
                low[tile], near[tile] = np.where(better, found, low[tile]), np.where(better, found_ids, near[tile])
        yield pa.RecordBatch.from_pydict({"lo": np.minimum(ids, near), "hi": np.maximum(ids, near), "cost": low})

    rows = clusters.select("cid", "w", *zcols)
    best = metrics._meet(rows, rows, summary, "lo bigint, hi bigint, cost double")
    return best.groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("ends"), F.min("cost").alias("cost")).where("ends = 2").select("cost", "lo", "hi")


def _nearest_pairs(clusters: DataFrame, zcols: list[str], size: float, lightest: int, all_near: bool) -> DataFrame:
    """Pairs of clusters that are each other's cheapest merge: ``lo, hi, cost``.

    Each cluster is compared with those in its own and the neighbouring cells of a grid. One further away
    is at a distance of ``size`` at least; a cluster whose cheapest merge could be there is left for a later
    round with larger cells.
    """
    d = len(zcols)
    half = [o for o in itertools.product((-1, 0, 1), repeat=d) if o >= (0,) * d]
    grid = [F.floor(F.col(z) / F.lit(size)).cast("bigint") for z in zcols]
    left = clusters.select(F.col("cid").alias("a"), F.col("w").alias("wa"), *[F.col(z).alias(f"a{i}") for i, z in enumerate(zcols)], *[g.alias(f"g{i}") for i, g in enumerate(grid)])
    left = left.withColumn("o", F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in half])))
    left = left.select("a", "wa", *[f"a{i}" for i in range(d)], F.forall("o", lambda v: v == 0).alias("same"), *[(F.col(f"g{i}") + F.col("o")[i]).alias(f"g{i}") for i in range(d)])
    right = clusters.select(F.col("cid").alias("b"), F.col("w").alias("wb"), *[F.col(z).alias(f"b{i}") for i, z in enumerate(zcols)], *[g.alias(f"g{i}") for i, g in enumerate(grid)])
    pairs = left.join(right, [f"g{i}" for i in range(d)]).where("NOT same OR a < b")
    apart = sum(((F.col(f"a{i}") - F.col(f"b{i}")) ** 2 for i in range(d)), F.lit(0.0))
    merge = F.struct((F.col("wa") * F.col("wb") / (F.col("wa") + F.col("wb")) * apart).alias("cost"), F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
    ends = pairs.select(merge.alias("merge"), "a", "wa", "b", "wb").select(
        "merge", F.inline(F.array(F.struct(F.col("a").alias("cid"), F.col("wa").alias("w")), F.struct(F.col("b").alias("cid"), F.col("wb").alias("w"))))
    )
    best = ends.groupBy("cid", "w").agg(F.min("merge").alias("merge"))
    if not all_near:
        best = best.where(F.col("merge.cost") < F.col("w") * lightest / (F.col("w") + lightest) * size * size)
    return best.groupBy("merge").count().where("count = 2").select("merge.*")


def _merge_rest(ids: list[int], w: np.ndarray, c: np.ndarray, heights: np.ndarray) -> list[tuple[int, int, float]]:
    """Cheapest merges of a few thousand clusters until one is left: merged id, id that it went into, height.

    Only each cluster's cheapest merge is kept, so memory grows with the clusters, not with their pairs. Where one
    of the two is merged away, the cost stays as a lower bound and is looked up again once no other is cheaper.
    """
    m, at = len(w), np.ascontiguousarray(c.T)

    def costs(rows: np.ndarray) -> np.ndarray:
        """Costs of merging each of ``rows`` with every cluster; those already merged away lie infinitely far."""
        found = w[rows, None] * w / (w[rows, None] + w) * sum((x[rows, None] - x) ** 2 for x in at)
        found[np.arange(len(rows)), rows] = np.inf
        return found

    near, low = np.zeros(m, int), np.full(m, np.inf)

    def look(rows: np.ndarray) -> None:
        for first in range(0, len(rows), metrics.TILE):
            some = rows[first : first + metrics.TILE]
            found = costs(some)
            near[some] = found.argmin(axis=1)
            low[some] = found[np.arange(len(some)), near[some]]

    look(np.arange(m))
    stale, merges = np.zeros(m, bool), []
    while len(merges) < m - 1:
        i = int(low.argmin())
        if stale[i]:
            look(np.array([i]))
            stale[i] = False
            continue
        # the heavier one stays, which keeps chains of merges short
        stay, gone = (i, int(near[i])) if w[i] >= w[near[i]] else (int(near[i]), i)
        heights[stay] = max(low[i], heights[stay], heights[gone])
        merges.append((ids[gone], ids[stay], float(heights[stay])))
        at[:, stay] = (w[stay] * at[:, stay] + w[gone] * at[:, gone]) / (w[stay] + w[gone])
        w[stay] += w[gone]
        at[:, gone], low[gone] = np.inf, np.inf
        stale |= (near == stay) | (near == gone)
        look(np.array([stay]))
        stale[stay] = False
        row = costs(np.array([stay]))[0]
        closer = np.isfinite(low) & (row < low)
        near[closer], low[closer], stale[closer] = stay, row[closer], False
    return merges


def ward(df: DataFrame, features: list[str], k: int = 3, keep: list[str] | None = None, rest: int = 8000) -> DataFrame:
    """Ward-linkage agglomerative clustering on standardised features, labels 0..k-1.

    Merging two clusters costs ``w_i w_j / (w_i + w_j) * |c_i - c_j|^2``, the increase of the within-cluster
    sum of squares. Taking the cheapest merge again and again gives the same tree as merging, in each round,
    all pairs that are each other's cheapest merge: a merged cluster is never cheaper to reach than its
    parts were. Those pairs are looked for in a grid while clusters are small and many, then among all clusters in blocks. Once at most ``rest`` clusters are left, the driver does their merges one by one, so ``rest`` bounds
    its memory and changes no result. Undoing the k - 1 dearest merges leaves k clusters.
    Equal points start as one cluster. Labels follow the lexicographic order of the centroids.
    """
    checkpoint_root(df.sparkSession)
    spark = df.sparkSession
    zdf, _ = standardize(df, features, keep)
    zcols = ["z_" + f for f in features]
    distinct = zdf.groupBy(*zcols).agg(F.count(F.lit(1)).alias("w"))
    points = with_global_position(distinct, [F.col(z) for z in zcols], "cid").checkpoint(eager=True)

    def measured(clusters: DataFrame):
        ranges = [F.max(z) - F.min(z) for z in zcols]
        return clusters.agg(F.count(F.lit(1)).alias("n"), F.min("w").alias("lightest"), F.greatest(*ranges, F.lit(0.0)).alias("extent")).first()

    state = measured(points)
    if state["n"] < k:
        raise ValueError(f"Ward clustering needs at least k={k} distinct points")
    clusters = points.withColumn("height", F.lit(0.0))
    size = _uncrowded_size(points, zcols, state["extent"] or 1.0)
    tree = fresh_folder(spark, "ward")
    rounds, in_grid = 0, True
    while state["n"] > max(rest, 1):
        rounds += 1
        in_grid = in_grid and _grid_pays(clusters, zcols, size, state["n"])
        merges = _nearest_pairs(clusters, zcols, size, state["lightest"], state["extent"] < size) if in_grid else _cheapest_merges(clusters, zcols)
        merges = merges.checkpoint(eager=True)
        into = merges.select("cost", F.col("lo").alias("into"), F.explode(F.array("lo", "hi")).alias("cid"))
        joined = clusters.join(into, "cid", "left").withColumn("into", F.coalesce("into", "cid"))
        alone = F.count(F.lit(1)) == 1
        clusters = joined.groupBy(F.col("into").alias("cid")).agg(
            F.sum("w").alias("w"),
            *[F.when(alone, F.min(z)).otherwise(F.sum(F.col("w") * F.col(z)) / F.sum("w")).alias(z) for z in zcols],
            F.greatest(F.max("height"), F.max("cost")).alias("height"),
        ).checkpoint(eager=True)
        merges.join(clusters, merges.lo == clusters.cid).select(F.col("hi").alias("cid"), F.col("lo").alias("into"), "height", F.lit(rounds).alias("round")).write.mode("append").parquet(tree)
        before, state = state["n"], measured(clusters)
        if before - state["n"] < before / 5:
            size *= 2
    left = clusters.orderBy("cid").collect()
    last = _merge_rest(
        [r["cid"] for r in left], np.array([float(r["w"]) for r in left]), np.array([[r[z] for z in zcols] for r in left]), np.array([r["height"] for r in left])
    )
    spark.createDataFrame([(*m, rounds + i + 1) for i, m in enumerate(last)], "cid bigint, into bigint, height double, round int").write.mode("append").parquet(tree)
    merged = spark.read.parquet(tree)
    undone = [r["cid"] for r in merged.orderBy(F.desc("height"), F.desc("round"), "cid").limit(k - 1).collect()]
    links = merged.where(~F.col("cid").isin(undone)).select("cid", "into")
    roots = points.select("cid").join(links, "cid", "left").select("cid", F.coalesce("into", "cid").alias("root")).checkpoint(eager=True)
    # a chain of merges has at most one link for each round and each doubling of the weight; each step halves it
    for _ in range((rounds + 64).bit_length()):
        onward = roots.select(F.col("cid").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root").select("cid", F.col("next").alias("root")).checkpoint(eager=True)
    placed = points.join(roots, "cid").checkpoint(eager=True)
    centers = placed.groupBy("root").agg(*[(F.sum(F.col("w") * F.col(z)) / F.sum("w")).alias(z) for z in zcols]).collect()
    order = sorted(centers, key=lambda r: tuple(r[z] for z in zcols))
    labels = spark.createDataFrame([(r["root"], i) for i, r in enumerate(order)], "root bigint, cluster int")
    # k rows: a bounded broadcast
    return zdf.join(placed.join(F.broadcast(labels), "root").select(*zcols, "cluster"), zcols)


def cluster_means(labelled: DataFrame, label: str, features: list[str], prefix: str = "mean_") -> DataFrame:
    """Per-label size ``n`` and mean of each feature (original units)."""
    return labelled.groupBy(F.col(label).alias(label)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), *[F.avg(col(f).cast("double")).alias(prefix + f) for f in features]
    )
