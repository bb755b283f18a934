"""Customer segmentation: standardised features, k-means with restarts, cluster profiles and
labels, and the exact Euclidean silhouette.

Global statistics (feature means and deviations, k centres) are a fixed handful of numbers;
they are collected and applied as literals, so scoring is a projection with no join. k-means
starts from several fits to all points summed up in small cells,
runs Lloyd steps over all points until each assignment is a fixed point, and keeps the lowest cost.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.sources.store import materialize

SEGMENT_FEATURES = ["credit_score", "annual_income", "num_products", "risk_tier", "is_digital_customer"]
Z_NAMES = ["z_credit_score", "z_annual_income", "z_num_products", "z_risk_tier", "z_is_digital"]
CLUSTER_LABELS = [
    "High Risk / Low Engagement",
    "Developing / Building Credit",
    "Stable Core Customer",
    "Premium / Multi-Product",
]


def _features(customers: DataFrame) -> DataFrame:
    cols = [F.col("customer_id")]
    for f in SEGMENT_FEATURES:
        c = F.col(f).cast("int") if f == "is_digital_customer" else F.col(f)
        cols.append(c.cast("double").alias(f))
    return customers.select(*cols).dropna()


def standardize(customers: DataFrame, *kept: str) -> DataFrame:
    """z-scores with the population deviation over complete customers; zero deviation gives null. Features in `kept` stay beside them."""
    x = _features(customers)
    st = x.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(SEGMENT_FEATURES)],
               *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(SEGMENT_FEATURES)]).first()
    cols = [F.col("customer_id"), *map(F.col, kept)]
    for i, (f, z) in enumerate(zip(SEGMENT_FEATURES, Z_NAMES)):
        m, s = st[f"m{i}"], st[f"s{i}"]
        if s is None or s == 0:
            cols.append(F.lit(None).cast("double").alias(z))
        else:
            cols.append(((F.col(f) - F.lit(m)) / F.lit(s)).alias(z))
    return x.select(*cols)


def points(customers: DataFrame, *kept: str) -> DataFrame:
    """The z-scores as points to cluster; a feature that all customers share puts none apart."""
    return standardize(customers, *kept).fillna(0.0, Z_NAMES)


def _sqdist(centre: list[float]) -> Column:
    d = None
    for z, c in zip(Z_NAMES, centre):
        term = (F.col(z) - F.lit(float(c))) * (F.col(z) - F.lit(float(c)))
        d = term if d is None else d + term
    return d


def assign(points: DataFrame, centres: list[list[float]], name: str = "cluster") -> DataFrame:
    """Nearest centre by squared Euclidean distance (lowest index on ties), as a projection."""
    dists = F.array(*[_sqdist(c) for c in centres])
    return points.withColumn(name, (F.array_position(dists, F.array_min(dists)) - 1).cast("int"))


def _sums(x: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """For each cluster the number of its points, the sums of their coordinates and of their squared lengths."""
    squares = (x ** 2).sum(axis=0)
    return np.stack([np.bincount(labels, w, k) for w in (None, *x, squares)], axis=1)


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point (a column of `x`) the nearest centre, as `assign` finds it, and its squared distances to that and to the next one."""
    labels, best, second = np.zeros(x.shape[1], dtype=np.int64), np.full(x.shape[1], np.inf), np.full(x.shape[1], np.inf)
    for number, centre in enumerate(centres):
        squares = np.zeros(x.shape[1])
        for values, c in zip(x, centre):
            apart = values - c
            apart *= apart
            squares += apart
        closer = squares < best
        second = np.where(closer, best, np.minimum(second, squares))
        best = np.where(closer, squares, best)
        labels[closer] = number
    return labels, best, second


def _split(points: DataFrame, centres: dict[int, np.ndarray], reach: dict[int, float]) -> DataFrame:
    """The sums of all points that keep their cluster while no centre moves further than the fit's `reach`, and

    Rows are the number of a fit with either `sums` or a `block`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, blocks = {fit: np.zeros((len(c), len(Z_NAMES) + 2)) for fit, c in centres.items()}, {fit: [] for fit in centres}
        row = lambda fit, total, block: pa.RecordBatch.from_arrays(
            [pa.array([fit], pa.int32()), pa.array([total], pa.binary()), pa.array([block], pa.binary())], names=["fit", "sums", "block"])
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for fit, c in centres.items():
                labels, best, second = _nearest(x, c)
                sure = np.sqrt(second) - np.sqrt(best) > 2 * reach[fit] + 1e-9
                sums[fit] += _sums(x[:, sure], labels[sure], len(c))
                blocks[fit].append(x[:, ~sure])
                if sum(b.shape[1] for b in blocks[fit]) >= 4096:
                    yield row(fit, None, np.concatenate(blocks[fit], axis=1).tobytes())
                    blocks[fit] = []
        for fit, left in blocks.items():
            yield row(fit, sums[fit].tobytes(), np.concatenate(left, axis=1).tobytes() if left else b"")

    return points.select(*Z_NAMES).mapInArrow(run, "fit int, sums binary, block binary")


def _block_sums(blocks: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The sums of the points in the blocks of each fit, by their nearest centres."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for fit, block in ((f.as_py(), b) for batch in batches for f, b in zip(*batch.columns)):
            if fit in centres:
                x = np.frombuffer(block.as_buffer()).reshape(len(Z_NAMES), -1)
                sums[fit] = sums.get(fit, 0) + _sums(x, _nearest(x, centres[fit])[0], len(centres[fit]))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         names=["fit", "sums"])

    return _totals(blocks.mapInArrow(run, "fit int, sums binary"), centres)


def _totals(rows: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    out = {fit: np.zeros((len(c), len(Z_NAMES) + 2)) for fit, c in centres.items()}
    for r in rows.collect():
        out[r["fit"]] += np.frombuffer(r["sums"]).reshape(out[r["fit"]].shape)
    return out


@dataclass(frozen=True)
class KMeansFit:
    k: int
    centres: list[list[float]]
    cost: float


def lloyd_fixed_points(points: DataFrame, starts: list[np.ndarray], reach: float = 0.02, max_iter: int = 2000) -> list[KMeansFit]:
    """Lloyd steps over all points, for several fits at once, until the centres, hence the assignments, no longer change.

    Only points near a border between clusters can change theirs in small steps. One pass over all points
    adds up the others; steps then read the points near borders, until a centre has moved further than `reach`
    and a new pass is due, which reaches twice as far. The centres are those of plain Lloyd steps.
    """
    now, done = {fit: np.array(c, dtype=float) for fit, c in enumerate(starts)}, {}
    steps, reaches = 0, dict.fromkeys(now, reach)
    while now:
        anchors = dict(now)
        split = materialize(_split(points, anchors, reaches))
        sure = _totals(split.where("sums is not null").select("fit", "sums"), anchors)
        blocks = split.where("octet_length(block) > 0").select("fit", "block").coalesce(split.sparkSession.sparkContext.defaultParallelism)
        active = dict(anchors)
        while active:
            steps += 1
            if steps > max_iter:
                raise RuntimeError(f"k-means still moves after {max_iter} steps")
            for fit, sums in _block_sums(blocks, active).items():
                sums += sure[fit]
                size = sums[:, :1]
                new = np.where(size > 0, sums[:, 1:-1] / np.maximum(size, 1), active[fit])
                if np.allclose(new, active[fit], rtol=0, atol=1e-12):
                    cost = sums[:, -1].sum() - (size * new ** 2).sum()
                    done[fit] = KMeansFit(len(new), new.tolist(), max(0.0, float(cost)))
                    del active[fit], now[fit]
                else:
                    now[fit] = active[fit] = new
                    if np.sqrt(((new - anchors[fit]) ** 2).sum(axis=1)).max() > reaches[fit]:
                        reaches[fit] *= 2
                        del active[fit]
        split.unpersist()
    return [done[fit] for fit in range(len(starts))]


def summed_up(points: DataFrame, most: int = 100_000) -> np.ndarray:
    """All points as the means of the cells of a grid, with their numbers of points; the finest grid with at most `most` cells."""
    fineness = 8.0
    while True:
        cells = points.groupBy(*[F.floor(F.col(z) * fineness).alias(f"_{z}") for z in Z_NAMES]).agg(
            *[F.avg(z).alias(z) for z in Z_NAMES], F.count("*").cast("double").alias("n"))
        got = cells.orderBy(*[f"_{z}" for z in Z_NAMES]).select(*Z_NAMES, "n").limit(most + 1).toPandas().to_numpy().T
        if got.shape[1] <= most:
            return np.ascontiguousarray(got)
        fineness /= 2


def _fit_cells(cells: np.ndarray, k: int, seed: int, max_iter: int = 300) -> np.ndarray:
    """k-means over cells weighted by their points, from centres drawn far apart (k-means++)."""
    x, n, rng = cells[:-1], cells[-1], np.random.default_rng(seed)
    centres = x[:, rng.choice(len(n), 1, p=n / n.sum())].T
    while len(centres) < k:
        far = n * _nearest(x, centres)[1]
        if not far.any():
            break
        centres = np.vstack([centres, x[:, rng.choice(len(n), p=far / far.sum())]])
    for _ in range(max_iter):
        labels = _nearest(x, centres)[0]
        size = np.bincount(labels, n, len(centres))[:, None]
        new = np.where(size > 0, np.stack([np.bincount(labels, n * v, len(centres)) for v in x], axis=1) / np.maximum(size, 1), centres)
        if np.allclose(new, centres, rtol=0, atol=1e-12):
            break
        centres = new
    return centres[np.lexsort(centres.T)]


def fit_kmeans_each(points: DataFrame, ks: list[int], restarts: int, seed: int = 42) -> list[KMeansFit]:
    """For each k the best of `restarts` fits by their cost over all points (ties to the earlier seed).

    Each restart finds its first centres from all points summed up in small cells, a task for each restart, and goes on
    over the points themselves to a fixed point. Restarts that have met at the same centres go on as one.
    """
    spark, cells = points.sparkSession, summed_up(points)
    if not cells.shape[1]:
        return [KMeansFit(k, [[0.0] * len(Z_NAMES)] * k, 0.0) for k in ks]

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, r in (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([r], pa.int32()), pa.array([_fit_cells(cells, k, seed + r).tobytes()])],
                                             names=["k", "restart", "centres"])

    tasks = spark.createDataFrame([(int(k), r) for k in ks for r in range(restarts)], "k int, restart int")
    found = tasks.repartition(spark.sparkContext.defaultParallelism).mapInArrow(begin, "k int, restart int, centres binary").collect()
    starts: list[tuple[int, np.ndarray]] = []
    for k, _, raw in sorted(found):
        centres = np.frombuffer(raw).reshape(-1, len(Z_NAMES))
        if not any(k == other and c.shape == centres.shape and np.allclose(c, centres, rtol=0, atol=1e-3) for other, c in starts):
            starts.append((k, centres))
    fits = lloyd_fixed_points(points, [c for _, c in starts])
    return [min((fit for (other, _), fit in zip(starts, fits) if other == k), key=lambda fit: fit.cost) for k in ks]


def fit_kmeans(points: DataFrame, k: int, restarts: int, seed: int = 42) -> KMeansFit:
    """The best of several fits (see `fit_kmeans_each`)."""
    return fit_kmeans_each(points, [k], restarts, seed)[0]


def renumber_by_score(assigned: DataFrame) -> DataFrame:
    """Clusters renumbered 0..k-1 by ascending mean raw credit score, with their labels."""
    means = assigned.groupBy("cluster").agg(F.avg("credit_score").alias("m")).collect()
    order = sorted(means, key=lambda r: (r["m"], r["cluster"]))
    mapping = {r["cluster"]: i for i, r in enumerate(order)}
    new = F.create_map(*[x for old, n in mapping.items() for x in (F.lit(old), F.lit(n))])
    labels = F.array(*[F.lit(l) for l in CLUSTER_LABELS])
    out = assigned.withColumn("cluster", new[F.col("cluster")].cast("int"))
    return out.withColumn("cluster_label", F.when(F.col("cluster") < len(CLUSTER_LABELS),
                                                   labels[F.col("cluster")]))


def segment_customers(customers: DataFrame, k: int = 4, restarts: int = 15, seed: int = 42) -> DataFrame:
    z = materialize(points(customers, "credit_score"))
    fit = fit_kmeans(z, k, restarts, seed)
    return renumber_by_score(assign(z, fit.centres)).select("customer_id", "cluster", "cluster_label")


def cluster_profiles(assigned: DataFrame, customers: DataFrame) -> DataFrame:
    j = assigned.select("customer_id", "cluster", "cluster_label").join(
        customers.select("customer_id", *SEGMENT_FEATURES), "customer_id", "inner")
    return j.groupBy("cluster", "cluster_label").agg(
        F.count("*").alias("count"),
        F.avg(F.col("credit_score").cast("double")).alias("avg_credit_score"),
        F.avg(F.col("annual_income").cast("double")).alias("avg_income"),
        F.avg(F.col("num_products").cast("double")).alias("avg_products"),
        F.avg(F.col("risk_tier").cast("double")).alias("avg_risk_tier"),
        F.avg(F.col("is_digital_customer").cast("int").cast("double")).alias("digital_pct"),
    )


def cluster_separation(assigned: DataFrame, customers: DataFrame) -> DataFrame:
    """Each cluster's size, centre, mean distance to the centre, and nearest other cluster; linear in the number of customers."""
    placed = materialize(points(customers).join(assigned, "customer_id"))
    by = ["cluster", "cluster_label"]
    found = {r["cluster"]: r for r in placed.groupBy(*by).agg(F.count("*").alias("size"), *[F.avg(z).alias(z) for z in Z_NAMES]).collect()}
    centres = {c: [r[z] for z in Z_NAMES] for c, r in found.items()}
    own = F.coalesce(*[F.when(F.col("cluster") == c, F.sqrt(_sqdist(centre))) for c, centre in centres.items()], F.lit(None).cast("double"))
    spreads = {r["cluster"]: r["spread"] for r in placed.groupBy("cluster").agg(F.avg(own).alias("spread")).collect()}
    rows = []
    for c, r in found.items():
        distance, nearest = min(((math.dist(centres[c], centres[o]), o) for o in centres if o != c), default=(None, None))
        rows.append((c, r["cluster_label"], r["size"], centres[c], spreads[c], nearest, distance))
    return placed.sparkSession.createDataFrame(rows, "cluster int, cluster_label string, size bigint, centre array<double>, spread double, "
                                                     "nearest_cluster int, nearest_distance double")


def _distance_sums(a: np.ndarray, b: np.ndarray, clusters: int) -> np.ndarray:
    """For each point of `a` the sum of its distances to the points of `b`, by their cluster; rows are a cluster and a point."""
    members = (b[:, :1] == np.arange(clusters)).astype(np.float64)
    across, out = np.ascontiguousarray(b[:, 1:].T), np.zeros((len(a), clusters))
    for i in range(0, len(a), 128):  # a few MB at a time
        part = a[i:i + 128, 1:]
        squares = np.zeros((len(part), len(b)))
        for j, other in enumerate(across):
            apart = part[:, j, None] - other
            apart *= apart
            squares += apart
        out[i:i + 128] = np.sqrt(squares, out=squares) @ members
    return out


def silhouette(points: DataFrame, cluster_col: str = "cluster", block_size: int = 2048) -> DataFrame:
    """Exact mean Euclidean silhouette.

    Points are packed into blocks of up to `block_size`, and each block meets all others. Tasks read the
    stored blocks in turn and add up distances as they go, so memory is that of a few blocks, and
    what is stored and shuffled grows with the number of points. The work is quadratic in it, as the exact measure
    requires, and spreads over all tasks.
    """
    columns = [F.col(cluster_col).cast("double").alias("cluster"), *Z_NAMES]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, block_size) for b in batches for i in range(0, b.num_rows, block_size)):
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]), pa.array([uuid.uuid4().hex])], names=["block", "name"])

    points = materialize(points.select(*columns))
    sizes = {int(r["cluster"]): r["count"] for r in points.groupBy("cluster").count().collect()}
    clusters, width = max(sizes, default=0) + 1, 1 + len(Z_NAMES)
    count = np.array([sizes.get(c, 0) for c in range(clusters)], dtype=np.float64)
    blocks = materialize(points.mapInArrow(pack, "block binary, name string"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda name, a, sums: pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([np.ascontiguousarray(a[:, 0]).tobytes()]), pa.array([sums.tobytes()])], names=["name", "own", "sums"])
        last = None
        for batch in batches:
            for name, one, other in zip(*batch.columns):
                a, b = (np.frombuffer(v.as_buffer()).reshape(-1, width) for v in (one, other))
                if last and last[0] != name.as_py():
                    yield row(*last)
                    last = None
                last = last or (name.as_py(), a.copy(), np.zeros((len(a), clusters)))
                last[2][:] += _distance_sums(a, b, clusters)
        if last:
            yield row(*last)

    def judge(parts: pd.DataFrame) -> pd.DataFrame:
        own = np.frombuffer(parts["own"].iloc[0]).astype(np.int64)
        sums = sum(np.frombuffer(s).reshape(-1, clusters) for s in parts["sums"])
        at = np.arange(len(own))
        inside = sums[at, own] / np.maximum(count[own] - 1, 1)
        means = np.where(count > 0, sums / np.maximum(count, 1), np.inf)
        means[at, own] = np.inf
        outside = means.min(axis=1)
        most = np.maximum(inside, outside)
        valid = (count[own] > 1) & np.isfinite(outside) & (most > 0)
        total = ((outside[valid] - inside[valid]) / most[valid]).sum()
        return pd.DataFrame({"total": [float(total)], "n": [len(own)]})

    others = blocks.select(F.col("block").alias("other")).coalesce(8)  # each block's sums come in so many parts
    sums = blocks.select("name", "block").crossJoin(others.hint("shuffle_replicate_nl")).mapInArrow(add_up, "name string, own binary, sums binary")
    return sums.groupBy("name").applyInPandas(judge, "total double, n long").agg(
        F.coalesce(F.sum("total") / F.sum("n"), F.lit(0.0)).alias("silhouette"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_points"))


def kmeans_sweep(points: DataFrame, ks=range(2, 9), restarts: int = 10, seed: int = 42) -> DataFrame:
    """Best inertia for each k, and the silhouette by squared Euclidean distance, whose cost is linear."""
    points = materialize(points)
    judge = ClusteringEvaluator(predictionCol="cluster", distanceMeasure="squaredEuclidean")
    rows = []
    for k, fit in zip(ks, fit_kmeans_each(points, list(ks), restarts, seed)):
        clustered = VectorAssembler(inputCols=Z_NAMES, outputCol="features").transform(assign(points, fit.centres))
        rows.append((int(k), float(fit.cost), float(judge.evaluate(clustered))))
    return points.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette double")
