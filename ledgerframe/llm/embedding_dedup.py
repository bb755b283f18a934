"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects vectors to eight random directions and rounds the result to the
nearest point of the E8 lattice, the densest packing in eight dimensions, so a cell is nearly round
and near vectors rarely fall apart. A vector lives in its own cell and also probes the neighbouring
cells that it is closest to. Pairs that meet are verified by their exact cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.blocks import groups, in_one_task, roots
from ledgerframe.llm.components import components
from ledgerframe.llm.storage import stored
from ledgerframe.llm.text import mix

TABLES = 6
PROBES = 4
#: Size of a cell; a vector at cosine 0.93 meets its partner in one table two times in three.
CELL = 1.6
#: Vectors of a cell that one task compares with as many others at a time.
BLOCK = 1500


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to the neighbouring cells."""
    out = []
    for i, j in itertools.combinations(range(8), 2):
        for signs in itertools.product((1.0, -1.0), repeat=2):
            v = np.zeros(8)
            v[[i, j]] = signs
            out.append(v)
    out += [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.stack(out)


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum: the worst rounded coordinate goes the other way if need be."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x - near)[odd].argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest points of E8: of the even integer points and of the same points moved by one half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each unit vector its cells, PROBES for each table, its own cell first; labels and lengths have separate cells."""
    out = np.empty((len(vectors), TABLES * PROBES), dtype=np.int64)
    moves = lattice_neighbours()
    for table in range(TABLES):
        rng = np.random.default_rng(100 + table)
        x = vectors @ rng.normal(0, 1 / CELL, (vectors.shape[1], 8))
        own = nearest_lattice_point(x)
        best = np.argsort(-((x - own) @ moves.T), axis=1, kind="stable")[:, :PROBES - 1]
        for probe in range(PROBES):
            point = own if probe == 0 else own + moves[best[:, probe - 1]]
            h = mix(mix(labels.astype(np.uint64) * np.uint64(TABLES) + np.uint64(table)) + np.uint64(vectors.shape[1]))
            for axis in range(8):
                h = mix(h + (2 * point[:, axis]).astype(np.int64).astype(np.uint64))
            out[:, table * PROBES + probe] = h.astype(np.int64)
    return out


def place(vectors: DataFrame) -> DataFrame:
    """Unit vectors with their cells; vectors that cannot link are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, v, label) for i, v, label in zip(*(c.to_pylist() for c in batch.columns)) if v and label is not None and None not in v]
            for size in {len(v) for _, v, _ in rows}:
                ids, same, labels = zip(*(r for r in rows if len(r[1]) == size))
                x = np.array(same, dtype=np.float64)
                top = np.abs(x).max(axis=1)
                good = np.isfinite(top) & (top > 0)
                x = x[good] / top[good, None]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                places = cells(x, np.array(labels, dtype=np.int64)[good])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(ids, dtype=np.int64)[good]), pa.array([v.tobytes() for v in x], type=pa.binary()),
                     pa.array(list(places), type=pa.list_(pa.int64()))], names=["id", "vector", "cells"])

    return vectors.mapInArrow(run, "id long, vector binary, cells array<long>")


def meetings(cell: int, ids: np.ndarray, x: np.ndarray, places: np.ndarray, lives: np.ndarray, visits: np.ndarray,
             least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links first seen in this cell, between its residents and its visitors.

    A pair can meet in several cells; it counts in the least of them, so each link is counted once.
    Returns ids, their numbers of links, and for each the least id it is connected to by these links.
    """
    guests, hosts = np.flatnonzero(visits), np.flatnonzero(lives)
    links = np.zeros(len(ids), dtype=np.int64)
    own = places[:, ::PROBES]
    pairs = []
    for at in range(0, len(guests), 256):
        some = guests[at:at + 256]
        i, j = np.nonzero(x[some] @ x[hosts].T >= least)
        i, j = some[i], hosts[j]
        # Where both live here each pair shows twice.
        both = (own[i] == cell).any(axis=1)
        keep = np.where(both, ids[i] < ids[j], ids[i] != ids[j])
        i, j = i[keep], j[keep]
        first = np.ones(len(i), dtype=bool)
        for a, b in ((i, j), (j, i)):
            for table in range(TABLES):
                home = own[b, table]
                met = (places[a, table * PROBES:(table + 1) * PROBES] == home[:, None]).any(axis=1)
                first &= ~(met & (home < cell))
        i, j = i[first], j[first]
        links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        pairs.append((i, j))
    root = roots(ids, *(np.concatenate(side) for side in zip(*pairs))) if pairs else ids
    linked = links > 0
    return ids[linked], links[linked], root[linked]


def compare(blocks: DataFrame, least: float) -> DataFrame:
    """Run `meetings` on each group of rows with equal cell and block numbers; rows come sorted by them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 3):
            lives, visits = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("lives", "visits"))
            if len(lives) < 2 or not lives.any() or not visits.any():
                continue
            x = np.frombuffer(b"".join(rows.column("vector").to_pylist()), dtype=np.float64).reshape(len(lives), -1)
            places = rows.column("cells").flatten().to_numpy().reshape(len(x), -1)
            found = meetings(rows.column(0)[0].as_py(), rows.column("id").to_numpy(), x, places, lives, visits, least)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["id", "links", "root"])

    return blocks.mapInArrow(run, "id long, links long, root long")


def near_duplicate_embeddings(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                              vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links, component and survivor of vectors with equal labels and a cosine of at least `cosine`.

    One row per id: `n_links`, `component_id` (the smallest id that links reach, itself included) and
    `kept`. Vectors that are null, zero or hold null or non-finite numbers, and those without a label, link
    with nothing; vectors of different lengths don't link. Rows that repeat an id count once, with the smallest label and
    vector; rows without an id are left out; other columns are ignored. A crowded cell is split into
    blocks that are compared two by two, in separate tasks.
    """
    unique = vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))).alias("row"))
    placed = stored(place(unique.select("id", "row.vector", "row.label")))
    visits = placed.select("id", F.posexplode("cells").alias("slot", "cell")).groupBy("id", "cell").agg(
        F.max(F.col("slot") % PROBES == 0).alias("lives"))
    crowds = visits.groupBy("cell").agg(F.count("*").alias("visitors"), F.count_if("lives").alias("residents")).where(
        "visitors > 1 and residents > 0").select(F.col("cell").alias("in_cell"), F.ceil(F.col("visitors") / BLOCK).alias("visitor_blocks"),
                                                 F.ceil(F.col("residents") / BLOCK).alias("resident_blocks"))
    hashed = F.xxhash64("id")
    roles = visits.join(crowds, F.col("cell") == F.col("in_cell")).withColumn("row", F.pmod(hashed, "visitor_blocks")).withColumn(
        "column", F.pmod(hashed, "resident_blocks"))
    # A vector visits with its row of blocks and lives in its column of blocks.
    as_visitor = roles.select("id", "cell", "row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("resident_blocks") - 1)).alias("column"),
                              F.lit(True).alias("visits"), F.lit(False).alias("lives"))
    as_resident = roles.where("lives").select("id", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("visitor_blocks") - 1)).alias("row"),
                                              "column", F.lit(False).alias("visits"), F.lit(True).alias("lives"))
    members = as_visitor.unionByName(as_resident).groupBy("cell", "row", "column", "id").agg(
        F.max("visits").alias("visits"), F.max("lives").alias("lives"))
    keys = ["cell", "row", "column"]
    blocks = members.join(placed, "id").select(*keys, "id", "vector", "cells", "visits", "lives")
    found = stored(compare(in_one_task(blocks, *keys), cosine))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    return unique.select("id").join(counts, "id", "left").join(reached, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).withColumn("kept", F.col(id_col) == F.col("component_id"))
