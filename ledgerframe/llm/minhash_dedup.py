"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each document's minima under many hash functions form bands; documents that share a band are
candidates. Of every minimum only the lowest bit is kept, so a signature is two 64-bit numbers. Two
unrelated minima agree in that bit half of the time; counting equal bits and correcting for this estimates the
similarity, and pairs far below the limit go. What is left falls into small clusters, in which
every pair's similarity is computed from the full sets.

Documents with equal sets are represented by the one with the smallest id throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.blocks import crowded, groups, in_one_task, roots
from ledgerframe.llm.components import components
from ledgerframe.llm.storage import stored
from ledgerframe.llm.text import SPACED, map_texts, mix, word_hashes

#: Hash functions, and how the first BANDS * ROWS of them form bands. At a similarity of 0.8 a pair shares no
#: band once in 20,000 times.
FUNCTIONS, BANDS, ROWS = 128, 25, 5
#: How far below the limit an estimate may fall: four standard errors at a similarity of 0.8.
SLACK = 0.22
#: Signatures, and full sets, that one task compares with as many others at a time.
SIGNATURES_TOGETHER, SETS_TOGETHER = 2000, 500

_MULTIPLIERS = np.random.default_rng(3).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(raw: bytes, words: int) -> np.ndarray:
    """The sorted distinct shingles of a text, as hashes; a shorter text is one shingle, one without words none."""
    w = word_hashes(raw, SPACED)
    n = max(1, len(w) - words + 1) if len(w) else 0
    h = np.zeros(n, dtype=np.uint64)
    for i in range(min(words, len(w))):
        h = mix(h + w[i:i + n])
    return np.unique(h)


def set_key(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function."""
    least = np.full(FUNCTIONS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(found), 1024):
        least = np.minimum(least, (found[at:at + 1024, None] * _MULTIPLIERS).min(axis=0))
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """One hash for each band of minima."""
    rows = least[:BANDS * ROWS].reshape(BANDS, ROWS)
    h = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        h = mix(h + rows[:, i])
    return h.astype(np.int64)


def signature(least: np.ndarray) -> np.ndarray:
    """One bit of each minimum, packed into two numbers."""
    return np.packbits((mix(least) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def alike(signatures: np.ndarray, at: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of `at` and all signatures whose similarity, corrected for chance agreement, may reach `least`."""
    differ = np.bitwise_count(signatures[at, None, :] ^ signatures[None, :, :]).sum(axis=2, dtype=np.int64)
    i, j = np.nonzero(1 - 2 * differ / FUNCTIONS >= least)
    return at[i], j


def cluster(members: DataFrame, least: float) -> DataFrame:
    """Links between members of a block whose signatures agree enough, as few as connect them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 3):
            ids = rows.column("id").to_numpy()
            signatures = np.stack([rows.column(c).to_numpy().view(np.uint64) for c in ("low", "high")], axis=1)
            found = [alike(signatures, np.arange(at, min(at + 256, len(ids))), least) for at in range(0, len(ids), 256)]
            root = roots(ids, *(np.concatenate(side) for side in zip(*found)))
            linked = root != ids
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root[linked])], names=["a", "b"])

    return members.mapInArrow(run, "a long, b long")


def confirm(members: DataFrame, percent: int) -> DataFrame:
    """Links between members of a block whose full sets are similar enough, as few as connect them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, 3):
            ids = rows.column("id").to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in rows.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            values, places = np.unique(np.concatenate(sets), return_inverse=True)
            firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            inside, root = np.zeros(len(values), dtype=np.int32), ids.copy()
            for i in range(len(ids) - 1):
                if (root[i:] == root[i]).all():
                    continue
                own = places[firsts[i]:firsts[i] + sizes[i]]
                inside[own] = 1
                common = np.add.reduceat(inside[places[firsts[i]:]], firsts[i:] - firsts[i])
                inside[own] = 0
                near = 100 * common >= percent * (sizes[i] + sizes[i:] - common)
                joined = np.unique(root[i:][near])
                root[np.isin(root, joined)] = joined[0]
            linked = root != ids
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root[linked])], names=["a", "b"])

    return members.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least `percent`.

    One row per input row: `n_shingles`, `component_id` (the smallest id that links reach, itself
    included) and `kept` (that id is its own). Texts without words, null ones included, link with
    nothing. Rows that repeat an id are kept or dropped together. Other columns are ignored.
    """
    def describe():
        def apply(texts):
            sets = [shingles(t, words) for t in texts]
            least = [minima(s) for s in sets]
            signatures = np.stack([signature(m) for m in least])
            return {"n_shingles": [len(s) for s in sets], "set_key": [set_key(s) for s in sets],
                    "bands": [bands(m) for m in least], "low": signatures[:, 0], "high": signatures[:, 1]}
        return apply

    def full_sets():
        def apply(texts):
            sets = [shingles(t, words) for t in texts]
            return {"found_key": [set_key(s) for s in sets], "shingles": [s.tobytes() for s in sets]}
        return apply

    described = stored(map_texts(docs, describe, "n_shingles long, set_key binary, bands array<long>, low long, high long",
                                 id_col, text_col))
    classes = stored(described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.col(id_col).cast("long")).alias("id"), F.first("bands").alias("bands"), F.first("low").alias("low"), F.first("high").alias("high")))
    blocks = ["band", "row", "column"]
    together = crowded(classes.select("id", "low", "high", F.explode("bands").alias("band")), "band", SIGNATURES_TOGETHER)
    guessed = components(cluster(in_one_task(together.select(*blocks, "id", "low", "high"), *blocks), percent / 100 - SLACK))
    # The clusters' least members have no row of their own in `guessed`.
    clusters = guessed.unionByName(guessed.select(F.col("component").alias("node"), "component").distinct())
    wanted = stored(classes.select("id", "set_key").join(clusters, F.col("id") == F.col("node")).select("id", "set_key", "component"))
    texts = docs.select(docs[id_col].cast("long").alias("_id"), docs[text_col].alias("_text")).join(wanted, F.col("_id") == F.col("id"))
    sets = map_texts(texts, full_sets, "found_key binary, shingles binary", "id", "_text", keep=["component", "set_key"]).where(
        "found_key = set_key").dropDuplicates(["id", "set_key"])
    blocks = ["component", "row", "column"]
    links = confirm(in_one_task(crowded(stored(sets), "component", SETS_TOGETHER).select(*blocks, "id", "shingles"), *blocks), percent)
    reached = components(links)
    groups_of = stored(classes.select("set_key", "id").join(reached, F.col("id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id")))
    return described.select(id_col, "n_shingles", "set_key").join(groups_of, "set_key", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id")).withColumn(
            "kept", F.col(id_col).eqNullSafe(F.col("component_id")))
