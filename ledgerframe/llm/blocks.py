"""Comparing the members of crowded groups in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import stored


def crowded(members: DataFrame, key: str, size: int) -> DataFrame:
    """Deal the members of each group to blocks of about `size`, so that any two of them meet in one.

    `members` has one row per member and group, with an `id`. Groups of one member are left out. The
    result adds `row` and `column`: a group's block numbers, of which a member's own is one.
    """
    crowds = stored(members.groupBy(F.col(key).alias("_in")).agg(F.count("*").alias("_n")).where("_n > 1"))
    blocks = F.ceil(F.col("_n") / size)
    own = F.pmod(F.xxhash64("id"), blocks)
    dealt = members.join(crowds, F.col(key) == F.col("_in")).withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return dealt.withColumn("row", F.least("_own", "_other")).withColumn("column", F.greatest("_own", "_other")).drop(
        "_in", "_n", "_own", "_other")


def in_one_task(members: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each group of equal keys together, one after another."""
    return members.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The batches of a task cut anew, so that rows with equal values in the first `keys` columns stay together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = group_bounds(batch, keys)
        if rest and any(rest[0].column(k)[0].as_py() != batch.column(k)[0].as_py() for k in range(keys)):
            yield pa.concat_batches(rest)
            rest = []
        if len(bounds) > 2:
            yield pa.concat_batches([*rest, batch.slice(0, bounds[-2])])
            rest = []
        rest.append(batch.slice(bounds[-2]))
    if rest:
        yield pa.concat_batches(rest)


def group_bounds(batch: pa.RecordBatch, keys: int) -> list[int]:
    """Where runs of rows with equal values in the first `keys` integer columns start, and the number of rows."""
    values = np.stack([batch.column(k).to_numpy() for k in range(keys)], axis=1)
    return [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]


def few_groups(batches: Iterator[pa.RecordBatch], keys: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Whole groups together in parts of at least `rows` rows, so that a part is larger only by its last group."""
    for batch in whole_groups(batches, keys):
        start = 0
        for end in group_bounds(batch, keys)[1:]:
            if end - start >= rows or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start = end


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The runs of rows with equal values in the first `keys` integer columns, over the batches of a task."""
    for batch in whole_groups(batches, keys):
        bounds = group_bounds(batch, keys)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def roots(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each id the least id that the links between positions i and j lead to."""
    root = ids.copy()
    while len(i):
        low = np.minimum(root[i], root[j])
        if (root[i] == low).all() and (root[j] == low).all():
            break
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
    return root
