"""How text filters interact: what each one removes in every order they could run in.

Which filters a document fails is one bit mask. All orders and steps follow from how many documents
of a part of the corpus have each mask, so documents are read once, whatever the number of orders.

The filter for repeated texts depends on the rest of the corpus: a document fails it if any document
with a smaller id has the same text. Files are processed as a stream of micro-batches whose state holds
the smallest id of each text. When a smaller id arrives later, the mask counted for the earlier
document is retracted and counted anew. A stopped run thus continues with the files it has not seen.
Texts share their state in buckets, as a call for each text would cost more than all the rest.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerframe.llm.storage import shared_folder
from ledgerframe.llm.text import map_texts

#: The filters by letter, each a bit of a mask: few words, repeated words, capitals, symbols, repeated text.
FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, REPEATED = (1 << i for i in range(5))

LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 100, 80, 10
_CAPITALS, _SYMBOLS, _INNER_BYTES = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))

#: Bytes of a stored table whose texts share one bucket of state.
BUCKET_BYTES = 2**24
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def text_failures(raw: bytes) -> int:
    """The mask of filters that a text fails by itself."""
    words = raw.split()  # at ASCII white space
    without = lambda drop: len(raw.translate(None, drop))
    return (SHORT * (len(words) < LEAST_WORDS)
            | REPETITIVE * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
            | CAPITALS * (100 * (len(raw) - without(_CAPITALS)) > MOST_CAPITALS_PERCENT * without(_INNER_BYTES))
            | SYMBOLS * (without(_SYMBOLS) < len(raw)))


def judged(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Each document with its `text` as a 128-bit hash, its mask so far, and whether that is `settled`.

    It is settled for documents without an id, which count as smaller than none, and for copies of a
    text of which the same task has seen a smaller id. These go to any bucket, so a text with very
    many copies sends few rows to its own.
    """
    def make():
        least: dict[bytes, int] = {}

        def apply(texts, ids):
            keys, masks = [hashlib.blake2b(raw, digest_size=16).digest() for raw in texts], [text_failures(raw) for raw in texts]
            settled = []
            for at, (key, number) in enumerate(zip(keys, ids)):
                copy = number is not None and number > least.get(key, number)
                settled.append(copy or number is None)
                if copy:
                    masks[at] |= REPEATED
                elif number is not None:
                    least[key] = number
            high, low = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2).T
            return {"high": high, "low": low, "settled": settled, "mask": masks}
        return apply

    parts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"),
                        F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"))
    return map_texts(parts, make, "high long, low long, settled boolean, mask int", "id", "text", keep=["part"], beside="id").withColumn(
        "named", F.expr("id is not null")).fillna(0, ["id"])


def settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count the masks of a bucket's new documents, retracting those of earlier ones that turn out to be copies.

    The state has the documents with the least id of each text, `rows` of them where rows repeat.
    """
    text, columns = ["high", "low"], ["id", "named", "part", "mask", "change"]
    new = pd.concat(frames).assign(rows=1, stored=False)
    yield new[new.settled].rename(columns={"rows": "change"})[columns]
    rows = new[~new.settled]
    if state.exists:
        rows = pd.concat([pa.ipc.open_stream(state.get[0]).read_pandas().assign(named=True, stored=True), rows])
    copy = rows.id > rows.groupby(text).id.transform("min")
    gone = rows[copy & rows.stored]
    yield gone.assign(change=-gone.rows)[columns]
    counted = rows[copy | ~rows.stored]
    yield counted.assign(change=counted.rows, mask=counted["mask"] | REPEATED * copy[copy | ~rows.stored])[columns]
    held = rows[~copy].groupby([*text, "id", "part", "mask"], as_index=False).rows.sum()
    table, out = pa.Table.from_pandas(held, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    state.update((out.getvalue().to_pybytes(),))


def document_stream(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    """The files of a Parquet table as a stream of micro-batches of about that size."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isFile():  # Spark streams folders, so take this one file of its folder
        return stream.option("pathGlobFilter", at.getName()).parquet(at.getParent().toString())
    return stream.parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(at).getLength()


def failure_counts(spark: SparkSession, path: str, root: str, batch_bytes: int, buckets: int, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Changes to the counts of documents by `part` and `mask`, with the `id` that each change is about.

    Processes the files of a Parquet table that `root` has not seen yet, and returns the changes of
    all files seen. `root` is a shared folder for the stream's progress and results; every run over
    it names the same number of buckets.
    """
    session = spark.newSession()  # for settings of its own
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    columns = "id long, named boolean, part string, mask int, change long"
    docs = judged(document_stream(session, path, batch_bytes), id_col, text_col, part_col)
    bucket = F.when(F.col("settled"), F.xxhash64("id")).otherwise(F.col("high"))
    changes = docs.withColumn("bucket", F.pmod(bucket, F.lit(buckets))).groupBy("bucket").applyInPandasWithState(
        settle, columns, "texts binary", "append", GroupStateTimeout.NoTimeout)
    changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/progress").trigger(
        availableNow=True).start(f"{root}/changes").awaitTermination()
    return spark.read.schema(columns).parquet(f"{root}/changes")


def steps(filters: str = FILTERS) -> list[tuple[str, int, int, int]]:
    """Every order of the filters with every step: the order, the step, its filter's bit and the bits before it."""
    out = []
    for order in permutations(filters):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << filters.index(letter)
            out.append(("".join(order), step, bit, before))
            before |= bit
    return out


def every_order(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, from documents counted by `part` and `mask`.

    `counts` has `documents`, `good` and `toxic`. For each part: `kept` after the step, `removed` at it,
    `redundant` (failing its filter but removed before), `unique_fails` (failing no other filter),
    `good_lost` and `toxic_lost` (removed at the step), and `shapley`, the filter's removals summed
    over all orders.
    """
    orders = steps(filters)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.arange(1 << len(filters))
        bit, before = (np.array([o[i] for o in orders])[:, None] for i in (2, 3))
        fails, removed_before = masks & bit != 0, masks & before != 0
        removes = (fails & ~removed_before).astype(np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            documents, good, toxic = np.zeros((3, len(masks)), dtype=np.int64)
            for c in row["masks"]:
                documents[c["mask"]], good[c["mask"]], toxic[c["mask"]] = c["documents"], c["good"], c["toxic"]
            removed = removes @ documents
            of_filter = {b: int(removed[bit[:, 0] == b].sum()) for b in set(bit[:, 0].tolist())}
            values = [(~fails & ~removed_before) @ documents, removed, (fails & removed_before) @ documents, documents[bit[:, 0]],
                      removes @ good, removes @ toxic, np.array([of_filter[b] for b in bit[:, 0].tolist()])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(orders)), pa.array([o[0] for o in orders]), pa.array([o[1] for o in orders], type=pa.int32()),
                 *(pa.array(v.astype(np.int64)) for v in values)], names=["part", "filter_order", "step", *names])

    each = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks"))  # one entry for each mask
    return each.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4, id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Interactions of the filters (see `every_order`) over a Parquet table of documents, by `part_col`.

    The table is processed in about `batches` micro-batches. `labels` marks some documents as good
    (`quality` 1) or toxic (`toxic` 1); a document with several rows there counts by the highest. Null
    texts are empty, a null part is the empty string, documents with equal ids are not copies of one
    another, other columns are ignored, and an empty table gives no rows.
    """
    size, root = stored_bytes(spark, path), f"{shared_folder(spark)}/filter-audit-{uuid.uuid4().hex}"
    changes = failure_counts(spark, path, root, max(1, size // batches), 64 + size // BUCKET_BYTES, id_col, text_col, part_col)
    return every_order(with_labels(changes, labels, id_col))


def with_labels(changes: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents by part and mask, and how many of them are labelled good and toxic."""
    marks = labels.where(labels[id_col].isNotNull()).groupBy(labels[id_col].cast("long").alias("id"), F.lit(True).alias("named")).agg(
        F.max((labels["quality"] == 1).cast("long")).alias("quality"), F.max((labels["toxic"] == 1).cast("long")).alias("toxic"))
    change, total = F.col("change"), lambda c: F.coalesce(F.sum(c), F.lit(0))
    return changes.join(marks, ["id", "named"], "left").groupBy("part", "mask").agg(
        F.sum(change).alias("documents"), total(change * F.col("quality")).alias("good"), total(change * F.col("toxic")).alias("toxic"))
