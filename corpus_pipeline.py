"""From raw documents to packed training sequences, in five stages.

Every stage takes `(spark, docs, sf_dir)` and works on all documents that the stage before kept. Its
result is written as Parquet and read again as the next stage's documents, so a stage can be
repeated without those before it. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm import toxicity
from ledgerframe.llm.minhash_dedup import near_duplicates
from ledgerframe.llm.packing import pack_documents
from ledgerframe.llm.quality_rules import quality_rules
from ledgerframe.llm.queries import tokenizer
from ledgerframe.llm.repeated_passages import remove_repeated_passages
from ledgerframe.llm.storage import shared_folder, small_side, stored


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of each row's own, as ids may repeat or be null, and that column's name.

    Rows of files are numbered by file and place, so every pass over them sees the same keys. Documents
    that come from elsewhere are stored first.
    """
    key = max(docs.columns, key=len) + "_row"  # no column has this name
    try:
        place = docs.metadataColumn("_metadata")
        found = docs.select("*", place["file_path"].alias(f"{key}_file"), place["row_index"].alias(key))
    except AnalysisException:
        return stored(docs.withColumn(key, F.monotonically_increasing_id())), key
    files = found.select(f"{key}_file").distinct()
    numbers = small_side(files.withColumn(f"{key}_number", F.row_number().over(Window.orderBy(f"{key}_file"))))
    return found.join(numbers, f"{key}_file").withColumn(key, F.col(f"{key}_number") * F.lit(2**40) + F.col(key)).select(*docs.columns, key), key


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with all columns but id and text under names that no operator uses, and their own names."""
    names = {f"_{i}": c for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.withColumnsRenamed({c: n for n, c in names.items()}), names


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones scores as toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    plain, names = set_aside(docs)
    kept = toxicity.score(plain, model, keep=("text", *names)).where("score < 0.3").drop("score")
    return kept.withColumnsRenamed(names).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows, key = numbered(docs)
    kept = quality_rules(rows, tokenizer("piece_bpe_32k.model"), id_col=key).where("kept").select(key)
    return rows.join(kept, key, "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that of the least id: five-word shingles, similarity of 0.8 or more."""
    rows, key = numbered(docs)
    groups = near_duplicates(rows, id_col=key).select(key, F.col("component_id").alias("_group"))
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("_group").agg(least.alias("_least"))
    return rows.join(kept.select(F.col("_least")[key].alias(key)), key, "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in several places from the texts; a text of nothing else becomes empty."""
    plain, names = set_aside(docs)
    rest = remove_repeated_passages(plain, keep=tuple(names), as_text=True).select("doc_id", F.col("remaining").alias("text"), *names)
    return rest.withColumnsRenamed(names).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; each run writes to a new folder under the shared one."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
