"""Jobs of this package over a folder of tables: `(spark, folder)` in, the full result out."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import quality_classifier, toxicity
from ledgerframe.llm.bpe import encode_and_decode
from ledgerframe.llm.embedding_dedup import near_duplicate_embeddings
from ledgerframe.llm.filter_audit import audit_filters
from ledgerframe.llm.licence_scan import scan_licences
from ledgerframe.llm.minhash_dedup import near_duplicates
from ledgerframe.llm.packing import pack_documents
from ledgerframe.llm.quality_rules import quality_rules
from ledgerframe.llm.repeated_passages import remove_repeated_passages
from ledgerframe.llm.storage import shared_folder
from ledgerframe.llm.token_counts import count_tokens
from ledgerframe.llm.token_files import read_token_files, write_token_files


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(documents(spark, folder), tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 1,024 tokens, with a digest of each piece."""
    packed = pack_documents(documents(spark, folder), tokenizer("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those beyond a 2,048-token context."""
    return count_tokens(documents(spark, folder), tokenizer("word_bpe_49k.json"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether quality rules keep it."""
    return quality_rules(documents(spark, folder), tokenizer("piece_bpe_32k.model")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "byte_share", "token_entropy")


def licence_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licence wording found in every document."""
    return scan_licences(documents(spark, folder))


def scored(spark: SparkSession, folder: str, classifier, label: str, folds: int, fold: int) -> DataFrame:
    """Scores of all documents from a model that has not seen the labels of one fold of ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = classifier.train(docs, labels.where(~held_out), label)
    return classifier.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                                (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out to test the model."""
    return scored(spark, folder, toxicity, "toxic", folds=4, fold=2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is; a fifth of the labels is held out to test the model."""
    return scored(spark, folder, quality_classifier, "quality", folds=5, fold=0)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings of the same label."""
    return near_duplicate_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs, and whom each group keeps."""
    return near_duplicates(documents(spark, folder), percent=80, words=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids stand in binary files of the whole corpus, with a digest read back from them."""
    files = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, folder), tokenizer("word_bpe_49k.json"), files, end_id=1)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every language, at every step of every order of the filters."""
    return audit_filters(spark, f"{folder}/documents.parquet", spark.read.parquet(f"{folder}/labels.parquet"))
