"""Bounded samples of labelled texts for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Texts of at most `rows` labelled documents as (id, text, label), the same ones for the same ids.

    Ids are taken in the order of their hashes, which has nothing to do with their labels. Rows
    without an id or label, and labels of unknown documents, are left out.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        id_col, F.col(label_col).cast("int").alias("_label")).orderBy(F.xxhash64(id_col), id_col, "_label").limit(rows)
    return docs.select(docs[id_col], docs[text_col]).join(F.broadcast(chosen), id_col)
