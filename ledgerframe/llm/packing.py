"""Packing tokenised documents into fixed-length training sequences with little padding.

Documents are cut into full pieces and one remainder. Packing works on the histogram of piece
lengths, never on single pieces: lengths are placed longest first, each into the shortest pack so
far, and only the counts of equal packing patterns are updated. A histogram has at most as many
bins as a sequence has tokens, so this part is small whatever the corpus. Pieces then find their
place by rank: the r-th piece of a length takes the r-th slot that the patterns offer for it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.storage import stored
from ledgerframe.llm.text import map_texts

#: Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 10_000

#: How the byte-level tokenizer splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoding(rank_file: str, special: str):
    """The byte-level encoding of a rank file; the special token takes the first free id."""
    import base64

    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={special: len(ranks)})


def token_pieces(docs: DataFrame, rank_file: str, size: int = 1024, end_id: int = 0, special: str = "<|endoftext|>",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most `size` tokens of each text, each text followed by `end_id`.

    Columns: the id, `start` (tokens of its text before the piece), `length`, `doc_tokens` and
    `coded_ids`, which `decoded` turns into token ids; they are compressed, as pieces are stored and
    exchanged. Null and empty texts give one piece that holds `end_id`.
    """
    def make():
        encode = encoding(rank_file, special).encode_to_numpy
        end = np.array([end_id], dtype="<u4").tobytes()
        compress = pa.Codec("zstd").compress

        def apply(texts):
            rows = {name: [] for name in ("_row", "start", "length", "doc_tokens", "coded_ids")}
            for row, text in enumerate(texts):
                ids = encode(text.decode("utf-8", "replace"), allowed_special={special}).astype("<u4").tobytes() + end
                for start in range(0, len(ids), 4 * size):
                    piece = ids[start:start + 4 * size]
                    rows["_row"].append(row)
                    rows["start"].append(start // 4)
                    rows["length"].append(len(piece) // 4)
                    rows["doc_tokens"].append(len(ids) // 4)
                    rows["coded_ids"].append(compress(piece, asbytes=True))
            return rows
        return apply

    return map_texts(docs, make, "start long, length long, doc_tokens long, coded_ids binary", id_col, text_col)


def decoded(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Pieces with their token ids, `ids`, as little-endian unsigned 32-bit integers in place of `coded_ids`."""
    def make():
        decompress = pa.Codec("zstd").decompress
        return lambda coded, lengths: {"ids": [decompress(c, 4 * n, asbytes=True) for c, n in zip(coded, lengths)]}

    others = [c for c in pieces.columns if c not in (id_col, "coded_ids")]
    return map_texts(pieces, make, "ids binary", id_col, "coded_ids", keep=others, beside="length")


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs as (piece lengths, count), from the number of pieces of each length.

    Longest lengths go first, each into the shortest pack with room; equal packs share one entry.
    """
    by_used: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        # Packs made for this length wait until it is placed, and may then take another piece of it.
        while left:
            used = min(by_used, default=size)
            if used + length > size:
                fresh = max(1, size // length)
                for pieces, packs in ((fresh, left // fresh), (left % fresh, 1)):
                    if pieces and packs:
                        by_used.setdefault(pieces * length, []).append(((length,) * pieces, packs))
                left = 0
                continue
            pattern, packs = by_used[used].pop()
            if not by_used[used]:
                del by_used[used]
            taken = min(left, packs)
            by_used.setdefault(used + length, []).append((pattern + (length,), taken))
            if packs > taken:
                by_used.setdefault(used, []).append((pattern, packs - taken))
            left -= taken
    return [entry for used in sorted(by_used) for entry in by_used[used]]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Runs of slots as (length, first rank, rank past the last, first sequence, offset in it)."""
    out, taken, sequence = [], {}, 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            taken[length] = first + packs
            out.append((length, first, first + packs, sequence, offset))
            offset += length
        sequence += packs
    return out


def pack(pieces: DataFrame, size: int = 1024, length_col: str = "length") -> DataFrame:
    """Give each piece a `sequence_id` and its `offset` there; offsets leave no gap.

    `pieces` is read several times and should be stored. Lengths lie in 1..size. A frequent length
    is ranked in many groups, so no task receives all pieces of a length. An empty table gives an
    empty result.
    """
    spark = pieces.sparkSession
    histogram = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}  # at most `size` rows
    groups = max(1, max(histogram.values(), default=0) // RANKED_TOGETHER)
    key = F.pmod(F.xxhash64(*[c for c in pieces.columns if c != length_col]), F.lit(groups))
    grouped = pieces.withColumn("_group", key)
    before = Window.partitionBy("_length").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    firsts = grouped.groupBy(F.col(length_col).alias("_length"), F.col("_group").alias("_of")).count().select(
        "_length", "_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy(length_col, "_group").orderBy(F.xxhash64(*pieces.columns))
    ranked = grouped.withColumn("_in_group", F.row_number().over(order) - 1).join(
        firsts, (F.col(length_col) == F.col("_length")) & (F.col("_group") == F.col("_of")))
    places = spark.createDataFrame(slots(packing_patterns(histogram, size)),
                                   "_for long, _from long, _to long, _sequence long, offset long")
    rank = F.col("_first") + F.col("_in_group")
    return ranked.join(F.broadcast(places), (F.col(length_col) == F.col("_for")) & (rank >= F.col("_from")) & (
        rank < F.col("_to"))).select(*pieces.columns, (F.col("_sequence") + rank - F.col("_from")).alias("sequence_id"),
                                     "offset")


def pack_documents(docs: DataFrame, rank_file: str, size: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack all their tokens into sequences of at most `size` tokens.

    One row per piece: its id, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`, the
    token ids as little-endian unsigned 32-bit integers. The ids of a sequence's pieces, joined in the
    order of `offset`, are the sequence. Null and empty texts give one token; repeated rows are packed
    once for each row; other columns are ignored.
    """
    return decoded(pack(stored(token_pieces(docs, rank_file, size, id_col=id_col, text_col=text_col)), size), id_col)
