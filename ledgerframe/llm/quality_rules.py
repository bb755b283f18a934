"""Quality rules: plain text measures, and how well a public tokenizer vocabulary fits a text.

A vocabulary spends few tokens on text like its training data and many on noise. Three measures
show this: characters per token, the share of tokens that are single fallback bytes, and the
entropy of a text's tokens. What is normal differs between languages, so each language gets its
own band, around the median of its documents that pass the plain rules; a document outside a band
is rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import small_side, stored
from ledgerframe.llm.text import SPACED, map_texts, mix, prefix_hashes, span_hashes, word_spans

WINDOW = 5
KEPT_WORDS, KEPT_LENGTH = 400_000, 48
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "chars_per_token double, byte_share double, token_entropy double")


def plain_measures(raw: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated five-word windows."""
    a = np.frombuffer(raw, dtype=np.uint8)
    starts, ends = word_spans(raw, SPACED)
    chars = int(np.count_nonzero(_STARTS_CHARACTER[a] & SPACED[a]))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if (n := len(starts) - WINDOW + 1) > 1:
        words = span_hashes(prefix_hashes(raw), starts, ends)
        windows = np.zeros(n, dtype=np.uint64)
        for i in range(WINDOW):
            windows = mix(windows + words[i:i + n])
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            again = np.zeros(n, dtype=bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            edges = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(edges, np.flatnonzero(again), 1)
            np.add.at(edges, np.flatnonzero(again) + WINDOW, -1)
            repeated = int(np.count_nonzero(np.cumsum(edges)))
    return len(starts), chars, int(np.count_nonzero(_SYMBOL[a])), len(lines) - len(set(lines)), repeated


class Fertility:
    """Token measures of texts under a `sentencepiece` vocabulary with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.library.is_byte(i) for i in range(self.library.get_piece_size())])
        self.words: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> np.ndarray:
        """Token ids of words, each encoded on its own."""
        known = self.words
        try:
            return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4")
        except KeyError:
            new = list({w for w in words if w not in known})
            coded = self.library.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            found = {w: np.array(i, dtype="<u4").tobytes() for w, i in zip(new, coded)}
            ids = b"".join([found[w] if w in found else known[w] for w in words])
            if len(known) + len(found) > KEPT_WORDS:
                known.clear()
            known.update((w, i) for w, i in found.items() if len(w) <= KEPT_LENGTH)
            return np.frombuffer(ids, dtype="<u4")

    def measures(self, raw: bytes, chars: int) -> tuple[float, float, float]:
        """Characters per token, share of fallback bytes, and token entropy relative to its maximum."""
        ids = self.ids(raw.split())
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.bincount(ids)
        p = counts[counts > 0] / len(ids)
        entropy = float(-(p * np.log2(p)).sum()) / max(1.0, np.log2(len(ids)))
        return chars / len(ids), float(self.is_byte[ids].mean()), entropy


@lru_cache(maxsize=1)
def fertility(model_file: str) -> Fertility:
    """One vocabulary per worker process."""
    return Fertility(model_file)


def measure(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
            group_col: str = "lang") -> DataFrame:
    """All measures of each text, with its id and group; null and empty texts have zeros."""
    def make():
        fit = fertility(model_file)
        names = [c.split()[0] for c in MEASURES.split(", ")]

        def apply(texts):
            rows = []
            for raw in texts:
                plain = plain_measures(raw)
                rows.append((*plain, *fit.measures(raw, plain[1])))
            return dict(zip(names, zip(*rows)))
        return apply

    return map_texts(docs, make, MEASURES, id_col, text_col, keep=[group_col])


def with_verdict(measured: DataFrame, group_col: str = "lang", width: float = 5.0, least_spread: float = 0.5,
                 entropy_slack: float = 0.35, byte_slack: float = 0.2) -> DataFrame:
    """Add `base_failed` and `kept` to measured texts.

    The plain rules fail texts under ten words and those with over a fifth of their words in repeated
    five-word windows. Bands come from all texts of a group (null is a group too) that pass. The
    characters per token of a text vary with one over the root of its tokens, so their distance from
    the group's median is scaled by that root; the band is `width` robust deviations either way.
    Entropy may fall `entropy_slack` below, and the share of fallback bytes `byte_slack` above, the
    group's median. `measured` is read three times and should be stored.
    """
    rows = measured.withColumn("base_failed", (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).withColumn("_group", F.coalesce(F.col(group_col), F.lit("")))
    passing = rows.where(~F.col("base_failed"))
    median = lambda c: F.percentile_approx(c, 0.5, 10_000)
    middle = small_side(passing.groupBy("_group").agg(
        median("chars_per_token").alias("_fit"), median("byte_share").alias("_bytes"), median("token_entropy").alias("_entropy")))
    tokens = F.when(F.col("chars_per_token") > 0, F.col("word_chars") / F.col("chars_per_token")).otherwise(0)
    distance = F.abs(F.col("chars_per_token") - F.col("_fit")) * F.sqrt(tokens)
    spread = passing.join(middle, "_group").groupBy("_group").agg((1.4826 * median(distance)).alias("_spread"))
    inside = (distance <= width * F.greatest("_spread", F.lit(least_spread))) & (
        F.col("token_entropy") >= F.col("_entropy") - entropy_slack) & (F.col("byte_share") <= F.col("_bytes") + byte_slack)
    return rows.join(small_side(middle.join(spread, "_group")), "_group", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).select(
            *measured.columns, "base_failed", "kept")


def quality_rules(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                  group_col: str = "lang") -> DataFrame:
    """Measures and verdict of each text under plain rules and its language's token bands.

    Null and empty texts fail the plain rules. Each input row gives one row and repeated rows count
    each time in the bands; further columns are ignored; an empty table gives an empty result.
    """
    return with_verdict(stored(measure(docs, model_file, id_col, text_col, group_col)), group_col)
