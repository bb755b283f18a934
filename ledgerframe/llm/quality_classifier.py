"""Quality scores from pairwise preferences (the Bradley-Terry model).

Labels say which texts are good and which are poor. Every pair of a good and a poor text
is a preference; the model learns a score so that the chance of preferring one text is the logistic
function of the difference of scores. Scores depend on simple measures of a text, each in a few bands,
so that both too little and too much can count against it. The cut between good and poor is the quantile of the
labelled texts' scores that leaves their share of poor texts below it.

All labelled texts take part. Tasks learn from groups of them that hash values of ids form, and the model has the mean of
the groups' scores, weighted by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.quality_rules import plain_measures
from ledgerframe.llm.storage import stored
from ledgerframe.llm.text import map_texts

#: A score at the cut; texts from here on count as good.
AT_CUT = 0.3

_KINDS = np.zeros(256, dtype=np.int64)  # 0 lower-case and other letters
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n", b".,;:'\"()-", b"!?", b"#*$%&|<>", b"=+@/\\_^~`[]{}"), 1):
    _KINDS[list(_bytes)] = _kind


def measures(raw: bytes) -> np.ndarray:
    """Measures of a text: length, word length, repetition, and shares of kinds of characters."""
    words, chars, symbols, repeated_lines, repeated_words = plain_measures(raw)
    kinds = np.bincount(_KINDS[np.frombuffer(raw, dtype=np.uint8)], minlength=9) / max(1, len(raw))
    n = max(1, words)
    return np.array([np.log1p(words), chars / n, symbols / n, repeated_lines / (1 + raw.count(b"\n")), repeated_words / n,
                     np.log1p(len(raw) / (1 + raw.count(b"\n"))), *kinds])


@dataclass
class PreferenceModel:
    """Band limits of each measure, a score for each band, and the cut between good and poor."""

    limits: list[np.ndarray]
    scores: list[np.ndarray]
    cut: float

    def total(self, x: np.ndarray) -> np.ndarray | float:
        """The sum of the band scores of one text's measures, or of each row's."""
        return sum(s[np.searchsorted(edges, v, side="right")] for edges, s, v in zip(self.limits, self.scores, x.T))

    def score(self, x: np.ndarray) -> float:
        """The score, 0 to 1, of a text with these measures; AT_CUT at the cut."""
        return float(1 / (1 + np.exp(-np.clip(self.total(x) - self.cut, -30, 30)) * (1 - AT_CUT) / AT_CUT))


def fit(x: np.ndarray, good: np.ndarray, limits: list[np.ndarray], pairs: int = 40_000, steps: int = 300, decay: float = 1e-4,
        rate: float = 0.1) -> np.ndarray:
    """Learn the scores of all bands from pairs of a good and a poor text, by logistic loss on their difference.

    There are about `pairs` pairs, fewer where the texts have no more, and every text is in one.
    """
    sizes = [len(edges) + 1 for edges in limits]
    firsts = np.cumsum([0, *sizes[:-1]])
    places = np.stack([np.searchsorted(edges, column, side="right") + first
                       for edges, column, first in zip(limits, x.T, firsts)], axis=1)
    shown = np.zeros((len(x), sum(sizes)), dtype=np.float32)
    np.put_along_axis(shown, places, 1, axis=1)
    rng, pairs = np.random.default_rng(5), max(len(x), min(pairs, int(good.sum() * (~good).sum())))
    better, worse = (rng.permutation(np.resize(rng.permutation(np.flatnonzero(kind)), pairs)) for kind in (good, ~good))
    weights, first, second = np.zeros((3, sum(sizes)))
    for step in range(1, steps + 1):
        scores = shown @ weights.astype(np.float32)
        error = -1 / (1 + np.exp(np.clip(scores[better] - scores[worse], -30, 30))) / pairs
        push = np.bincount(better, error, len(x)) - np.bincount(worse, error, len(x))
        slope = push.astype(np.float32) @ shown + decay * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", bands: int = 12) -> PreferenceModel:
    """Fit the model on all labelled documents, about `rows` to a task.

    Rows without an id or label, and labels of unknown documents, are left out. Without texts of both
    kinds every text gets the same score: 1/2 or more unless all are poor.
    """
    def make():
        return lambda texts: {"measures": [measures(t) for t in texts]}

    given = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, (F.col(label_col).cast("int") > 0).alias("good"))
    known = stored(map_texts(docs, make, "measures array<double>", id_col, text_col).join(given, id_col).select(
        F.col(id_col).alias("id"), "good", "measures"))
    width, shares = len(measures(b"")), [i / bands for i in range(1, bands)]
    found = known.agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"), *[
        F.percentile_approx(F.col("measures")[i], shares, 10_000).alias(f"limits{i}") for i in range(width)]).first()
    limits = [np.unique(np.array(found[f"limits{i}"] or [], dtype=float)) for i in range(width)]
    ends = np.cumsum([len(edges) + 1 for edges in limits])
    if found["n_good"] in (0, found["n"]):
        return PreferenceModel(limits, np.split(np.zeros(ends[-1]), ends[:-1]), 5.0 if found["n"] and not found["n_good"] else -5.0)

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "good"])
        good = group["good"].to_numpy(dtype=bool)
        if good.all() or not good.any():
            return pd.DataFrame(columns=["n", "weights"])
        return pd.DataFrame({"n": [len(group)], "weights": [fit(np.stack(group["measures"].to_numpy()), good, limits)]})

    by = F.pmod(F.xxhash64("id"), F.lit(-(-found["n"] // rows)))
    learnt = known.groupBy(by).applyInPandas(learn, "n long, weights array<double>").collect()
    if not learnt:  # each group has texts of one kind only
        return train(docs, labels, label_col, 2 * rows, id_col, text_col, bands)
    learnt.sort()
    weights = np.average([r["weights"] for r in learnt], axis=0, weights=[r["n"] for r in learnt])
    model = PreferenceModel(limits, np.split(weights, ends[:-1]), 0.0)

    def totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"total": model.total(np.stack(frame["measures"].to_numpy())) if len(frame) else []})

    poor = 1 - found["n_good"] / found["n"]
    below, above = known.select("measures").mapInPandas(totals, "total double").agg(
        F.percentile_approx("total", [poor, min(1.0, poor + 1 / found["n"])], 1_000_000)).first()[0]
    model.cut = float(below + (above - below) * (1 - poor))
    return model


def score(docs: DataFrame, model: PreferenceModel, id_col: str = "doc_id", text_col: str = "text",
          keep: tuple[str, ...] = ()) -> DataFrame:
    """The quality, 0 to 1, of each text; good from AT_CUT on.

    Null and empty texts are scored as texts without words. Each input row gives one row; columns in
    `keep` are passed on; others are ignored.
    """
    def make():
        return lambda texts: {"score": [model.score(measures(t)) for t in texts]}

    return map_texts(docs, make, "score double", id_col, text_col, keep)
