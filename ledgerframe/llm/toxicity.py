"""Toxicity scores from a factorization machine over hashed terms.

Terms are runs of five bytes of the lower-cased text, word starts included, so inflected and
compound insults share terms. Beside a weight for each term, the machine learns a short vector for
each; the dot product of two terms' vectors says what they mean together. This catches documents
whose terms are harmless one by one, which a sum of weights would miss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerframe.llm.text import ALPHANUMERIC, map_texts
from ledgerframe.llm.training import labelled_sample

BITS = 20
_C = 0xD1342543DE82EF95
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_VALUES[~ALPHANUMERIC] = _VALUES[32]


def terms(raw: bytes) -> np.ndarray:
    """Hashed terms of a text, one for each place, repeats included."""
    a = _VALUES[np.frombuffer(b" " + raw + b" ", dtype=np.uint8)]
    if len(a) < 5:
        return np.zeros(0, dtype=np.int64)
    two = a[:-1] * np.uint64(_C) + a[1:]
    four = two[:-2] * np.uint64(pow(_C, 2, 2**64)) + two[2:]
    five = four[:-1] * np.uint64(_C) + a[4:]
    return (five >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class FactorizationMachine:
    """A bias, and for each chosen term its hash, weight and vector."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, present: np.ndarray) -> float:
        """The log-odds of label 1 for the positions of a text's terms in this model."""
        v = self.vectors[present]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        return self.bias + float(self.weights[present].sum()) + pairs


def choose_terms(present: list[np.ndarray], labels: np.ndarray, count: int, least: float = 5.0) -> np.ndarray:
    """Up to `count` terms whose share of documents differs most between the two labels, and terms that matter in pairs.

    The difference is counted in standard errors and must reach `least`, which keeps chance out.
    """
    seen = np.zeros((2, 1 << BITS))
    for ids, label in zip(present, labels):
        seen[label, ids] += 1
    sizes = np.bincount(labels, minlength=2)
    share = seen.sum(axis=0) / sizes.sum()
    error = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) + 1e-3
    distance = np.abs(seen[1] / sizes[1] - seen[0] / sizes[0]) / error
    best = np.argsort(-distance, kind="stable")[:count]
    alone = best[distance[best] >= least]
    return np.sort(np.concatenate([alone, choose_pairs(present, labels, np.setdiff1d(np.flatnonzero(share), alone), share)]))


def presence(present: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """A row of zeros and ones for each text: which of the chosen terms it has."""
    x = np.zeros((len(present), len(chosen)), dtype=np.float32)
    for row, ids in enumerate(present):
        x[row, np.isin(chosen, ids, assume_unique=True)] = 1
    return x


def choose_pairs(present: list[np.ndarray], labels: np.ndarray, others: np.ndarray, share: np.ndarray, tried: int = 2048,
                 count: int = 128, least: float = 8.0) -> np.ndarray:
    """Up to `count` of the other terms that say something only together: they meet more often under one label.

    Compared are the pairs of the `tried` terms that split the documents most evenly. The difference of
    their covariances is counted in standard errors; `least` is higher than for single terms, as there
    are far more pairs.
    """
    even = share[others] * (1 - share[others])
    others = np.sort(others[np.argsort(-even, kind="stable")[:tried]])
    spread = np.sqrt(share[others] * (1 - share[others])) + 1e-3
    together = []
    for label in (0, 1):
        x = presence([ids for ids, kind in zip(present, labels) if kind == label], others)
        x -= x.mean(axis=0)
        together.append(x.T @ x / len(x))
    sizes = np.bincount(labels, minlength=2)
    distance = np.abs(together[1] - together[0]) / np.outer(spread, spread) / np.sqrt(1 / sizes[0] + 1 / sizes[1])
    np.fill_diagonal(distance, 0)
    strongest = distance.max(axis=1, initial=0)
    best = np.argsort(-strongest, kind="stable")[:count]
    return others[best[strongest[best] >= least]]


def fit(present: list[np.ndarray], labels: np.ndarray, count: int = 1024, factors: int = 8, steps: int = 150,
        decay: float = 1e-3, rate: float = 0.05) -> FactorizationMachine:
    """Fit by logistic loss with Adam; with fewer than two labels the score is the same for every text."""
    if len(set(labels.tolist())) < 2:
        bias = 4.0 if len(labels) and labels[0] else -4.0
        return FactorizationMachine(bias, np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros((0, factors), np.float32))
    chosen = choose_terms(present, labels, count)
    x = presence(present, chosen)
    y = labels.astype(np.float32)
    rng = np.random.default_rng(11)
    params = np.concatenate([np.zeros((len(chosen), 1)), rng.normal(0, 0.01, (len(chosen), factors))], axis=1).astype(np.float32)
    bias = float(np.log(y.mean() / (1 - y.mean())))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, vectors = params[:, 0], params[:, 1:]
        sums = x @ vectors
        margin = bias + x @ weights + 0.5 * ((sums ** 2).sum(axis=1) - x @ (vectors ** 2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        slope = x.T @ np.concatenate([error[:, None], error[:, None] * sums], axis=1)
        slope[:, 1:] -= vectors * slope[:, :1]
        slope += decay * params / len(chosen)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        params = params - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        bias -= rate * float(error.sum())
    return FactorizationMachine(bias, chosen, params[:, 0], params[:, 1:])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: int = 6000, id_col: str = "doc_id",
          text_col: str = "text") -> FactorizationMachine:
    """Fit the machine on at most `rows` labelled documents, whose distinct terms the driver holds."""
    def make():
        return lambda texts: {"terms": [np.unique(terms(t)).astype("<u4").tobytes() for t in texts]}

    sample = labelled_sample(docs, labels, label_col, rows, id_col, text_col)
    got = map_texts(sample, make, "terms binary", id_col, text_col, keep=["_label"]).toArrow()
    order = np.argsort(got.column(id_col).to_numpy(), kind="stable")
    present = got.column("terms").to_pylist()
    kinds = (got.column("_label").to_numpy() > 0).astype(np.int64)
    return fit([np.frombuffer(present[i], dtype="<u4") for i in order], kinds[order])


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text",
          keep: tuple[str, ...] = ()) -> DataFrame:
    """The probability, 0 to 1, that each text is toxic.

    Null and empty texts get the score of a text without known terms. Each input row gives one row;
    columns in `keep` are passed on; others are ignored.
    """
    def make():
        place = np.full(1 << BITS, -1, dtype=np.int32)
        place[model.terms] = np.arange(len(model.terms))

        def one(raw: bytes) -> float:
            found = place[terms(raw)]
            return 1 / (1 + np.exp(-min(30.0, max(-30.0, model.margin(np.unique(found[found >= 0]))))))
        return lambda texts: {"score": [float(one(t)) for t in texts]}

    return map_texts(docs, make, "score double", id_col, text_col, keep)
