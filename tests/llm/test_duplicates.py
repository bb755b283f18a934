"""Near-duplicates, repeated passages and components against brute force."""

import random

import numpy as np
import pytest

from ledgerframe.llm import repeated_passages
from ledgerframe.llm.components import components
from ledgerframe.llm.embedding_dedup import near_duplicate_embeddings
from ledgerframe.llm.minhash_dedup import near_duplicates
from ledgerframe.llm.repeated_passages import remove_repeated_passages
from ledgerframe.llm.suffixes import suffix_order


class Groups:
    """Plain union of sets, each known by its least member."""

    def __init__(self, members):
        self.to = {m: m for m in members}

    def least(self, m):
        while self.to[m] != m:
            m = self.to[m]
        return m

    def join(self, a, b):
        a, b = self.least(a), self.least(b)
        self.to[max(a, b)] = min(a, b)


@pytest.mark.parametrize("edges", [[], [(i, i + 1) for i in range(60)], [(random.Random(i).randrange(90), (i * 7) % 90) for i in range(70)]])
def test_components(spark, edges):
    groups = Groups(range(100))
    for a, b in edges:
        groups.join(a, b)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got.get(m, m) == groups.least(m) for m in range(100))


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_documents(documents, words):
    rng = random.Random(4)
    vocabulary = ["w%d" % i for i in range(400)]
    texts = {}
    for group in range(12):
        original = [rng.choice(vocabulary) for _ in range(rng.choice([30, 120, 300]))]
        for _ in range(8):
            copy = original.copy()
            for _ in range(rng.randint(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    for text in (None, "", " \n", "One", "one", "ONE two", texts[0], texts[0].upper()):
        texts[len(texts)] = text
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    groups = Groups(texts)
    for a in texts:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                groups.join(a, b)
    rows = near_duplicates(documents(list(texts.items())), words=words).collect()
    assert len(rows) == len(texts)
    for r in rows:
        least = groups.least(r.doc_id)
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least, least == r.doc_id)


@pytest.mark.parametrize("limits", [{}, {"LOOKED_AT": 1, "FREQUENT": 100, "CROWDED": 2}, {"LOOKED_AT": 2, "FREQUENT": 1000, "CROWDED": 5}])
def test_repeated_passages(documents, monkeypatch, limits):
    """Also with limits so low that most grams count as frequent or crowded."""
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(300)) for _ in range(4)]
    texts = [None, "", "a" * 99, "a" * 900, "ab" * 200, passages[0], passages[0]]
    texts += ["".join(rng.choice(passages)[rng.randrange(150):][:rng.randrange(60, 200)] for _ in range(4)) for _ in range(40)]
    shared = passages[3][:260]
    texts += ["".join(rng.choice("xyz ") for _ in range(90)) + shared + "".join(rng.choice("xyz ") for _ in range(90)) for _ in range(40)]
    raws = [(t or "").encode() for t in texts]
    starts = {}
    for raw in raws:
        for s in range(len(raw) - 99):
            starts[raw[s:s + 100]] = starts.get(raw[s:s + 100], 0) + 1
    for r in remove_repeated_passages(documents(list(enumerate(texts))), width=100).collect():
        raw = raws[r.doc_id]
        covered = np.zeros(len(raw), dtype=bool)
        for s in range(len(raw) - 99):
            if starts[raw[s:s + 100]] > 1:
                covered[s:s + 100] = True
        assert bytes(r.remaining) == bytes(b for b, c in zip(raw, covered) if not c)
        assert r.n_bytes == len(raw) and r.n_removed == covered.sum()
        assert sum(s.end - s.first for s in r.spans) == r.n_removed


def test_near_duplicate_embeddings(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    vectors = [(c + rng.normal(0, 0.28, 16)).tolist() for c in centres for _ in range(12)]
    labels = [i % 2 for i in range(len(vectors))]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3, vectors[0], vectors[0]]
    rows = [(i, v, k) for i, (v, k) in enumerate(zip([*vectors, *odd], [*labels, *[0] * 7, None]))]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, k in rows if i < len(vectors) or i == len(rows) - 2}
    label = {i: k for i, _, k in rows}
    groups, links = Groups(range(len(rows))), dict.fromkeys(range(len(rows)), 0)
    for a in usable:
        for b in usable:
            if a != b and label[a] == label[b] and usable[a] @ usable[b] >= 0.93:
                groups.join(a, b)
                links[a] += 1
    table = spark.createDataFrame([*rows, rows[3]], "vec_id long, embedding array<double>, label int")
    got = near_duplicate_embeddings(table).collect()
    assert sorted(r.vec_id for r in got) == list(range(len(rows))) and sum(links.values()) > 50
    found = sum(r.n_links for r in got)
    assert 0.99 * sum(links.values()) <= found <= sum(links.values())
    assert all(r.n_links <= links[r.vec_id] and r.kept == (r.vec_id == r.component_id) for r in got)


def test_vectors_link_within_their_length(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.1]), (3, [1.0, 2.0, 3.0, 0.0]), (4, [2.0, 4.0, 6.0, 0.0]), (5, []), (6, [])]
    got = near_duplicate_embeddings(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}


def test_empty_tables(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    assert remove_repeated_passages(documents([])).count() == 0
    assert near_duplicate_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_suffix_order():
    rng = random.Random(10)
    for length in [*range(12), *(rng.randrange(12, 90) for _ in range(150))]:
        letters = rng.choice([1, 2, 5])
        text = np.array([rng.randint(1, letters) for _ in range(length)], dtype=np.int64)
        assert suffix_order(text).tolist() == sorted(range(length), key=lambda i: text[i:].tolist())
