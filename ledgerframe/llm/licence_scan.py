"""Licence scans: matching texts against licence wording with a generalised suffix automaton.

The automaton holds every run of words of all licence texts. Streaming a document through it gives,
at each word, the longest run ending there that some licence text contains. Long matches of one
licence text that follow each other in order are chained over small gaps, so edited notices are
found too; a chain that covers enough of the licence text labels the document.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from ledgerframe.llm.licence_texts import PHRASES, TEMPLATES
from ledgerframe.llm.text import ALPHANUMERIC, map_texts, word_hashes

#: Shortest match that a chain may hold, most words skipped between two matches, least covered share.
LEAST_MATCH = 4
GAP = 8
COVERED = 0.8


class SuffixAutomaton:
    """States stand for sets of word runs that end at the same places of the licence texts."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, ends = [-1], [0], {}
        for number, words in enumerate(texts):
            state = 0
            for position, word in enumerate(words):
                state = self._extend(state, word)
                ends.setdefault(state, set()).add((number, position + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            ends.setdefault(self.link[state], set()).update(ends[state])
        #: For each state, where its runs end in each licence text, in order.
        self.ends: list[dict[int, list[int]]] = [{} for _ in self.next]
        for state, places in ends.items():
            for number, position in sorted(places):
                self.ends[state].setdefault(number, []).append(position)

    def _copy(self, of: int, after: int) -> int:
        """A state for the shorter runs of `of`, which `after` leads to."""
        self.next.append(dict(self.next[of]))
        self.link.append(self.link[of])
        self.length.append(self.length[after] + 1)
        self.link[of] = len(self.next) - 1
        return self.link[of]

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            short = self._copy(known, last)
            self._redirect(last, word, known, short)
            return short
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new, state = len(self.next) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            if self.length[known] == self.length[state] + 1:
                self.link[new] = known
            else:
                short = self._copy(known, state)
                self._redirect(state, word, known, short)
                self.link[new] = short
        return new

    def stream(self, words: list[int]):
        """For each word, the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


class LicenceScanner:
    """Finds phrases and covered licence texts in documents."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        labelled = [(label, text, True) for label, text in phrases.items()]
        labelled += [(label, text, False) for label, texts in templates.items() for text in texts]
        hashed = [word_hashes(text.encode(), ALPHANUMERIC) for _, text, _ in labelled]
        self.vocabulary = np.unique(np.concatenate(hashed))
        texts = [np.searchsorted(self.vocabulary, h).tolist() for h in hashed]
        self.labels = [label for label, _, _ in labelled]
        self.sizes = [len(t) for t in texts]
        self.automaton = SuffixAutomaton(texts)
        n = len(self.vocabulary)
        self.pairs = np.zeros((n + 1, n + 1), dtype=bool)  # neighbours in some licence text
        self.opening = np.zeros((n + 1, n + 1), dtype=bool)  # the first two words of a phrase
        self.phrase_at: dict[int, list[int]] = {}
        for number, (words, (_, _, exact)) in enumerate(zip(texts, labelled)):
            self.pairs[words[:-1], words[1:]] = True
            if exact:
                self.opening[words[0], words[1]] = True
                *_, (state, _) = self.automaton.stream(words)
                self.phrase_at.setdefault(state, []).append(number)
        self.phrases = [self._phrases_of(s) for s in range(len(self.automaton.next))]
        self.exact = {number for numbers in self.phrase_at.values() for number in numbers}

    def _phrases_of(self, state: int) -> list[int]:
        """Phrases that end wherever the runs of a state end."""
        found = []
        while state >= 0:
            found += self.phrase_at.get(state, [])
            state = self.automaton.link[state]
        return found

    def runs(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of words that can hold a long match or a phrase: all their neighbours occur in licence texts."""
        known = np.zeros(len(ids) + 1, dtype=np.int8)
        known[1:-1] = self.pairs[ids[:-1], ids[1:]]
        edges = np.flatnonzero(np.diff(known))
        starts, ends = edges[::2], edges[1::2] + 1
        phrase = np.concatenate([[0], np.cumsum(self.opening[ids[:-1], ids[1:]])])
        wanted = (ends - starts >= LEAST_MATCH) | (phrase[ends - 1] > phrase[starts])
        return list(zip(starts[wanted].tolist(), ends[wanted].tolist()))

    def scan(self, raw: bytes) -> tuple:
        """Words, phrase places with their first and last start, phrase labels, all labels, score, and spans."""
        hashes = word_hashes(raw, ALPHANUMERIC)
        places: list[tuple[int, int]] = []
        matches: dict[int, list[tuple[int, int, list[int]]]] = {}
        if len(hashes) > 1:
            ids = np.searchsorted(self.vocabulary, hashes)
            ids[self.vocabulary[np.minimum(ids, len(self.vocabulary) - 1)] != hashes] = len(self.vocabulary)
            for start, end in self.runs(ids):
                self._match(ids[start:end].tolist(), start, places, matches)
        spans = [span for number, found in matches.items() for span in self._chains(number, sorted(found))]
        base = {self.labels[number] for _, number in places}
        starts = [start for start, _ in places]
        score = max([1.0] * bool(places) + [covered for *_, covered in spans], default=0.0)
        every = base | {label for label, *_ in spans}
        return (len(hashes), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(every)), score, sorted(spans, key=lambda s: (s[1], s[2], s[0])))

    def _match(self, words: list[int], at: int, places: list, matches: dict) -> None:
        steps = list(self.automaton.stream(words))
        for i, (state, length) in enumerate(steps):
            places += [(at + i + 1 - self.sizes[number], number) for number in self.phrases[state] if length >= self.sizes[number]]
            grows = i + 1 < len(steps) and steps[i + 1][1] == length + 1
            if length >= LEAST_MATCH and not grows:
                for number, positions in self.automaton.ends[state].items():
                    if number not in self.exact:
                        matches.setdefault(number, []).append((at + i + 1 - length, at + i + 1, positions))

    def _chains(self, number: int, found: list[tuple[int, int, list[int]]]):
        """Spans (label, first word, end, covered share) of one licence text, from matches in document order.

        A match may stand at several places of the licence text. For each of them `reached` holds the
        most words that the chain covers if its last match stands there.
        """
        def closed():
            share = min(1.0, max(reached.values(), default=0) / self.sizes[number])
            if share >= COVERED:
                yield self.labels[number], first, last, share

        first = last = 0
        reached: dict[int, int] = {}
        for start, end, positions in found:
            new = end - max(start, last)
            onward = {p: max(covered + min(new, p - before) for before, covered in reached.items() if before < p)
                      for p in positions if start - last <= GAP and p > min(reached, default=p)}
            if not onward:
                yield from closed()
                first, onward = start, dict.fromkeys(positions, end - start)
            last, reached = end, onward
        yield from closed()


@lru_cache(maxsize=1)
def scanner() -> LicenceScanner:
    """The scanner of the listed licences, built once per worker process."""
    return LicenceScanner(PHRASES, TEMPLATES)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases, labels and covered spans of each text.

    `n_base` counts the places of exact phrases, `first_word` and `last_word` their smallest and
    largest start (null without one); `labels` adds licences whose wording is covered, and `spans`
    says where. The score is the largest covered share, 1 for an exact phrase. Null and empty texts
    have no words and no label. Each input row gives one row; other columns are ignored.
    """
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")

    def make():
        scan = scanner().scan
        return lambda texts: dict(zip(names, map(list, zip(*map(scan, texts)))))

    return map_texts(docs, make, "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                     "labels string, score double, "
                     "spans array<struct<label:string,first_word:long,end_word:long,covered:double>>", id_col, text_col)
