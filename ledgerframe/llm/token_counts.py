"""Exact token counts of whole texts without producing token ids.

The count of a byte-pair encoding is the number of initial symbols minus the number of merges.
Each white-space-free chunk of a text is merged on a doubly linked list of symbols with a heap of
adjacent pairs ordered by merge rank and position; nothing is looked up in the vocabulary's ids.
Chunks repeat a lot, so a bounded table in each Python worker keeps their counts.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.text import map_texts

#: Chunks whose counts a worker keeps, and the longest chunk (characters) it keeps.
KEPT_CHUNKS = 800_000
KEPT_LENGTH = 48


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the lowest-ranked adjacent pair, leftmost first, until none is left."""
    n = len(symbols)
    get = ranks.get
    heap = [(r, i) for i in range(n - 1) if (r := get((symbols[i], symbols[i + 1]))) is not None]
    if not heap:
        return n
    heapq.heapify(heap)
    symbols = symbols.copy()
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    left = n
    while heap:
        r, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or get((symbols[i], symbols[j])) != r:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i))
        h = before[i]
        if h >= 0 and (r := get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h))
    return left


class TokenCounter:
    """Counts tokens as a `tokenizers` file with byte-level symbols and byte-pair merges would."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ranks = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): r for r, m in enumerate(model["merges"])}
        self.end = model.get("end_of_word_suffix") or ""
        library = Tokenizer.from_file(tokenizer_file)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.kept: dict[str, int] = {"": 0}

    def chunk(self, chunk: str) -> int:
        """Tokens of a chunk that holds no space."""
        total, parts = 0, [chunk]
        if self.special and "<" in chunk:
            parts = self.special.split(chunk)
            total = len(parts) - 1
        for part in filter(None, parts):
            for word, _ in self.split(self.normalize(part)):
                symbols = list(word)
                symbols[-1] += self.end
                total += merged_length(symbols, self.ranks)
        return total

    def count(self, text: str) -> int:
        """Tokens of a text: a space always ends a word, and white space itself has no token."""
        chunks = text.replace("\n", " ").split(" ")
        kept = self.kept
        try:
            return sum(map(kept.__getitem__, chunks))
        except KeyError:
            total = 0
            for c in chunks:
                n = kept.get(c)
                if n is None:
                    n = self.chunk(c)
                    if len(c) <= KEPT_LENGTH:
                        if len(kept) >= KEPT_CHUNKS:
                            kept.clear()
                        kept[c] = n
                total += n
            return total


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> TokenCounter:
    """One counter per worker process and file."""
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether the tokens exceed a limit.

    The file describes a tokenizer whose pre-tokenizer drops white space. Null and empty texts
    have no tokens; each input row gives one row, repeated rows included; other columns are
    ignored; an empty table gives an empty result.
    """
    def make():
        count = counter(tokenizer_file).count
        return lambda texts: {"n_bytes": [len(t) for t in texts],
                              "n_tokens": [count(t.decode("utf-8", "replace")) for t in texts]}

    return map_texts(docs, make, "n_bytes long, n_tokens long", id_col, text_col).withColumn(
        "over_limit", F.col("n_tokens") > limit)
