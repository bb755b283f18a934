"""Byte-pair encoding and decoding of whole texts by reuse of content-defined chunks.

A rolling hash over the last 16 characters cuts texts into chunks, so passages that documents share
fall into the same chunks wherever they stand. A chunk is encoded once and its ids are kept. Ids near
a chunk's ends depend on what lies beyond, so each join is repaired: the text between the last sure
token boundary of one chunk and the first of the next is encoded anew; if a chunk has no such
boundary the repair reaches on into the following chunk. White space after other characters is
always a token boundary for the tokenizers that this module supports, which makes the repaired ids
equal to those of the whole text.

The tables of chunks and words are bounded and live in each Python worker.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from ledgerframe.llm.text import map_texts

#: White space as the tokenizers' patterns see it.
_WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

#: Characters that decide a cut; a cut falls on one position in MEAN_CHUNK.
WINDOW = 16
MEAN_CHUNK = 512
#: Entries that a worker keeps, and the longest entry in characters.
KEPT_CHUNKS, KEPT_CHUNK_LENGTH = 20_000, 8 * MEAN_CHUNK
KEPT_WORDS, KEPT_WORD_LENGTH = 600_000, 48

_BASE = 0xD1342543DE82EF95
_POWERS = np.array([pow(_BASE, WINDOW - 1 - i, 2**64) for i in range(WINDOW)], dtype=np.uint64)


def chunk_cuts(text: str) -> list[int]:
    """Ends of the content-defined chunks of a text; the last one is its length."""
    if len(text) <= WINDOW:
        return [len(text)]
    # Sums of WINDOW weighted characters by doubling: each step joins two neighbouring halves.
    sums = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < WINDOW:
        sums = sums[:-width] * np.uint64(pow(_BASE, width, 2**64)) + sums[width:]
        width *= 2
    cuts = np.flatnonzero((sums >> np.uint64(32)) % np.uint64(MEAN_CHUNK) == 0) + WINDOW
    return [*cuts.tolist(), len(text)] if not len(cuts) or cuts[-1] != len(text) else cuts.tolist()


class Codec:
    """Encodes and decodes as the `tokenizers` library does with a file, without special tokens added."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each Spark task
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        with open(tokenizer_file, encoding="utf-8") as f:
            self.joined = json.load(f)["decoder"] is None
        size = self.library.get_vocab_size()
        self.names = [self.library.id_to_token(i) for i in range(size)]
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}

    def encode_pieces(self, pieces: list[str]) -> bytes:
        """Ids of pieces between sure token boundaries, as little-endian unsigned 32-bit integers."""
        words = self.words
        try:
            return b"".join(map(words.__getitem__, pieces))
        except KeyError:
            new = list({p for p in pieces if p not in words})
            found = {p: np.array(e.ids, dtype="<u4").tobytes()
                     for p, e in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False))}
            ids = b"".join([found[p] if p in found else words[p] for p in pieces])
            if len(words) + len(found) > KEPT_WORDS:
                words.clear()
            words.update((p, i) for p, i in found.items() if len(p) <= KEPT_WORD_LENGTH)
            return ids

    def encode_chunk(self, chunk: str) -> tuple[str, bytes, str] | None:
        """A chunk's open start, the ids of its inside, and its open end; None without a boundary inside."""
        pieces = _PIECE.findall(chunk)
        inside = (pieces[0], self.encode_pieces(pieces[1:-1]), pieces[-1]) if len(pieces) > 1 else None
        if len(chunk) <= KEPT_CHUNK_LENGTH:
            if len(self.chunks) >= KEPT_CHUNKS:
                self.chunks.clear()
            self.chunks[chunk] = inside
        return inside

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        ids, start, open_end = [], 0, []
        for end in chunk_cuts(text):
            chunk = text[start:end]
            start = end
            inside = self.chunks[chunk] if chunk in self.chunks else self.encode_chunk(chunk)
            if inside is None:
                open_end.append(chunk)
                continue
            ids.append(self.encode_pieces(_PIECE.findall("".join(open_end) + inside[0])))
            ids.append(inside[1])
            open_end = [inside[2]]
        ids.append(self.encode_pieces(_PIECE.findall("".join(open_end))))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        if self.joined:
            return " ".join(map(self.names.__getitem__, numbers))
        return self.library.decode(numbers, skip_special_tokens=False)


@lru_cache(maxsize=2)
def codec(tokenizer_file: str) -> Codec:
    """One codec per worker process and file."""
    return Codec(tokenizer_file)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Token ids of each text (binary, little-endian unsigned 32-bit) and the text decoded from them.

    Null and empty texts give no ids and an empty string. Each input row gives one row, repeated
    rows included; other columns are ignored; an empty table gives an empty result.
    """
    def make():
        c = codec(tokenizer_file)

        def apply(texts):
            ids = [c.encode(t.decode("utf-8", "replace")) for t in texts]
            return {"n_tokens": [len(i) // 4 for i in ids], "ids": ids, "decoded": [c.decode(i) for i in ids]}
        return apply

    return map_texts(docs, make, "n_tokens long, ids binary, decoded string", id_col, text_col)
