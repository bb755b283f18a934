"""Shared text helpers: running a function over Arrow batches of texts, and vectorised word hashes.

Every operator of this package sees a text as UTF-8 bytes. Words are runs of bytes that a byte
table marks as word bytes; their 64-bit hashes are computed for a whole text at once with a
polynomial prefix sum, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

#: Word bytes of a text that ASCII white space separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Word bytes of a text whose words are ASCII letters and digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

#: Bytes of text that a task turns into output at a time.
PART_BYTES = 4_000_000

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64, kept for the next text."""
    if len(_powers["up"]) <= n:
        size = max(65_536, 1 << n.bit_length())
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(raw: bytes, lower: bool = False) -> np.ndarray:
    """Polynomial prefix sums of a text, from which `span_hashes` takes the hash of any span."""
    a = np.frombuffer(raw, dtype=np.uint8)
    up, _ = _powers_to(len(a))
    sums = np.zeros(len(a) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[a] * up[:len(a)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal bytes have equal hashes wherever they stand."""
    _, down = _powers_to(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(raw: bytes, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[np.frombuffer(raw, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(raw: bytes, word_bytes: np.ndarray, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word, in text order, with A-Z lower-cased unless told otherwise."""
    starts, ends = word_spans(raw, word_bytes)
    return span_hashes(prefix_hashes(raw, lower), starts, ends)


def hash_of(word: str, lower: bool = True) -> int:
    """The hash that `word_hashes` gives to this word."""
    raw = word.encode()
    return int(span_hashes(prefix_hashes(raw, lower), np.array([0]), np.array([len(raw)]))[0])


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about PART_BYTES of text, so that what a task makes of them stays small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list[bytes]], dict]], columns: str,
              id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = (),
              beside: str | None = None) -> DataFrame:
    """Apply a function to batches of whole texts; returns the id column and the function's columns.

    `make` runs once in each task and returns a function from a list of texts (UTF-8 bytes, null
    as empty) to one array or list per column of the DDL string `columns`. A column named `_row`
    in its result holds, for each output row, the position of its text in the batch; without it
    there is one output row per text. Columns of `docs` named in `keep` are passed on after the id;
    others are not read. The values of a column named by `beside` go to the function as a second list.
    """
    carried = [id_col, *keep]
    extra = [docs[beside].alias("_beside")] if beside else []
    narrow = docs.select(docs[text_col].cast("binary").alias("_text"), *[docs[c] for c in carried], *extra)
    result = StructType.fromDDL(columns)
    kinds = {f.name: f.dataType for f in result.fields}
    out = docs.select(*[docs[c] for c in carried]).schema
    for f in result.fields:
        out = out.add(f.name, f.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        apply = make()
        for batch in (part for whole in batches for part in in_parts(whole)):
            got = apply([t or b"" for t in batch.column(0).to_pylist()], *[c.to_pylist() for c in batch.columns[1 + len(carried):]])
            arrays = batch.columns[1:1 + len(carried)]
            if "_row" in got:
                rows = pa.array(got["_row"], type=pa.int64())
                arrays = [a.take(rows) for a in arrays]
            arrays += [pa.array(got[name], type=to_arrow_type(kind)) for name, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*carried, *kinds])

    return narrow.mapInArrow(run, out)
