"""Token ids of a corpus as flat binary files that training jobs map into memory.

Documents are sorted by id over all partitions. Each task writes the token ids of its documents one
after another as unsigned integers, beside 64-bit offsets of where each document starts and the
documents' ids. Offsets count from the start of the part; `index.json` holds each part's base, a
prefix sum over the parts before it, so no file is written twice. A task that runs again writes files
of new names, and the index lists those of the attempt that succeeded.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.text import in_parts

#: Stands in the files for a document without an id; such documents come first.
NO_ID = -2**63
#: Token ids that are read and returned together.
READ_TOGETHER = 1_000_000
#: Words whose ids a worker keeps, the longest such word, and new words encoded in one call.
KEPT_WORDS, KEPT_WORD_LENGTH, NEW_TOGETHER = 1_000_000, 32, 64
#: Separates new words that are encoded together, and characters that Python but not the tokenizer takes for white space.
_MARK, _UNSURE = "\x01", re.compile("[\x01\x1c-\x1f]")


class WordEncoder:
    """Encodes texts with the `tokenizers` library, each word once where white space only separates words."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each Spark task
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 2**16 else "<u4")
        a, b, mark, both = self.ids_of(["a", "b", _MARK, f" a \n{_MARK}\tb "])
        self.by_word, self.mark = len(mark) == 1 and both == a + mark + b, mark[0]
        self.lower = self.ids_of(["A"]) == self.ids_of(["a"])
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.ends = "".join(c for c in ",.;:!?" if c not in "".join(self.special))
        self.words: dict[str, bytes] = {}

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.dtype).tobytes()

    def parts(self, word: str) -> tuple[str, str]:
        """A word's stem and the marks that end it, which always are tokens of their own after a letter or digit."""
        stem = word.rstrip(self.ends)
        if not stem or not stem[-1].isalnum():
            return word, ""
        lower = stem.lower() if self.lower and stem.isascii() else stem
        return stem if any(s in lower for s in self.special) else lower, word[len(stem):]

    def learn(self, new: list[str]) -> None:
        """Add the ids of words, many words to a call of the library."""
        known, width = self.words, self.dtype.itemsize
        parts = [self.parts(word) for word in new]
        missing = list({part for pair in parts for part in pair if part not in known})
        groups = [missing[i:i + NEW_TOGETHER] for i in range(0, len(missing), NEW_TOGETHER)]
        for group, ids in zip(groups, self.ids_of([f" {_MARK} ".join(group) for group in groups])):
            ids = np.array(ids, dtype=self.dtype)
            packed, ends = ids.tobytes(), [*(np.flatnonzero(ids == self.mark) * width).tolist(), len(ids) * width]
            start = 0
            for part, end in zip(group, ends):
                known[part] = packed[start:end]
                start = end + width
        known.update((word, known[stem] + known[end]) for word, (stem, end) in zip(new, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as unsigned integers of the encoder's type, without special tokens added."""
        if not self.by_word:
            return [self.packed(ids) for ids in self.ids_of(texts)]
        known = self.words
        if len(known) > KEPT_WORDS:
            known.clear()
        split = [None if _UNSURE.search(text) else text.split() for text in texts]
        new = list({word for words in split if words for word in words if word not in known})
        self.learn(new)
        out = [self.packed(self.ids_of([text])[0]) if words is None else b"".join(map(known.__getitem__, words))
               for text, words in zip(texts, split)]
        for word in new:
            if len(word) > KEPT_WORD_LENGTH:
                known.pop(word, None)
                known.pop(self.parts(word)[0], None)
        return out


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(tokenizer_file)


def files_at(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and the path there; local files are mapped into memory."""
    found, path = pafs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
    return (pafs.LocalFileSystem(use_mmap=True) if isinstance(found, pafs.LocalFileSystem) else found), path


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> dict:
    """Write the token ids of all texts, each followed by `end_id`, in ascending order of document id.

    `folder` is new and shared by the driver and the executors. Ids are 64-bit integers; documents
    without one come first. Null and empty texts hold `end_id` only, repeated rows are written once
    for each row, other columns are ignored, and an empty table gives an index without parts. Returns
    the index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, dtype = encoder(tokenizer_file).encode, encoder(tokenizer_file).dtype
        end = np.array([end_id], dtype=dtype).tobytes()
        number = TaskContext.get().partitionId()
        name, sizes, keys = f"part-{number:05}-{uuid.uuid4().hex}", [0], []
        files, path = files_at(folder)
        out = None
        for batch in (part for whole in batches for part in in_parts(whole)):
            out = out or files.open_output_stream(f"{path}/{name}.ids")
            for ids in encode([(t or b"").decode("utf-8", "replace") for t in batch.column(0).to_pylist()]):
                out.write(ids + end)
                sizes.append(len(ids) // dtype.itemsize + 1)
            keys.append(batch.column(1).fill_null(NO_ID).to_numpy())
        if out:
            out.close()
            for kind, values in (("offsets", np.cumsum(sizes)), ("documents", np.concatenate(keys))):
                with files.open_output_stream(f"{path}/{name}.{kind}") as f:
                    f.write(values.astype("<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{"number": number, "name": name, "documents": len(sizes) - 1, "tokens": sum(sizes)}])

    files, path = files_at(folder)
    files.create_dir(path)
    rows = docs.select(docs[text_col].cast("binary").alias("text"), docs[id_col].cast("long").alias("id"))
    rows = rows.withColumn("tie", F.xxhash64("text"))  # spreads documents of one id, or of none, over partitions
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie", "text")
    parts = sorted(ordered.mapInArrow(write, "number long, name string, documents long, tokens long").collect())  # a row per task
    bases = [0, *accumulate(p.tokens for p in parts)]
    index = {"dtype": encoder(tokenizer_file).dtype.str, "parts": [
        {"name": p.name, "documents": p.documents, "tokens": p.tokens, "base": base} for p, base in zip(parts, bases)]}
    with files.open_output_stream(f"{path}/index.json") as f:
        f.write(json.dumps(index).encode())
    return index


class Part:
    """One part of the files, mapped into memory where the file system allows it."""

    def __init__(self, folder: str, name: str, base: int, dtype: str):
        files, path = files_at(folder)
        read = lambda kind, kept_as: np.frombuffer(files.open_input_file(f"{path}/{name}.{kind}").read_buffer(), dtype=kept_as)
        self.ids, self.offsets, self.documents, self.base = read("ids", dtype), read("offsets", "<i8"), read("documents", "<i8"), base


class TokenFiles:
    """Random access to the documents of a folder: `files[i]` gives the token ids of the i-th one."""

    def __init__(self, folder: str):
        files, path = files_at(folder)
        index = json.loads(files.open_input_file(f"{path}/index.json").read())
        self.parts = [Part(folder, p["name"], p["base"], index["dtype"]) for p in index["parts"]]
        self.firsts = [0, *accumulate(p["documents"] for p in index["parts"])]

    def __len__(self) -> int:
        return self.firsts[-1]

    def __getitem__(self, number: int) -> np.ndarray:
        if not 0 <= number < len(self):
            raise IndexError(number)
        at = int(np.searchsorted(self.firsts, number, side="right")) - 1
        part, row = self.parts[at], number - self.firsts[at]
        return part.ids[part.offsets[row]:part.offsets[row + 1]]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files as rows: `doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids`.

    `ids` are little-endian unsigned 32-bit integers, whatever type the files have.
    """
    files, path = files_at(folder)
    index = json.loads(files.open_input_file(f"{path}/index.json").read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            part = Part(folder, row["name"], row["base"], index["dtype"])
            first = 0
            while first < len(part.documents):
                last = max(first + 1, int(np.searchsorted(part.offsets, part.offsets[first] + READ_TOGETHER, side="right")) - 1)
                bounds = part.offsets[first:last + 1]
                ids = part.ids[bounds[0]:bounds[-1]].astype("<u4")
                cuts = (bounds - bounds[0]).tolist()
                keys = part.documents[first:last]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NO_ID), pa.array(bounds[:-1] + part.base), pa.array(np.diff(bounds)),
                     pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], type=pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
                first = last

    parts = spark.createDataFrame([(p["name"], p["base"]) for p in index["parts"]], "name string, base long")
    return parts.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
