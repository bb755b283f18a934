"""Removal of passages that occur more than once in a corpus, to the byte.

A passage counts as repeated if it has `width` bytes that also start anywhere else. Comparing every
start with all others would sort one row for each byte of the corpus. Instead each text is cut into
stretches of neighbouring starts whose windows hold the same least hash of a short gram. Equal windows
have equal least grams, so only stretches with the same gram can repeat one another. Most stretches
are settled by counting: a gram that occurs once ends the matter, and a stretch whose whole text occurs
twice is repeated throughout. Texts of the remaining stretches, one for each different text, meet by their
gram, and a suffix array of them, built with a difference cover, puts equal windows side by side.

A passage that very many texts share would bring all of them to one task. Grams that a sample of texts
shows to be frequent are therefore counted apart, spread over all tasks; and where too many different
stretches have one gram, they are cut again by longer grams, at last by whole windows, which tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.blocks import few_groups, in_one_task
from ledgerframe.llm.storage import stored
from ledgerframe.llm.suffixes import equal_ahead, suffix_order
from ledgerframe.llm.text import map_texts, prefix_hashes, span_hashes

#: Bytes of the grams that bring equal windows together.
GRAM = 40
#: Stretches whose suffixes are sorted together, more only where one gram has more.
SORTED_TOGETHER = 1500
#: Stretches of one gram beyond which longer grams divide them.
CROWDED = 3000
#: One text in so many is looked at for frequent grams, which are those with more than one in FREQUENT of its
#: stretches. So there are never more than FREQUENT of them. They decide where rows are counted, not what is found.
LOOKED_AT, FREQUENT = 64, 10_000


def running(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least (np.minimum) or greatest (np.maximum) of each `width` values in a row.

    Blocks of that width are scanned from both ends; a run of values is the end of one block and the
    start of the next.
    """
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max if pick is np.minimum else 0, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(raw: bytes, width: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """For each stretch of a text: least gram, text hash, first byte, end, and whether the gram stands in it twice."""
    if len(raw) < width:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none.astype(bool)
    sums, starts = prefix_hashes(raw), np.arange(len(raw) - gram + 1)
    grams, places = span_hashes(sums, starts, starts + gram), width - gram + 1
    least = running(np.minimum, grams, places)
    changes = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate([[0], changes])
    end = np.concatenate([changes, [len(least)]]) + width - 1
    # A place holds the least gram of some window if the greatest of the windows' least grams is its own.
    around = np.zeros(len(grams) + places - 1, dtype=np.uint64)
    around[places - 1:places - 1 + len(least)] = least
    chosen = np.flatnonzero(running(np.maximum, around, places) == grams)
    close = (np.diff(chosen) <= places) & (grams[chosen[1:]] == grams[chosen[:-1]])
    twice = np.isin(least[first], grams[chosen[1:][close]]) if close.any() else np.zeros(len(first), dtype=bool)
    return least[first].view(np.int64), span_hashes(sums, first, end).view(np.int64), first, end, twice


def repeated_windows(texts: list[bytes], width: int) -> Iterator[tuple[int, int, int]]:
    """Runs of bytes (text, start, end) covered by windows that start at more than one place of these texts.

    In the suffix order of all texts, equal windows are neighbours, so each suffix is compared with the next.
    """
    lengths = np.array([len(t) for t in texts]) + 1
    first = np.cumsum(lengths) - lengths
    # A zero ends each text; the bytes of the texts, which may hold any value, move up by one.
    whole = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + 2
    whole[first + lengths - 1] = 1
    order = suffix_order(whole)
    of = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(whole)) - first[of]
    room = at + width < lengths[of]
    near = np.flatnonzero(room[order[1:]] & room[order[:-1]])
    a, b = order[near], order[near + 1]
    same = equal_ahead(whole - 2, a, b, width)
    again = np.zeros(len(whole), dtype=bool)
    again[a[same]] = again[b[same]] = True
    hits = np.flatnonzero(again)
    if len(hits):
        breaks = np.flatnonzero(np.diff(hits) != 1)
        for start, last in zip(hits[np.concatenate([[0], breaks + 1])].tolist(), hits[np.concatenate([breaks, [len(hits) - 1]])].tolist()):
            yield int(of[start]), int(at[start]), int(at[last]) + width


def compare_stretches(rows: DataFrame, width: int) -> DataFrame:
    """Byte spans of documents that windows of stretches with the same gram repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_groups(batches, 1, SORTED_TOGETHER):
            found = list(repeated_windows(batch.column("stretch").to_pylist(), width))
            if found:
                of, start, end = (np.array(c) for c in zip(*found))
                keys, first = (batch.column(c).to_numpy()[of] for c in ("key", "first"))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, first + start, first + end)], names=["key", "first", "end"])

    return rows.mapInArrow(run, "key long, first long, end long")


def merged(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, in text order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["first"], min(s["end"], length)) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def frequent_grams(cuts: DataFrame) -> DataFrame:
    """Grams that many stretches of a sample have, each with one stretch for every text that is frequent itself.

    Every gram and text listed occurs at least twice.
    """
    counted = stored(cuts.groupBy("gram", "text").agg(F.count("*").alias("n"), F.min(F.struct("key", "at", "first", "end", "twice")).alias("one")))
    most = max(1, (counted.agg(F.sum("n")).first()[0] or 0) // FREQUENT)
    texts = F.collect_list(F.when(F.col("n") > most, F.struct("text", "one.*")))
    return counted.groupBy(F.col("gram").alias("often")).agg(F.sum("n").alias("n"), texts.alias("common")).where(F.col("n") > most).drop("n")


def count_stretches(cuts: DataFrame, often: DataFrame) -> DataFrame:
    """Tell which stretches are `settled`, as their whole text occurs again, and which are `open` to comparison.

    Stretches are counted by gram. Those of a frequent gram are counted by text instead, and those of a
    frequent text are known to be settled: they stay spread over all tasks, and one of them is counted for all.
    """
    often = stored(often)
    given = cuts.join(F.broadcast(often), F.col("gram") == F.col("often"), "left").withColumn(
        "common", F.expr("coalesce(exists(common, c -> c.text = text), false)"))
    ones = often.select(F.col("often").alias("gram"), F.explode("common").alias("one"), "often").select(
        "gram", "one.*", "often", F.lit(False).alias("common"))
    part = F.when(F.col("common"), F.xxhash64("key", "first")).when(F.col("often").isNotNull(), F.col("text")).otherwise(0)
    of_group, of_text = Window.partitionBy("gram", "part"), Window.partitionBy("gram", "part", "text")
    return given.unionByName(ones).withColumn("part", part).select(
        "*", F.count("*").over(of_text).alias("copies"), F.row_number().over(of_text.orderBy("key", "first")).alias("copy")).withColumn(
            "uses", F.count("*").over(of_group)).where("uses > 1 or twice or often is not null").select(
                "key", "at", "gram", "first", "end", F.expr("common or copies > 1").alias("settled"),
                F.expr("not common and copy = 1 and (copies < uses or twice or often is not null)").alias("open"))


def repeated_spans(texts: DataFrame, width: int, grams: tuple[int, ...]) -> DataFrame:
    """Spans (`key`, `first`, `end`) that repeated windows cover in pieces of texts.

    `texts` has a text's `key`, the byte `at` which the piece starts in it, and the piece, `raw`. Stretches are
    cut by the first length in `grams`, and where one gram has too many, again by the next.
    """
    def cut():
        def apply(raws):
            parts = [stretches(raw, width, grams[0]) for raw in raws]
            gram, text, first, end, twice = (np.concatenate(c) for c in zip(*parts))
            return {"_row": np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts]), "gram": gram, "text": text, "first": first, "end": end, "twice": twice}
        return apply

    def cut_out():
        def apply(raws, wanted):
            rows = [(row, w["gram"], w["first"], w["crowded"], raw[w["first"]:w["end"]]) for row, (raw, found) in enumerate(zip(raws, wanted)) for w in found]
            names = ("_row", "gram", "first", "crowded", "stretch")
            return dict(zip(names, zip(*rows))) if rows else {n: [] for n in names}
        return apply

    def cuts(of: DataFrame) -> DataFrame:
        return map_texts(of, cut, "gram long, text long, first int, end int, twice boolean", "key", "raw", keep=["at"])

    marked = stored(count_stretches(cuts(texts), frequent_grams(cuts(texts.where(F.pmod(F.xxhash64("key"), F.lit(LOOKED_AT)) == 0)))))
    left = marked.where("open").withColumn("crowded", F.lit(False))
    crowds = stored(left.groupBy(F.col("gram").alias("crowd")).agg(F.count("*").alias("n")).where(F.col("n") > CROWDED)) if grams[1:] else None
    divide = crowds is not None and not crowds.isEmpty()
    if divide:
        left = left.join(crowds, F.col("gram") == F.col("crowd"), "left").withColumn("crowded", F.col("crowd").isNotNull())
    wanted = left.groupBy(F.col("key").alias("of"), F.col("at").alias("from")).agg(F.collect_list(F.struct("gram", "first", "end", "crowded")).alias("wanted"))
    rows = map_texts(texts.join(wanted, (F.col("key") == F.col("of")) & (F.col("at") == F.col("from"))), cut_out,
                     "gram long, first int, crowded boolean, stretch binary", "key", "raw", keep=["at"], beside="wanted").withColumn("first", F.col("at") + F.col("first"))
    if divide:
        rows = stored(rows)
    found = compare_stretches(in_one_task(rows.where("not crowded").select("gram", "key", "first", "stretch"), "gram"), width)
    if divide:
        pieces = rows.where("crowded").select("key", F.col("first").alias("at"), F.col("stretch").alias("raw"))
        found = found.unionByName(repeated_spans(pieces, width, grams[1:]))
    return marked.where("settled").select("key", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("end")).alias("end")).unionByName(found)


def remove_repeated_passages(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text",
                             keep: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """Remove every byte that a repeated window of `width` bytes covers; the first occurrence goes too.

    Texts are UTF-8 bytes, null as empty; matches do not cross documents, and all are judged on the
    input. One row per input row: `n_bytes`, `n_removed`, `spans` (removed runs as first byte and end) and
    `remaining` (the other bytes, binary; with `as_text` a string without characters that a cut went
    through). Repeated rows repeat each other's text. Columns in `keep` are
    passed on; others are ignored.
    """
    def without():
        def apply(raws, found):
            spans = [merged(s, len(raw)) for raw, s in zip(raws, found)]
            rest = [b"".join(raw[a:b] for a, b in zip([0, *(e for _, e in s)], [*(f for f, _ in s), len(raw)])) for raw, s in zip(raws, spans)]
            return {"n_bytes": [len(raw) for raw in raws], "n_removed": [len(raw) - len(r) for raw, r in zip(raws, rest)],
                    "spans": [[{"first": a, "end": b} for a, b in s] for s in spans],
                    "remaining": [r.decode("utf-8", "ignore") for r in rest] if as_text else rest}
        return apply

    carried = [id_col, *keep]
    texts = docs.select(F.xxhash64(docs[id_col], docs[text_col]).alias("key"), docs[text_col].cast("binary").alias("raw"),
                        *[docs[c].alias(f"_{c}") for c in carried])
    pieces = texts.select("key", F.lit(0).cast("long").alias("at"), "raw")
    found = repeated_spans(pieces, width, (GRAM, width - width // 10, width)).groupBy(F.col("key").alias("of")).agg(
        F.collect_set(F.struct("first", "end")).alias("found"))
    result = map_texts(texts.join(found, F.col("key") == F.col("of"), "left"), without,
                       "n_bytes long, n_removed long, spans array<struct<first:long,end:long>>, remaining "
                       + ("string" if as_text else "binary"),
                       f"_{id_col}", "raw", keep=[f"_{c}" for c in keep], beside="found")
    return result.withColumnsRenamed({f"_{c}": c for c in carried})
