"""The filter audit against applying every order of the filters one by one."""

import random
import re
from itertools import permutations

from ledgerframe.llm.filter_audit import audit_filters


def failures(rows):
    """The filters that each document fails, by the plain definitions."""
    out = []
    for number, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({f for f, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": number is not None and any((t or "") == text and n is not None and n < number for n, t, _ in rows)}.items() if failed})
    return out


def brute_force(rows, labels):
    failed, out = failures(rows), {}
    for part in {p or "" for _, _, p in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [i for i, r in enumerate(rows) if (r[2] or "") == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in failed[i]]
                marks = [labels.get(rows[i][0], (0, 0)) for i in removed]
                redundant = sum(f in failed[i] for i in gone)
                left = [i for i in left if f not in failed[i]]
                gone += removed
                shapley[f] += len(removed)
                unique = sum(failed[i] == {f} for i, r in enumerate(rows) if (r[2] or "") == part)
                out[part, "".join(order), step] = [len(left), len(removed), redundant, unique, sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def made_up_rows():
    """Made-up documents that fail any set of the filters, copies of which come in any order of ids."""
    rng = random.Random(6)
    texts = [None, "", "short one", "É" * 30 + " A" * 3]
    for _ in range(40):
        words = [f"w{i}" for i in range(rng.choice([90, 100, 130]))]
        if rng.random() < 0.4:
            words[:40] = ["same"] * 40
        if rng.random() < 0.4:
            words = [w.upper() if rng.random() < 0.7 else w for w in words]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = rng.choice("#$%&*|")
        texts.append(rng.choice([" ", "\n", "\x0b"]).join(words))
    picked = [rng.choice(texts) for _ in range(200)] + [texts[5]] * 100
    numbers = rng.sample(range(1000), len(picked))
    return [(n, t, rng.choice(["en", "de", "", None])) for n, t in zip(numbers, picked)]


def run(spark, rows, labels, scratch, files):
    path = f"{scratch}/documents.parquet"
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, mask int").repartition(files).write.parquet(path)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(spark, path, marks, batches=3).collect()
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return {(r.part, r.filter_order, r.step): [r[n] for n in names] for r in got}, len(got)


def test_every_order_equals_brute_force(spark, scratch):
    rows = made_up_rows()
    rng = random.Random(7)
    labels = {n: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for n, _, _ in rows[:150]}
    got, count = run(spark, rows, labels, scratch, files=6)
    assert count == len(got) == 3 * 120 * 5
    assert got == brute_force(rows, labels)


def test_rows_without_id_and_repeated_ids(spark, scratch):
    rows = [(None, "x", "en"), (None, "x", "en"), (5, "x", "en"), (5, "x", "en"), (6, "x", "en")]
    got, _ = run(spark, rows, {}, scratch, files=2)
    assert got == brute_force(rows, {})


def test_empty_table(spark, scratch):
    assert run(spark, [], {}, scratch, files=1) == ({}, 0)
