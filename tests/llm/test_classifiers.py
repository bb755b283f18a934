"""Toxicity, quality and licence scans on made-up texts, and the pipeline that joins the operators."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerframe.llm import quality_classifier, toxicity
from ledgerframe.llm.licence_scan import scan_licences
from ledgerframe.llm.licence_texts import PHRASES, TEMPLATES

WORDS = ["river", "table", "green", "walk", "music", "seven", "paper", "cloud", "stone", "bread", "light", "winter"]


def test_toxicity_learns_that_two_harmless_words_harm_together(spark, documents):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(1200):
        words = [rng.choice(WORDS) for _ in range(20)]
        both = i % 3 == 0
        words += ["zorbel", "quimfa"] if both else [rng.choice(["zorbel", "quimfa", "plain"])]
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(both)))
    docs = documents([*rows, (5000, None), (5001, "")])
    truth = dict(labels)
    model = toxicity.train(docs, spark.createDataFrame([r for r in labels if r[0] % 4], "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held_out = [i for i in truth if i % 4 == 0]
    assert sum((got[i] >= 0.3) == truth[i] for i in held_out) / len(held_out) > 0.97
    assert got[5000] == got[5001] and 0 <= got[5000] <= 1


def test_toxicity_learns_from_words_that_say_nothing_alone(spark, documents):
    """Made-up texts that are toxic if they have one of two words but not both; each word alone is as common among the others."""
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(2400):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice(WORDS) for _ in range(20)] + ["zorbel"] * a + ["quimfa"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(a != b)))
    model = toxicity.train(documents(rows), spark.createDataFrame([r for r in labels if r[0] % 4], "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in toxicity.score(documents(rows), model).collect()}
    held_out = [(got[i] >= 0.5) == toxic for i, toxic in labels if i % 4 == 0]
    assert sum(held_out) / len(held_out) > 0.97


def test_quality_ranks_held_out_texts(spark, documents):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(rng.randint(15, 80))]
        poor = i % 5 == 1
        rows.append((i, " ".join(w.upper() + "!!" if poor else w for w in words)))
        labels.append((i, int(not poor)))
    docs = documents([*rows, (5000, None)])
    model = quality_classifier.train(docs, spark.createDataFrame([r for r in labels if r[0] % 4], "doc_id long, quality int"))
    got = {r.doc_id: r.score for r in quality_classifier.score(docs, model).collect()}
    assert all((got[i] >= 0.3) == good for i, good in labels if i % 4 == 0)
    assert 0 <= got[5000] <= 1


def test_quality_learns_from_more_texts_than_a_task_takes(spark, documents):
    """Made-up texts with three kinds of poor ones, which eight labels cannot show."""
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(900):
        text, kind = " ".join(rng.choice(WORDS) for _ in range(rng.randint(15, 80))), i % 9
        rows.append((i, text.upper() if kind == 1 else text.replace(" ", " # ") if kind == 2 else text.replace(" ", " 77 ") if kind == 3 else text))
        labels.append((i, int(kind not in (1, 2, 3))))
    model = quality_classifier.train(documents(rows), spark.createDataFrame(labels, "doc_id long, quality int"), rows=8)
    got = {r.doc_id: r.score for r in quality_classifier.score(documents(rows), model).collect()}
    assert sum((got[i] >= 0.3) == good for i, good in labels) > 880


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality_classifier, "quality")])
@pytest.mark.parametrize("given", [[], [(1, 1)], [(1, None), (None, 1), (9, 0)]])
def test_classifiers_without_both_labels(spark, documents, module, label, given):
    docs = documents([(1, "some text"), (2, None)])
    model = module.train(docs, spark.createDataFrame(given, f"doc_id long, {label} int"))
    scores = [r.score for r in module.score(docs, model).collect()]
    assert len(scores) == 2 and all(0 <= s <= 1 for s in scores)


def test_licence_phrases_and_texts(documents):
    rng = random.Random(9)
    edited = TEMPLATES["mit"][2].replace("hereby", "herewith")
    parts = "CC by, all rights reserved general public license. the GNU é released mit".split(" ")
    texts = [None, "", "cc by", f"start {edited} end", TEMPLATES["apache"][0], "a license", *(" ".join(rng.choice(parts) for _ in range(200)) for _ in range(20))]
    wording = [" ".join(notice.split()[k:k + 6]) for notices in TEMPLATES.values() for notice in notices for k in range(0, len(notice.split()), 5)]
    texts += ["without limitation the rights reserved", *(" ".join(rng.choice([*wording, *PHRASES.values(), "the rights", "all"]) for _ in range(80)) for _ in range(60))]
    got = {r.doc_id: r for r in scan_licences(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for label, phrase in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min((k for k, _ in places), default=None), max((k for k, _ in places), default=None),
            ",".join(sorted({label for _, label in places})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[3].labels == "mit" and got[3].spans[0].first_word == 4 and got[4].labels == "apache" and got[5].labels == ""


def test_edited_licence_with_a_wording_that_stands_in_it_twice(documents):
    notice = TEMPLATES["bsd"][1].replace("retain", "keep")
    for number, item in enumerate(("Redistributions of source", "Redistributions in binary"), 1):
        notice = notice.replace(item, f"{number}. {item}")
    row = scan_licences(documents([(1, notice)])).first()
    assert row.labels == "bsd" and row.score == pytest.approx(67 / 68)


def test_rows_that_share_an_id_are_judged_one_by_one(spark, documents):
    rng = random.Random(10)
    a, b, c = (" ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(60)) for _ in range(3))  # made-up texts
    rows = [(1, a), (1, a), (2, a), (1, b), (None, b), (None, c), (None, c), (None, "too short"), (None, None), (None, None)]
    good = corpus_pipeline.drop_poor(spark, documents(rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in good.collect()) == sorted((i or 0, t) for i, t in rows[:7])
    single = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in single) == sorted([(1, a), (1, b), (0, c), (0, "too short"), (0, ""), (0, "")])


def test_stages_pass_on_columns_of_any_name(spark, sf0001, scratch):
    """From files and from rows made in memory, which stages number in different ways."""
    names = ("score", "spans", "remaining", "n_bytes", "row_key", "kept", "component_id")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("*", *[F.col("doc_id").alias(n) for n in names])
    docs.repartition(3).write.parquet(f"{scratch}/documents")
    for given in (spark.read.parquet(f"{scratch}/documents"), spark.createDataFrame(docs.toArrow())):
        for _, stage in corpus_pipeline.STAGES[:4]:
            got = stage(spark, given, sf0001)
            assert got.dtypes == given.dtypes
            assert got.count() == got.where(" and ".join(f"{n} = doc_id" for n in names)).count() > 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < 4:
            assert docs.dtypes == columns and before // 2 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
    assert docs.where("length > 0 and octet_length(ids) = 4 * length").count() == docs.count()
