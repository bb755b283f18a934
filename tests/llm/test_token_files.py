"""Binary token files against the tokenizer library, read as rows and one document at a time."""

import random

import numpy as np
import pytest

from ledgerframe.llm.token_files import TokenFiles, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file(tokenizers_dir):
    return f"{tokenizers_dir}/word_bpe_49k.json"


def odd_texts():
    """Made-up texts: white space of all kinds, special strings in both cases, combining marks, long words, nothing."""
    rng = random.Random(4)
    parts = ["a", "Word, ", " ", "\n", "'s", "é", "\xa0", "é", " ́", "1", "<|endoftext|>", "<|ENDOFTEXT|>b ", "...", "?! ", "Σ", "日本", "\x1c", "\x01"]
    mixed = ["".join(rng.choice(parts) for _ in range(300)) for _ in range(40)]
    return [None, "", " ", "b" * 5000, "ΑΣ. ΣΑΣ", "Don't, DON'T!", *mixed, mixed[0]]


def expected(texts, tokenizer_file, end_id):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    return [library.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


def test_files_hold_all_ids_in_order(documents, spark, tokenizer_file, scratch):
    texts = odd_texts()
    numbers = [7 * i - 50 for i in range(len(texts))]
    rows = list(zip(numbers, texts))
    random.Random(5).shuffle(rows)
    index = write_token_files(documents(rows).repartition(5), tokenizer_file, f"{scratch}/tokens", end_id=1)
    want = expected(texts, tokenizer_file, 1)
    assert sum(p["tokens"] for p in index["parts"]) == sum(map(len, want))
    got = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == numbers
    start = 0
    for r, ids in zip(got, want):
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    files = TokenFiles(f"{scratch}/tokens")
    assert len(files) == len(texts) and [files[i].tolist() for i in range(len(files))] == want


def test_documents_without_id_and_repeated_rows(documents, spark, tokenizer_file, scratch):
    write_token_files(documents([(3, "b"), (None, "a a"), (3, "b"), (None, None)]), tokenizer_file, f"{scratch}/tokens", end_id=0)
    got = sorted(read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, 3, 3]
    assert sorted(r.n_tokens for r in got[:2]) == [1, 3] and [r.n_tokens for r in got[2:]] == [2, 2]


def test_empty_table(documents, spark, tokenizer_file, scratch):
    assert write_token_files(documents([]), tokenizer_file, f"{scratch}/tokens", end_id=1)["parts"] == []
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0 and len(TokenFiles(f"{scratch}/tokens")) == 0
