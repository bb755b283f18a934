"""Tokens, packing and quality rules against the tokenizer libraries and plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerframe.llm.bpe import encode_and_decode
from ledgerframe.llm.packing import pack_documents, packing_patterns
from ledgerframe.llm.quality_rules import quality_rules
from ledgerframe.llm.token_counts import count_tokens


def odd_texts():
    """Made-up texts: white space of all kinds, special strings, combining marks, long words, nothing."""
    rng = random.Random(1)
    parts = ["a", "Word ", " ", "  ", "\n", "\t", "'s", "é", "\xa0", " ", "́", "1", "<|endoftext|>", "!", "Σ", "日本"]
    mixed = ["".join(rng.choice(parts) for _ in range(400)) for _ in range(15)]
    return [None, "", " ", "a" * 3000, "a\x1cb\t\n\nc", "ΑΣ ΣΑΣ", "x<|endoftext|>y <|startoftext|>", *mixed, mixed[0]]


@pytest.fixture(scope="module")
def library(tokenizers_dir):
    from tokenizers import Tokenizer
    return lambda name: Tokenizer.from_file(f"{tokenizers_dir}/{name}")


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_round_trip_equals_library(documents, library, tokenizers_dir):
    texts, tokenizer = odd_texts(), library("word_bpe_49k.json")
    got = {r.doc_id: r for r in encode_and_decode(documents(list(enumerate(texts))), f"{tokenizers_dir}/word_bpe_49k.json").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[i].ids) == packed(ids)
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_counts_equal_library(documents, library, tokenizers_dir):
    texts, tokenizer = odd_texts(), library("word_bpe_49k.json")
    for r in count_tokens(documents(list(enumerate(texts))), f"{tokenizers_dir}/word_bpe_49k.json", limit=100).collect():
        n = len(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 100)


def test_every_token_is_packed_once_without_gaps(documents, library, tokenizers_dir):
    texts, tokenizer = odd_texts(), library("byte_bpe_50k.json")
    rows = pack_documents(documents(list(enumerate(texts))), f"{tokenizers_dir}/byte_bpe_50k.tiktoken", size=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, bytes(r.ids)) == (at, len(ids), packed(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_patterns_place_every_piece_and_pad_little():
    rng = random.Random(2)
    lengths = Counter(rng.randint(1, 1024) for _ in range(20_000))
    lengths[700] += 10_000  # one length holds a third of the pieces
    lengths[324] += 10_000
    placed, used, packs = Counter(), 0, 0
    for pattern, count in packing_patterns(lengths, 1024):
        assert sum(pattern) <= 1024
        for length in pattern:
            placed[length] += count
        used, packs = used + sum(pattern) * count, packs + count
    assert placed == lengths and used / (1024 * packs) > 0.97


def test_quality_measures_and_verdicts(documents, tokenizers_dir):
    rng = random.Random(3)
    words = ["the", "water", "mill", "stands", "near", "a", "small", "town", "and", "people", "walk", "there", "often", "with", "bread"]
    clean = [" ".join(rng.choice(words) for _ in range(60)) + "\nend" for _ in range(40)]
    noise = " ".join("".join(rng.choice("#*$%&|<>qzx") for _ in range(9)) for _ in range(80))
    texts = [*clean, noise, None, "", "too short", "\n".join(["the same line of words stands here again"] * 6), "a b\n\na b\n \x0b\n" + clean[0]]
    rows = quality_rules(documents(list(enumerate(texts))), f"{tokenizers_dir}/piece_bpe_32k.model").collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        times = Counter(windows)
        again = len({j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 5)})
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(w) < 10 or 100 * again > 20 * len(w)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again, failed)
        assert r.kept == (r.doc_id < 40 or r.doc_id == len(texts) - 1)


def test_empty_tables(documents, tokenizers_dir):
    none = documents([])
    assert count_tokens(none, f"{tokenizers_dir}/word_bpe_49k.json").count() == 0
    assert encode_and_decode(none, f"{tokenizers_dir}/word_bpe_49k.json").count() == 0
    assert pack_documents(none, f"{tokenizers_dir}/byte_bpe_50k.tiktoken").count() == 0
    assert quality_rules(none, f"{tokenizers_dir}/piece_bpe_32k.model").count() == 0
