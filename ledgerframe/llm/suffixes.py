"""Suffix order of a text by a difference cover.

Two of every three positions form the sample, chosen so that from any two positions a sampled pair
lies at most two steps ahead. Sorting the sampled triples names them; where names repeat, the same
method orders the text of names. Every other suffix is one character and a sampled suffix, which gives
its order, and the two lists merge by comparing at most two characters and then sampled ranks.
"""

from __future__ import annotations

import numpy as np


def pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers in the order of the pairs: packed where they fit, else by sorting."""
    width = int(second.max(initial=0)) + 1
    if (int(first.max(initial=0)) + 1) * width < 2**62:
        return first * width + second
    order = np.lexsort((second, first))
    new = (np.diff(first[order], prepend=-1) != 0) | (np.diff(second[order], prepend=-1) != 0)
    named = np.empty(len(first), dtype=np.int64)
    named[order] = np.cumsum(new)
    return named


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexical order; characters are positive int64 numbers."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    padded = np.concatenate([text, np.zeros(4, dtype=np.int64)])
    # With a length of 3k + 1 the empty suffix joins the sample, so that the names' text ends in a least name.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    values, names = np.unique(pairs(pairs(padded[sample], padded[sample + 1]), padded[sample + 2]), return_inverse=True)
    ranks = np.zeros(n + 4, dtype=np.int64)
    if len(values) < len(sample):
        ranks[sample[suffix_order(names + 1)]] = np.arange(1, len(sample) + 1)
    else:
        ranks[sample] = names + 1
    sampled = np.empty(len(sample), dtype=np.int64)
    sampled[ranks[sample] - 1] = sample

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(pairs(padded[rest], ranks[rest + 1]))]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.zeros(len(rest), dtype=np.int64)
    for other, ahead in ((ones, 1), (twos, 2)):
        both = np.concatenate([other, rest])
        key = padded[both] if ahead == 1 else pairs(padded[both], padded[both + 1])
        key = pairs(key, ranks[both + ahead])
        before += np.searchsorted(key[:len(other)], key[len(other):])
    merged = np.empty(len(sampled) + len(rest), dtype=np.int64)
    places = before + np.arange(len(rest))
    merged[places] = rest
    free = np.ones(len(merged), dtype=bool)
    free[places] = False
    merged[free] = sampled
    return merged[merged < n]


def equal_ahead(text: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether the `width` bytes from each position in `a` equal those from its partner in `b`."""
    padded = np.concatenate([text.astype(np.uint64), np.zeros(width + 8, dtype=np.uint64)])
    for step in (1, 2, 4):  # eight bytes in each number
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    same = np.arange(len(a))
    for at in [*range(0, width - 8, 8), width - 8]:
        same = same[padded[a[same] + at] == padded[b[same] + at]]
    out = np.zeros(len(a), dtype=bool)
    out[same] = True
    return out
