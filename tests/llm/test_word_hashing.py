"""Test vectorized hashing and sorting against xxhash and NumPy."""

import random
from itertools import accumulate

import numpy as np
import pytest
import xxhash

from nextbuy.llm.compact_windows import sort_hashes
from nextbuy.llm.word_hashing import hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS


def generate_random_texts():
    """Generate synthetic texts of random-byte words of every length up to 40."""
    rng = random.Random(1)
    return [b" ".join(rng.randbytes(size) for size in range(41)) for _ in range(1000)]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [b"", b" \t"],
        [b"A"],
        [(text or "").encode() for text in EDGE_CASE_TEXTS],
        generate_random_texts(),
    ],
)
def test_word_hashes_match_xxhash(texts):
    words_per_text = [text.lower().split() for text in texts]
    hashes, offsets = hash_words(texts)
    assert hashes.tolist() == [
        xxhash.xxh3_64_intdigest(word) for words in words_per_text for word in words
    ]
    assert offsets.tolist() == list(accumulate(map(len, words_per_text), initial=0))


@pytest.mark.parametrize("count", [0, 1, 256, 257, 4096])
@pytest.mark.parametrize("bits", [(1 << 64) - 1, 7 << 61, 7 << 61 | 15])
def test_hash_sort_is_stable_regardless_of_which_bits_differ(count, bits):
    hashes = (
        np.random.default_rng(1).integers(1 << 64, size=count, dtype=np.uint64) & bits
    )
    sort_indices, sorted_hashes = sort_hashes(hashes)
    assert np.array_equal(sort_indices, hashes.argsort(kind="stable"))
    assert np.array_equal(sorted_hashes, np.sort(hashes))
