"""Vectorized XXH3 hashing of the words in a batch of texts, avoiding per-word Python overhead.

For inputs of up to 16 bytes, XXH3 is a short formula over the first and last bytes, applied here to
whole arrays. The constants come from the XXH3 specification, with the default secret and no seed.
"""

from collections.abc import Sequence

import numpy as np
import xxhash

from nextbuy.functions.arrays import lengths_to_offsets

_CACHED_WORDS = 1 << 15
_LOW_32_MASK = (1 << 32) - 1


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word, with A-Z lowercased, and each text's offset into the hashes."""
    content = b" ".join([b"", *texts, b" " * 8]).lower()
    byte_values = np.frombuffer(content, np.uint8)
    in_word = (byte_values != ord(" ")) & (
        (byte_values < ord("\t")) | (byte_values > ord("\r"))
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _CACHED_WORDS):
        chunk = slice(chunk_start, chunk_start + _CACHED_WORDS)
        hashes[chunk] = _hash_byte_ranges(content, starts[chunk], sizes[chunk])
    return hashes, starts.searchsorted(
        lengths_to_offsets([len(text) + 1 for text in texts])
    )


def _hash_byte_ranges(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    lower_bound = 0
    for upper_bound, hash_fn in (
        (3, _hash_tiny_words),
        (8, _hash_short_words),
        (16, _hash_medium_words),
        (len(content), _hash_long_words),
    ):
        (indices,) = ((lower_bound < sizes) & (sizes <= upper_bound)).nonzero()
        hashes[indices], lower_bound = (
            hash_fn(content, starts[indices], sizes[indices]),
            upper_bound,
        )
    return hashes


def _hash_tiny_words(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read(content, starts + offset, 1) for offset in (0, sizes >> 1, sizes - 1)
    )
    value = (
        middle << 24 | first << 16 | sizes.view(np.uint64) << 8 | last
    ) ^ 0x87275A9B
    value *= 0xC2B2AE3D27D4EB4F
    value = (value ^ value >> 29) * 0x165667B19E3779F9
    return value ^ value >> 32


def _hash_short_words(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first = _read(content, starts, 4)
    last = _read(content, starts + sizes - 4, 4)
    value = (first << 32 | last) ^ 0xC73AB174C5ECD5A2
    value ^= (value << 49 | value >> 15) ^ (value << 24 | value >> 40)
    value *= 0x9FB21C651E98DF25
    value ^= (value >> 35) + sizes.view(np.uint64)
    value *= 0x9FB21C651E98DF25
    return value ^ value >> 28


def _hash_medium_words(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first = _read(content, starts, 8) ^ 0x6782737BEA4239B9
    last = _read(content, starts + sizes - 8, 8) ^ 0xAF56BC3B0996523A
    folded = (first * last) ^ _multiply_high_64(first, last)
    value = sizes.view(np.uint64) + first.byteswap() + last + folded
    value = (value ^ value >> 37) * 0x165667919E3779F9
    return value ^ value >> 32


def _hash_long_words(
    content: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    bounds = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(content[start:stop]) for start, stop in bounds),
        np.uint64,
    )


def _read(content: bytes, offsets: np.ndarray, width: int) -> np.ndarray:
    """Read a little-endian unsigned integer of `width` bytes at each of `offsets`."""
    strided_view = np.ndarray(
        len(content) - width + 1, f"<u{width}", content, strides=(1,)
    )
    return strided_view[offsets].astype(np.uint64, copy=False)


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of each 128-bit product."""
    (left_high, left_low), (right_high, right_low) = (
        (operand >> 32, operand & _LOW_32_MASK) for operand in (left, right)
    )
    cross_term = left_high * right_low + (left_low * right_low >> 32)
    return (
        left_high * right_high
        + (cross_term >> 32)
        + (left_low * right_high + (cross_term & _LOW_32_MASK) >> 32)
    )
