"""Compact windows over shingled texts, and exact passage comparison.

All passages that contain a given token and no token with a lower hash share that token's hash as
their min-hash. These groups, the compact windows, are exactly the nodes of the Cartesian tree over
a text's token hashes (Peng, Wang and Deng, 2023). Only nodes spanning at least the minimum passage
length are needed, which leaves about two windows per passage length for each hash function.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from nextbuy.functions.arrays import lengths_to_offsets
from nextbuy.llm.batches import split_ranges_by_size
from nextbuy.llm.word_hashing import hash_words

# Odd multipliers derived from the golden ratio, in 64 and 32 bits.
_MIX_MULTIPLIER = 0x9E3779B97F4A7C15
_PERMUTE_MULTIPLIER = 0x9E3779B1
_INVERSE_PERMUTE_MULTIPLIER = pow(_PERMUTE_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = (1 << 32) - 1
_ROUNDING_TOLERANCE = 1e-6
_PAIRS_PER_CHUNK = 1 << 16
_CACHED_TOKENS = 1 << 14
_SMALL_SORT_THRESHOLD = 256


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds for duplicate passages and min-hash settings for finding near-duplicates.

    A duplicate passage has at least `min_words` words and a shingle Jaccard similarity of at least
    `similarity` with an earlier passage. Two passages are compared when at least `votes` of their
    `hashes` min-hashes match; with the defaults, that probability is 0.998 at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "a passage needs a shingle, and votes cannot outnumber hashes"
            )

    @property
    def length(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def fewest_shared(self) -> float:
        """Lower bound on the number of shingles a duplicate shares with its source."""
        return (
            2 * self.similarity / (1 + self.similarity) * self.length
            - _ROUNDING_TOLERANCE
        )


def hash_text_shingles(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word, and the word offset of each text.

    A-Z are lower-cased. The last `width` - 1 shingles of each text run past its end and are invalid.
    """
    word_hashes, offsets = hash_words(texts)
    return combine_word_hashes(word_hashes, width), offsets


def combine_word_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine hashes from `hash_words` into the hash of the `width`-word shingle at each position."""
    tokens = word_hashes.copy()
    for shift in range(1, width):
        tokens *= _MIX_MULTIPLIER
        tokens[:-shift] += word_hashes[shift:]
    return mix_hashes(tokens)


def hash_shingles_per_text(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the shingle hashes of each text. Words shared between texts are hashed only once."""
    tokens, offsets = hash_text_shingles(texts, width)
    return [
        tokens[start : max(end - width + 1, start)]
        for start, end in pairwise(offsets.tolist())
    ]


def build_compact_windows(
    texts: Sequence[bytes], rule: PassageMatchConfig
) -> dict[str, np.ndarray]:
    """Return the compact windows of every text under every hash function, as columns.

    In the text at index `text`, all minimum-length passages that start between words `first` and
    `last` (inclusive) have the min-hash `signature`, which comes from the token at word `centre`.
    """
    tokens, offsets = hash_text_shingles(texts, rule.shingle_words)
    chunks = [np.zeros((5, 0), np.int64)]
    for start, stop in split_ranges_by_size(np.diff(offsets), _CACHED_TOKENS):
        chunk_offsets = offsets[start : stop + 1]
        chunks.append(
            _build_tree_nodes(
                tokens[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
                rule,
            )
        )
        chunks[-1][0] += start
    column_names = ("text", "signature", "centre", "first", "last")
    return dict(zip(column_names, np.concatenate(chunks, axis=1), strict=True))


def _build_tree_nodes(
    tokens: np.ndarray, offsets: np.ndarray, rule: PassageMatchConfig
) -> np.ndarray:
    sizes = np.diff(offsets)
    text_ids = np.arange(len(sizes)).repeat(sizes)
    positions = np.arange(len(tokens)) - offsets[text_ids]
    # Break ties between equal hashes by permuted position so repetitive text cannot unbalance the tree.
    tie_breaks = positions.astype(np.uint64) * _PERMUTE_MULTIPLIER & _LOW_32_MASK
    is_valid_start = np.append(positions + rule.min_words <= sizes[text_ids], False)
    is_fixed_boundary = np.append(positions == 0, True) | np.diff(
        is_valid_start, prepend=False
    )

    nodes_per_hash = []
    for salt in mix_hashes(np.arange(1, rule.hashes + 1, dtype=np.uint64)):
        hashes = mix_hashes(tokens ^ salt)
        # Each node is a run of consecutive passage starts that share the same minimum-hash token.
        minima = _sliding_minimum(
            hashes & (_LOW_32_MASK << 32) | tie_breaks, rule.length
        )
        is_boundary = is_fixed_boundary.copy()
        is_boundary[: len(minima)][1:] |= minima[1:] != minima[:-1]
        boundaries = np.flatnonzero(is_boundary)
        is_valid_node = is_valid_start[boundaries[:-1]]
        first = boundaries[:-1][is_valid_node]
        last = boundaries[1:][is_valid_node] - 1
        text = text_ids[first]
        centre = (minima[first] * _INVERSE_PERMUTE_MULTIPLIER & _LOW_32_MASK).astype(
            np.int64
        )
        text_start = offsets[text]
        signature = hashes[text_start + centre].view(np.int64)
        nodes_per_hash.append(
            np.stack([text, signature, centre, first - text_start, last - text_start])
        )
    return np.concatenate(nodes_per_hash, axis=1)


def compute_passage_fingerprints(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return a rolling-sum fingerprint of the `length` shingles starting at each position."""
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    tokens.cumsum(out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]).view(np.int64)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    (edges,) = (padded[1:] != padded[:-1]).nonzero()
    return edges[::2], edges[1::2]


def find_repeated_word_ranges(
    tokens: np.ndarray, source: np.ndarray, rule: PassageMatchConfig
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return the word ranges that duplicate part of `source`, and a mask of exactly matching passages."""
    is_exact_match = np.zeros(max(len(tokens) - rule.length + 1, 0), bool)
    if min(len(tokens), len(source)) < rule.length:
        return [], is_exact_match
    order, sorted_source = sort_hashes(source)
    source_positions = order.take(sorted_source.searchsorted(tokens), mode="clip")
    is_shared = source[source_positions] == tokens
    if np.count_nonzero(is_shared) < min(rule.fewest_shared, rule.length):
        return [], is_exact_match
    fingerprints = compute_passage_fingerprints(tokens, rule.length)
    source_fingerprints = compute_passage_fingerprints(source, rule.length)
    source_fingerprints.sort()
    is_exact_match = (
        source_fingerprints.take(
            source_fingerprints.searchsorted(fingerprints), mode="clip"
        )
        == fingerprints
    )
    starts, stops = find_true_runs(is_exact_match)
    ranges = list(zip(starts, stops + rule.length - 1, strict=True))
    if not is_exact_match.all():
        ranges += find_edited_passages(
            tokens, source, np.where(is_shared, source_positions, -1), rule
        )
    return [
        (start, end + rule.shingle_words - 1) for start, end in ranges
    ], is_exact_match


def find_edited_passages(
    tokens: np.ndarray,
    source: np.ndarray,
    source_positions: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator[tuple[int, int]]:
    """Yield token ranges that span an edit and are near-duplicates of some range of `source`.

    A range begins and ends with shared shingles and never spans an unmatched gap of passage length
    or more. For each run of shared shingles, the longest range starting there that passes the exact
    Jaccard check is yielded, provided it extends past the ranges already found.
    `source_positions` holds the index of each token's first occurrence in `source`, or -1 if absent.
    """
    starts, stops = find_true_runs(source_positions >= 0)
    if len(starts) < 2:
        return
    source_starts = source_positions[starts]
    source_stops = source_positions[stops - 1] + 1
    cumulative_shared = lengths_to_offsets(stops - starts)
    group_ids = lengths_to_offsets(starts[1:] - stops[:-1] >= rule.length)

    last_covered_run = 0
    chunk_size = _PAIRS_PER_CHUNK // len(starts) + 1
    for chunk_start in range(0, len(starts) - 1, chunk_size):
        first_runs = np.arange(
            chunk_start, min(chunk_start + chunk_size, len(starts) - 1)
        )[:, None]
        last_runs = np.arange(
            group_ids.searchsorted(group_ids[first_runs[-1, 0]], "right") - 1,
            last_covered_run,
            -1,
        )
        lengths = stops[last_runs] - starts[first_runs]
        source_lengths = source_stops[last_runs] - source_starts[first_runs]
        shared_counts = cumulative_shared[last_runs + 1] - cumulative_shared[first_runs]
        is_candidate = (last_runs > first_runs) & (
            group_ids[last_runs] == group_ids[first_runs]
        )
        is_candidate &= np.minimum(lengths, source_lengths) >= rule.length
        is_candidate &= shared_counts >= rule.similarity * (
            lengths + source_lengths - shared_counts
        )
        rows, columns = is_candidate.nonzero()
        for first_run, last_run in zip(
            (chunk_start + rows).tolist(), last_runs[columns].tolist(), strict=True
        ):
            if last_run <= last_covered_run:
                continue
            passage = tokens[starts[first_run] : stops[last_run]]
            if (
                _jaccard(
                    passage, source[source_starts[first_run] : source_stops[last_run]]
                )
                >= rule.similarity
            ):
                last_covered_run = last_run
                yield starts[first_run], stops[last_run]


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    def count_distinct(values: np.ndarray) -> int:
        values.sort()
        return np.count_nonzero(values[1:] != values[:-1]) + 1

    union_size = count_distinct(np.concatenate([left, right]))
    return (
        count_distinct(left.copy()) + count_distinct(right.copy()) - union_size
    ) / union_size


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of unsigned 64-bit hashes, and the sorted hashes.

    Sorting values is much faster than argsort, so each index is packed into the low bits of its hash.
    A second pass is needed only when hashes that differ solely in those bits end up out of order.
    """
    if len(hashes) <= _SMALL_SORT_THRESHOLD:
        order = hashes.argsort(kind="stable")
        return order, hashes[order]
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        second_pass_order = sorted_hashes.argsort(kind="stable")
        return order[second_pass_order], sorted_hashes[second_pass_order]
    return order, sorted_hashes


def mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values >> 32
    mixed ^= values
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def hash_to_block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Map each hash to a block index in `[0, blocks)` using its upper 32 bits."""
    return ((hashes >> 32) * blocks >> 32).astype(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while step := min(covered, window_size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
