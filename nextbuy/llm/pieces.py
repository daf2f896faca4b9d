"""N-best SentencePiece encoding of full texts, and decoding of token ids back to text.

A text's lattice is a chain of short independent segments, roughly its words. Its N best paths can
differ from the best path only in the N - 1 segments with the smallest score margin. The forward
pass therefore runs once per distinct segment in a batch, and the backward search visits only those
N - 1 segments.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    inline_outer,
    lit,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor

from nextbuy.functions.arrays import as_lists, lengths_to_offsets
from nextbuy.llm.batches import Segments, split_ranges_by_size, slice_text_batches
from nextbuy.llm.expressions import text_or_empty
from nextbuy.llm.piece_lattice import Lattice

SPACE_MARK = "▁"
UNKNOWN_MARK = " ⁇ "

_BYTE_FALLBACK_PENALTY = 10
_SCORE_STEP = (
    2**-16
)  # Scores are quantized to this step so that sums are exact in any order.
_SLICE_BYTES = 2 << 20
_IDS_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and score of each token id, plus the ids of regular and byte-fallback pieces."""

    spellings: list[bytes]
    scores: list[float]
    piece_ids: list[int]
    byte_ids: list[int]

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model that has byte fallback.

        Unigram scores are log-probabilities and are used directly. BPE models store merge ranks,
        which are not additive, so they are converted to log-probabilities using Zipf's law. The
        best path is then a valid encoding, but may differ from the one BPE merging would produce.
        """
        model = SentencePieceProcessor(model_file=model_file)
        token_bytes, piece_ids, byte_ids = [], [], {}
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                token_bytes.append(bytes.fromhex(piece[3:5]))
                byte_ids[token_bytes[-1][0]] = token_id
            elif (
                model.is_unknown(token_id)
                or model.is_control(token_id)
                or model.is_unused(token_id)
            ):
                token_bytes.append(
                    UNKNOWN_MARK.encode() if model.is_unknown(token_id) else b""
                )
            else:
                token_bytes.append(piece.replace(SPACE_MARK, " ").encode())
                piece_ids.append(token_id)
        if len(byte_ids) < 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot spell every text"
            )

        piece_scores = {token_id: model.get_score(token_id) for token_id in piece_ids}
        if all(score.is_integer() for score in piece_scores.values()):
            ranked_ids = sorted(piece_scores, key=piece_scores.get, reverse=True)
            harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
            piece_scores = {
                token_id: -math.log(rank * harmonic_sum)
                for rank, token_id in enumerate(ranked_ids, 1)
            }
        fallback_score = min(piece_scores.values()) - _BYTE_FALLBACK_PENALTY
        steps = (
            round(piece_scores.get(token_id, fallback_score) / _SCORE_STEP)
            for token_id in range(len(model))
        )
        scores = [step * _SCORE_STEP for step in steps]
        return cls(
            token_bytes, scores, piece_ids, [byte_ids[value] for value in range(256)]
        )

    def spelling_table(self) -> pa.Array:
        """Return the id-to-bytes lookup table, with a final entry for out-of-vocabulary ids."""
        return pa.array([*self.spellings, UNKNOWN_MARK.encode()])

    def lattice(self) -> Lattice:
        """Build the search structures, which are cheap to build but too large to send to executors."""
        piece_to_id = {
            self.spellings[token_id]: token_id for token_id in self.piece_ids
        }
        return Lattice(piece_to_id, self.byte_ids, self.scores)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 1, verify: bool = False
) -> DataFrame:
    """Explode each row into one row for each of the top `n_best` segmentations of its full `text`.

    Adds `rank` (1-based), `score` and `ids`, replacing existing columns with those names. A text
    with fewer segmentations yields fewer rows; a null or empty text yields one row with no ids.
    Tie-breaking depends only on the text. A space is prepended, as in SentencePiece, but no
    normalization is applied, so `decode` returns the exact input. With `verify`, the ids are also
    decoded and `round_trip` indicates whether they reproduce the text. Does not shuffle.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation is needed")
    output_fields = {"rank": "int", "score": "double", "ids": "array<int>"}
    if verify:
        output_fields["round_trip"] = "boolean"

    @arrow_udf(f"array<struct<{', '.join(map(': '.join, output_fields.items()))}>>")
    def encode_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = None
        token_bytes = vocabulary.spelling_table()
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            lattice = lattice or vocabulary.lattice()
            paths = _compute_segmentations(lattice, batch["text"], n_best)
            yield (
                _add_round_trip_flag(paths, batch["text"], token_bytes)
                if verify
                else paths
            )

    text = text_or_empty()
    prefixed_text = when(text != "", concat(lit(" "), text)).otherwise("")
    encoded_df = docs.select(
        struct("*").alias("document"), encode_udf(prefixed_text).alias("paths")
    )
    encoded_df = encoded_df.select("document", inline_outer("paths"))
    document = col("document")
    for name in output_fields:
        document = document.withField(name, col(name))
    return encoded_df.select(document.alias("document")).select("document.*")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids decode to the empty string, null and out-of-vocabulary ids to `UNKNOWN_MARK`, and
    invalid UTF-8 bytes to replacement characters.
    """

    @arrow_udf("string")
    def decode_udf(id_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = vocabulary.spelling_table()
        for id_lists in id_arrays:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            for start, stop in split_ranges_by_size(lengths, _IDS_PER_SLICE):
                raw_texts = _decode_ids(id_lists[start:stop], token_bytes).to_pylist()
                texts = [
                    text.removeprefix(b" ").decode(errors="replace")
                    for text in raw_texts
                ]
                yield pc.if_else(
                    id_lists[start:stop].is_valid(), pa.array(texts, pa.string()), None
                )

    return decode_udf(ids)


def _decode_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    parts = token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return pc.binary_join(as_lists(lengths_to_offsets(lengths), parts), b"")


def _add_round_trip_flag(
    paths: pa.ListArray, texts: pa.Array, token_bytes: pa.Array
) -> pa.ListArray:
    fields = pa.RecordBatch.from_struct_array(paths.values)
    original_texts = texts.take(paths.value_parent_indices()).cast(pa.binary())
    is_match = pc.equal(_decode_ids(fields["ids"], token_bytes), original_texts)
    return as_lists(
        paths.offsets, fields.append_column("round_trip", is_match).to_struct_array()
    )


def _compute_segmentations(lattice: Lattice, texts: pa.Array, n_best: int) -> pa.Array:
    segments = Segments.cut(texts, lattice.may_cut)
    segment_token_ids, segment_scores, margins = lattice.best_paths(segments.distinct)
    token_offsets, best_ids = segments.spell_out(segment_token_ids)

    path_counts = []
    ranks = []
    scores = []
    id_lists = []
    for first, stop in pairwise(segments.text_offsets.tolist()):
        text_segments, bounds = (
            segments.sequence[first:stop],
            token_offsets[first : stop + 1],
        )
        candidate_positions = np.sort(
            np.argsort(margins[text_segments], kind="stable")[: n_best - 1]
        )
        candidates = text_segments[candidate_positions]
        fixed_score = (
            segment_scores[text_segments].sum() - segment_scores[candidates].sum()
        )
        fixed_ranges = zip(
            [0, *(candidate_positions + 1)],
            [*candidate_positions, len(text_segments)],
            strict=True,
        )
        fixed_ids = [
            best_ids[bounds[start] : bounds[end]] for start, end in fixed_ranges
        ]

        paths = lattice.n_best(
            [segments.distinct[index].as_py() for index in candidates], n_best
        )
        path_counts.append(len(paths))
        for rank, (score, candidate_ids) in enumerate(paths, 1):
            parts = [fixed_ids[0]]
            for ids, next_fixed_ids in zip(candidate_ids, fixed_ids[1:], strict=True):
                parts += [ids, next_fixed_ids]
            ranks.append(rank)
            scores.append(fixed_score + score)
            id_lists.append(np.concatenate(parts, dtype=np.int32))

    ids = as_lists(
        lengths_to_offsets(list(map(len, id_lists))), np.concatenate(id_lists)
    )
    fields = {
        "rank": pa.array(ranks, pa.int32()),
        "score": pa.array(scores),
        "ids": ids,
    }
    return as_lists(
        lengths_to_offsets(path_counts), pa.record_batch(fields).to_struct_array()
    )
