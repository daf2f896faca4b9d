"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Texts are summarised by compact windows: ranges of passages that share a MinHash signature.
2. Each window is first matched with the earliest window of its signature, so a passage that a
   third of the corpus shares costs one row per occurrence rather than one per pair.
3. An interval join across the hash functions finds the ranges that enough of them attribute to the
   same earlier document. These are verified against that document's text.
4. Step 3 can miss a passage whose signatures first occur in several different places.
   Such ambiguous (`contested`) passages are compared by fingerprint.
5. An edited passage may resemble a later occurrence of its signatures but not the earliest. The
   remaining passages are therefore compared with all distinct earlier ones, in `passage_search`.

No exact duplicate is missed. If its first occurrence is the earliest one for enough signatures,
step 3 finds it; otherwise all of its occurrences are ambiguous, and step 4 does.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    greatest,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nextbuy.llm.batches import slice_text_batches
from nextbuy.llm.compact_windows import (
    PassageMatchConfig,
    compute_passage_fingerprints,
    find_repeated_word_ranges,
    find_true_runs,
    hash_shingles_per_text,
)
from nextbuy.llm.echoes import (
    explode_collisions,
    find_window_collisions,
    find_overlap_ranges,
)
from nextbuy.llm.expressions import select_id_and_text
from nextbuy.llm.passage_search import (
    iter_rows,
    left_join_to_texts,
    prepare_search,
    find_remaining_spans,
)
from nextbuy.llm.repeatable import flag_repeatable_words, estimate_block_count
from nextbuy.operators.skew import skew_join
from nextbuy.sources.scratch import materialize, materialize_bucketed, release

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "source_id": pa.int64()})
)
_VERIFICATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "spans": _SPANS_TYPE,
        "starts": pa.list_(pa.int32()),
        "prints": pa.list_(pa.int64()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_removed_words": pa.int64(),
        "passages": _SPANS_TYPE,
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "first", "last", "source_id"), pa.int64())
    | {"excerpt": pa.binary()}
)
_SLICE_BYTES = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Deduplicate passages across documents, keeping each in the document with the smallest id.

    Returns `(doc_id, text, n_removed_words, passages)` for every row. `passages` lists the removed
    spans as `(start, end, source_id)`, in code points of the original text. Overlapping passages
    are merged and take the smallest source id. Repeats within one document are kept. A null text
    becomes empty, a row with a null id is excluded from matching and has nothing removed, and
    duplicate rows are treated as one document whose result is returned for each of them.
    """
    texts = select_id_and_text(docs)
    texts_with_id = texts.where("doc_id is not null")
    n_blocks = estimate_block_count(texts_with_id)
    # This is the largest shuffle, so run it before anything else uses disk space.
    repeatable = materialize(flag_repeatable_words(texts_with_id, rule, n_blocks))
    matched, hot_collisions = find_window_collisions(texts_with_id, rule, n_blocks)
    collisions = (
        matched.where("block is not null")
        .select(hot_collisions.columns)
        .union(hot_collisions)
    )
    ranges = materialize(find_overlap_ranges(collisions, rule, n_blocks))

    # Tie spans to the text they were verified against, in case an id has several texts.
    version = xxhash64("text").alias("version")
    # The corpus is shuffled only here. Later joins shuffle the other side to match its buckets.
    bucketed = materialize_bucketed(texts_with_id.select("*", version), "doc_id")
    candidates = materialize(_build_candidates(ranges, bucketed, rule))
    candidate_texts = bucketed.join(candidates, "doc_id")
    verification = candidate_texts.mapInArrow(
        partial(_verify_batches, rule=rule), from_arrow_schema(_VERIFICATION_SCHEMA)
    )
    verification = materialize(verification)
    release(candidates)

    verified = verification.select("doc_id", "version", inline("spans"))
    resolved = materialize(
        _collect_spans_per_text(
            verified.unionByName(_resolve_ambiguous_passages(verification, rule))
        )
    )
    release(verification)

    search_inputs = prepare_search(
        bucketed, explode_collisions(collisions), ranges, repeatable, resolved, rule
    )
    release(repeatable, matched, hot_collisions, ranges)

    remaining = find_remaining_spans(bucketed, search_inputs, rule)
    spans = resolved.select("doc_id", "version", inline("spans")).unionByName(remaining)
    spans = materialize(_collect_spans_per_text(spans))
    release(resolved, remaining)
    texts_without_id = texts.where("doc_id is null")
    annotated = left_join_to_texts(bucketed, spans).unionByName(
        texts_without_id, allowMissingColumns=True
    )
    return annotated.mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _collect_spans_per_text(spans: DataFrame) -> DataFrame:
    span_set = collect_set(struct("start", "end", "source_id")).alias("spans")
    return spans.groupBy("doc_id", "version").agg(span_set)


def _build_candidates(
    ranges: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Collect each document's ranges of passage starts with their source `excerpt`, null if ambiguous."""
    attributed = ranges.select("doc_id", inline("attributed"))
    ambiguous = ranges.select("doc_id", inline("contested")).select(
        "doc_id", "first", "last"
    )

    margin = rule.min_words
    sources = texts.withColumnRenamed("doc_id", "source_id")
    sources = sources.join(
        attributed.select("source_id").distinct(), "source_id", "left_semi"
    )
    with_sources = skew_join(attributed, sources, ["source_id"]).select(
        "doc_id",
        greatest(col("first") - margin, lit(0)).alias("first"),
        (col("last") + margin).alias("last"),
        "source_id",
        "text",
        greatest(col("first") + col("least_shift") - margin, lit(0)).alias("begin"),
        (col("last") + col("most_shift") + rule.min_words + margin).alias("end"),
    )
    with_excerpts = with_sources.mapInArrow(
        _extract_excerpt_batches, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    candidates = with_excerpts.unionByName(ambiguous, allowMissingColumns=True)
    candidate_list = collect_list(struct("first", "last", "source_id", "excerpt"))
    return (
        candidates.repartition("doc_id")
        .groupBy("doc_id")
        .agg(candidate_list.alias("questions"))
    )


def _resolve_ambiguous_passages(
    verification: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    passages = verification.select(
        "doc_id", "version", inline(arrays_zip("starts", "prints"))
    )
    id_bounds = passages.groupBy("prints").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    repeats = skew_join(passages, id_bounds.where("source_id < last_id"), ["prints"])
    return repeats.where("doc_id != source_id").select(
        "doc_id",
        "version",
        col("starts").alias("start"),
        (col("starts") + rule.min_words).alias("end"),
        "source_id",
    )


def _extract_excerpt_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the words from `begin` to `end`, shifting the range back if the text ends sooner."""
    word_bounds = lru_cache(maxsize=1)(_find_word_boundaries)

    def extract_excerpt(text: bytes, begin: int, end: int) -> bytes:
        starts, stops = word_bounds(text)
        stop = min(end, len(stops))
        return (
            text[starts[max(stop - (end - begin), 0)] : stops[stop - 1]]
            if stop
            else b""
        )

    for batch in slice_text_batches(batches, _SLICE_BYTES):
        columns = batch["text"].cast(pa.binary()), batch["begin"], batch["end"]
        excerpts = pa.array(
            map(extract_excerpt, *(column.to_pylist() for column in columns)),
            pa.binary(),
        )
        yield batch.select(_CANDIDATE_SCHEMA.names[:-1]).append_column(
            "excerpt", excerpts
        )


def _find_word_boundaries(text: bytes | str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the words, split on ASCII whitespace."""
    codes = np.frombuffer(
        text.encode("ascii", "replace") if isinstance(text, str) else text, "u1"
    )
    return find_true_runs(
        (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    )


def _verify_batches(
    batches: Iterator[pa.RecordBatch], rule: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        candidates = batch["questions"].flatten()
        columns = batch["text"].cast(pa.binary()), candidates.field("excerpt")
        texts = [text for column in columns for text in column.drop_null().to_pylist()]
        distinct_texts = list(set(texts))
        shingles_by_text = dict(
            zip(
                distinct_texts,
                hash_shingles_per_text(distinct_texts, rule.shingle_words),
                strict=True,
            )
        )
        counts = batch["questions"].value_lengths().to_numpy().tolist()
        candidate_rows = iter_rows(pa.RecordBatch.from_struct_array(candidates))
        rows = zip(
            iter_rows(batch.select(["doc_id", "version"])), texts, counts, strict=False
        )
        rows = [
            row
            | _verify_candidates(
                text, islice(candidate_rows, n), shingles_by_text, rule
            )
            for row, text, n in rows
        ]
        yield pa.RecordBatch.from_pylist(rows, _VERIFICATION_SCHEMA)


def _verify_candidates(
    text: bytes,
    candidates: Iterable[dict],
    shingles_by_text: dict[bytes, np.ndarray],
    rule: PassageMatchConfig,
) -> dict:
    """Return the word spans confirmed by the excerpts, and the unresolved ambiguous passages."""
    shingles = shingles_by_text[text]
    fingerprints = compute_passage_fingerprints(shingles, rule.length)
    is_ambiguous, is_exact_match = np.zeros((2, len(fingerprints)), bool)
    spans = []
    for candidate in candidates:
        first, stop = candidate["first"], candidate["last"] + 1
        if candidate["excerpt"] is None:
            is_ambiguous[first:stop] = True
            continue
        source_shingles = shingles_by_text[candidate["excerpt"]]
        ranges, exact_matches = find_repeated_word_ranges(
            shingles[first : stop + rule.length - 1], source_shingles, rule
        )
        is_exact_match[first:stop] |= exact_matches
        spans += [
            (first + start, first + end, candidate["source_id"])
            for start, end in ranges
        ]
    unresolved = np.flatnonzero(is_ambiguous & ~is_exact_match).astype(np.int32)
    return {
        "spans": _merge_spans(spans),
        "starts": unresolved,
        "prints": fingerprints[unresolved],
    }


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        unchanged = batch.filter(pc.is_null(batch["spans"]))
        default_columns = pa.repeat(0, len(unchanged)), pa.array(
            [[]] * len(unchanged), _SPANS_TYPE
        )
        yield pa.record_batch(
            [unchanged["doc_id"], unchanged["text"], *default_columns],
            schema=_RESULT_SCHEMA,
        )
        rows_with_spans = batch.filter(pc.is_valid(batch["spans"])).to_pylist()
        rows = [
            row | _remove_spans(row["text"], row["spans"]) for row in rows_with_spans
        ]
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _remove_spans(text: str, word_spans: list[dict]) -> dict:
    spans = _merge_spans([tuple(span.values()) for span in word_spans])
    starts, stops = _find_word_boundaries(text)
    passages = [
        (int(starts[start]), int(stops[end - 1]), source_id)
        for start, end, source_id in spans
    ]
    parts, cursor = [], 0
    for start, end, _ in passages:
        parts.append(text[cursor:start])
        cursor = end
    n_removed = sum(end - start for start, end, _ in spans)
    return {
        "text": "".join([*parts, text[cursor:]]),
        "n_removed_words": n_removed,
        "passages": passages,
    }


def _merge_spans(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    merged = []
    for start, end, source_id in sorted(spans):
        if merged and start < merged[-1][1]:
            start, prev_end, prev_source_id = merged.pop()
            end = max(end, prev_end)
            source_id = min(source_id, prev_source_id)
        merged.append((start, end, source_id))
    return merged
