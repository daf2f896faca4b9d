"""Compare passages not yet removed with all other earlier documents that share their signatures.

Only words that could belong to a repeat or to its source are considered; `repeatable` flags them.
Windows are grouped by `origin`, the earliest document with their signature. Adjacent windows are
merged into one excerpt with the surrounding shingles. An excerpt acts as a query (`asks`), as a
candidate source (`holds`) or as both, and identical candidates are deduplicated. Each group is
partitioned into tiles of bounded size. Within a tile, an inverted index of the candidates' shingles
prunes those that cannot remove another word, so a common line does not need all-pairs comparison.
If a repeat may extend beyond an excerpt, the search is retried with a wider margin.
The texts are never shuffled, and an excerpt is shuffled only once, to reach its tiles.
Excerpts are stored as word hashes, which repeat and therefore compress, unlike shingle hashes.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nextbuy.functions.arrays import lengths_to_offsets
from nextbuy.llm.batches import SLICE_BYTES, split_ranges_by_size
from nextbuy.llm.compact_windows import (
    PassageMatchConfig,
    mix_hashes,
    find_repeated_word_ranges,
    find_true_runs,
    combine_word_hashes,
    sort_hashes,
)
from nextbuy.llm.echoes import PACKED_COLLISION_DTYPE
from nextbuy.llm.word_hashing import hash_words
from nextbuy.llm.workers import freeze_loaded_modules
from nextbuy.operators.skew import hash_salt, skew_join, repartition_for_fanout
from nextbuy.sources.scratch import materialize, materialize_and_measure, release

TILE_BYTES = 8 << 20

_CEILING = (1 << 31) - 1
_COMMON_SHARE = 1 / 8
_DIGEST_SEED = 42
_MANY_ROWS = 128
_MARGIN_GROWTH = 8
_REMEMBERED_HOLDERS = 1 << 16
_ROUNDING_SLACK = 1e-6
_ROWS_PER_BATCH = 256
_TILE = ("origin", "down", "across")
_WINDOW = dict.fromkeys(("doc_id", "version", "origin", "first", "last"), pa.int64())
_OPEN = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "uncut": pa.binary(),
        "asking": pa.binary(),
    }
    | {"signatures": pa.list_(pa.int64())}
)
_CONTENT = {"words": pa.binary(), "more_before": pa.bool_(), "more_after": pa.bool_()}
_ROLES = {"asks": pa.bool_(), "holds": pa.bool_()}
_DEALT = _WINDOW | {"uncut": pa.binary(), "offset": pa.int64()} | _CONTENT | _ROLES
_EXCERPT = pa.schema(_DEALT | {"size": pa.int64(), "digest": pa.int64()})
_SPAN = {"start": pa.int32(), "end": pa.int32(), "source_id": pa.int64()}
_FINDING = pa.schema(_WINDOW | _SPAN)


class SearchInputs(NamedTuple):
    """The materialized inputs of a search. Apart from the texts, it reads no other tables."""

    wanted: DataFrame  # Per document, its shared words and its collisions on queried signatures.
    asking: DataFrame  # Per text, its unresolved windows, which are the queries.


def prepare_search(
    texts: DataFrame,
    collisions: DataFrame,
    ranges: DataFrame,
    repeatable: DataFrame,
    spans: DataFrame,
    rule: PassageMatchConfig,
) -> SearchInputs:
    """Materialize the inputs for finding repeats with words that `spans` do not cover.

    `ranges` are the overlaps of the window `collisions` of `texts`. The earliest window with a
    collision's signature is in document `origin`, and `spans` already include the matches with it.
    """
    candidates = ranges.where("length(rivalled) > 0 and size(voted) > 0")
    candidates = candidates.select("doc_id", "rivalled", "voted.first", "voted.last")
    candidates = candidates.join(repeatable.drop("shared"), "doc_id")
    candidates = candidates.join(texts.select("doc_id", "version").distinct(), "doc_id")
    candidates = candidates.join(spans, ["doc_id", "version"], "left")
    queries = materialize(
        _map_rows(candidates, partial(_find_unresolved_windows, rule=rule), _OPEN)
    )
    return SearchInputs(
        materialize(_select_relevant_collisions(collisions, queries, repeatable)),
        queries,
    )


def find_remaining_spans(
    texts: DataFrame, inputs: SearchInputs, rule: PassageMatchConfig
) -> DataFrame:
    """Return `(doc_id, version, start, end, source_id)` for the repeats found, releasing `inputs`.

    Each retry with a wider margin reads only the subset of the previous collisions that it needs.
    """
    doc_collisions, queries = inputs
    results, margin = [], rule.min_words
    while True:
        extract_excerpts = partial(_deduplicate_excerpts, rule=rule, margin=margin)
        joined = left_join_to_texts(texts.join(doc_collisions, "doc_id"), queries).drop(
            "signature", "signatures"
        )
        excerpts = materialize(_map_rows(joined, extract_excerpts, _EXCERPT))
        search_tiles = partial(_search_tiles, rule=rule, margin=margin)
        matches, metrics = materialize_and_measure(
            _map_rows(_tiles(excerpts), search_tiles, _FINDING),
            unsettled=count_if(isnull("start")),
        )
        results.append(matches)
        release(excerpts)
        if not metrics["unsettled"]:
            break
        previous_inputs = (doc_collisions, queries)
        margin = margin * _MARGIN_GROWTH
        queries = materialize(_within(queries, matches.where("start is null")))
        collisions = doc_collisions.select(
            "doc_id", inline(arrays_zip(*PACKED_COLLISION_DTYPE.names))
        )
        doc_collisions = materialize(
            _select_relevant_collisions(collisions, queries, doc_collisions)
        )
        release(*previous_inputs)

    matches = reduce(DataFrame.union, results).where("start is not null")
    matches = materialize(matches.select("doc_id", "version", *_SPAN))
    release(doc_collisions, queries, *results)
    return matches


def left_join_to_texts(texts: DataFrame, notes: DataFrame) -> DataFrame:
    """Left join on `doc_id` and `version` without shuffling `texts`, which are bucketed by id.

    As a second join key, `version` would force a shuffle; as a range condition it is only a filter.
    """
    notes = notes.withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    same_version = col("version").between(col("_version"), col("_version"))
    joined = texts.join(notes, (col("doc_id") == col("_doc_id")) & same_version, "left")
    return joined.drop("_doc_id", "_version")


def _within(asking: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Filter the query windows in `asking` to those that start within one of the `excerpts`."""

    def filter_windows(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            windows = np.frombuffer(row["asking"], PACKED_COLLISION_DTYPE)
            origins = windows["origin"]
            firsts = windows["first"]
            in_excerpt = False
            for origin, first, last in row["excerpts"]:
                in_excerpt |= (origins == origin) & (first <= firsts) & (firsts <= last)
            yield row | _build_query_fields(windows[in_excerpt])

    excerpt_ranges = collect_set(array("origin", "first", "last")).alias("excerpts")
    excerpts = excerpts.groupBy("doc_id", "version").agg(excerpt_ranges)
    return _map_rows(
        asking.drop("signatures").join(excerpts, ["doc_id", "version"]),
        filter_windows,
        _OPEN,
    )


def _build_query_fields(windows: np.ndarray) -> dict:
    return {"asking": windows.tobytes(), "signatures": windows["signature"].copy()}


def _select_relevant_collisions(
    collisions: DataFrame, asking: DataFrame, shared_words: DataFrame
) -> DataFrame:
    """Return the documents that query or could match a signature, with those collisions as arrays."""
    queried = asking.select("doc_id", explode("signatures").alias("signature"))
    queried = queried.groupBy("signature").agg(F.max("doc_id").alias("last_id"))
    relevant = skew_join(collisions, queried, ["signature"]).where("doc_id <= last_id")
    collision_set = collect_set(struct(*PACKED_COLLISION_DTYPE.names)).alias("echoes")
    relevant = relevant.repartition("doc_id").groupBy("doc_id").agg(collision_set)
    relevant = relevant.select(
        "doc_id", *(f"echoes.{name}" for name in PACKED_COLLISION_DTYPE.names)
    )
    return shared_words.select("doc_id", "shared").join(relevant, "doc_id")


def _map_rows(rows: DataFrame, transform: Callable, schema: pa.Schema) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in iter_rows(batch.slice(start, _ROWS_PER_BATCH))
        )
        for output_rows in batched(transform(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(output_rows), schema)
        freeze_loaded_modules()

    return rows.mapInArrow(transform_batches, from_arrow_schema(schema))


def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over rows as dicts via NumPy, much faster than `to_pylist`. Lists remain arrays."""
    columns = (
        (
            column.to_pylist()
            if column.null_count
            else column.to_numpy(zero_copy_only=False).tolist()
        )
        for column in batch.columns
    )
    names = batch.column_names
    return (dict(zip(names, row, strict=True)) for row in zip(*columns, strict=True))


def _window_word_slice(window: dict, rule: PassageMatchConfig, margin: int) -> slice:
    """Return the word slice of a window's passages, padded by `margin` words on each side."""
    return slice(
        max(window["first"] - margin, 0), window["last"] + rule.min_words + margin
    )


def _find_unresolved_windows(
    rows: Iterable[dict], rule: PassageMatchConfig
) -> Iterator[dict]:
    """Yield, per text, the windows with a passage that has enough votes but is not fully removed.

    `uncut` is a bitmap of the words that are repeatable and not yet removed. A window with no such
    word within one passage length is skipped, as it cannot remove anything.
    """
    for row in rows:
        windows = np.frombuffer(row["rivalled"], PACKED_COLLISION_DTYPE)
        firsts = windows["first"]
        stops = windows["last"] + 1
        n_starts = stops.max()
        uncut = np.ones(n_starts + 2 * rule.min_words, bool)
        for span in row["spans"] if row["spans"] is not None else []:
            uncut[span["start"] : span["end"]] = False
        removable = uncut & _unpack_bits(row["repeatable"], len(uncut))
        if not removable.any():
            continue
        has_votes = np.zeros(n_starts, bool)
        cum_uncut = lengths_to_offsets(uncut)
        for first, last in zip(row["first"], row["last"], strict=True):
            has_votes[first : last + 1] = True
        cum_unresolved = lengths_to_offsets(
            has_votes & (cum_uncut[rule.min_words :][:n_starts] > cum_uncut[:n_starts])
        )
        cum_removable = lengths_to_offsets(removable)
        is_unresolved = cum_unresolved[stops] > cum_unresolved[firsts]
        is_unresolved &= (
            cum_removable[stops + 2 * rule.min_words - 1]
            > cum_removable[(firsts - rule.min_words).clip(0)]
        )
        if is_unresolved.any():
            yield row | _build_query_fields(windows[is_unresolved]) | {
                "uncut": np.packbits(removable).tobytes()
            }


def _unpack_bits(packed: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


def _group_adjacent_windows(
    windows: Iterable[tuple], margin: int
) -> Iterator[list[tuple]]:
    """Group windows of the same origin that start close enough for their margins to overlap."""
    group = []
    for window in sorted(windows):
        origin, first, _ = group[0] if group else window
        if window[0] != origin or window[1] > first + 3 * margin:
            yield group
            group = []
        group.append(window)
    yield group


def _iter_rows_with_hashes(
    rows: Iterable[dict], width: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each row with the word hashes and shingle hashes of its text."""
    for chunk in batched(rows, _ROWS_PER_BATCH):
        for start, stop in split_ranges_by_size(
            [len(row["text"]) for row in chunk], SLICE_BYTES
        ):
            words, offsets = hash_words(
                [row["text"].encode() for row in chunk[start:stop]]
            )
            shingles = combine_word_hashes(words, width)
            for row, (begin, end) in zip(
                chunk[start:stop], pairwise(offsets.tolist()), strict=True
            ):
                yield row, words[begin:end], shingles[
                    begin : max(end - width + 1, begin)
                ]


def _build_excerpts(
    rows: Iterable[dict], rule: PassageMatchConfig, margin: int
) -> Iterator[dict]:
    """Merge adjacent windows into padded excerpts, setting `asks` if any window is unresolved.

    A repeat cannot extend beyond the shared words, so excerpts are clipped to them. This also makes
    the many excerpts of a common passage identical.
    """
    for row, words, shingles in _iter_rows_with_hashes(rows, rule.shingle_words):
        starts, stops = (
            bounds.tolist() for bounds in find_true_runs(_unpack_bits(row["shared"]))
        )
        queries = np.frombuffer(row["asking"] or b"", PACKED_COLLISION_DTYPE).tolist()
        queries = {(origin, first, last) for origin, _, first, last in queries}
        removable = _unpack_bits(row["uncut"] or b"")
        windows = zip(
            *(row[name].tolist() for name in ("origin", "first", "last")), strict=True
        )
        for group in _group_adjacent_windows(windows, margin):
            origin, first, _ = group[0]
            if first + rule.length > len(shingles):
                continue
            merged = {
                "origin": origin,
                "first": first,
                "last": max(last for _, _, last in group),
            }
            inner = _window_word_slice(merged, rule, rule.min_words)
            outer = _window_word_slice(merged, rule, margin)
            runs = range(
                bisect_right(stops, inner.start), bisect_left(starts, inner.stop)
            )
            if not runs:
                continue
            begin = starts[runs[0]]
            end = min(stops[runs[-1]] - rule.shingle_words + 1, len(shingles))
            start = max(outer.start, begin)
            stop = min(outer.stop - rule.shingle_words + 1, end)
            if stop <= start:
                continue
            uncut = np.zeros(inner.stop - inner.start, bool)
            for _, first, last in (unresolved := queries.intersection(group)):
                word_slice = _window_word_slice(
                    {"first": first, "last": last}, rule, rule.min_words
                )
                uncut[
                    word_slice.start - inner.start : word_slice.stop - inner.start
                ] = removable[word_slice]
            digest = xxhash.xxh64_digest(shingles[start:stop], _DIGEST_SEED)
            yield merged | {
                "doc_id": row["doc_id"],
                "version": row["version"],
                "uncut": np.packbits(uncut).tobytes() if unresolved else b"",
                "offset": start,
                "size": shingles[start:stop].nbytes,
                "digest": int.from_bytes(digest, signed=True),
                "words": words[start : stop + rule.shingle_words - 1].tobytes(),
                "more_before": start > begin,
                "more_after": stop < end,
                "asks": bool(unresolved),
            }


def _deduplicate_excerpts(
    rows: Iterable[dict], rule: PassageMatchConfig, margin: int
) -> Iterator[dict]:
    """Build excerpts, setting `holds` unless the task has cached a duplicate with no greater id.

    An excerpt that is neither a query nor a candidate has its words cleared. Any remaining
    duplicates are dropped within each tile.
    """
    min_doc_ids = {}
    for excerpt in _build_excerpts(rows, rule, margin):
        if len(min_doc_ids) >= _REMEMBERED_HOLDERS:
            min_doc_ids.clear()
        words_digest = xxhash.xxh3_128_digest(excerpt["words"])
        key = (
            excerpt["origin"],
            words_digest,
            excerpt["more_before"],
            excerpt["more_after"],
        )
        excerpt["holds"] = (
            key not in min_doc_ids or excerpt["doc_id"] < min_doc_ids[key]
        )
        if excerpt["holds"]:
            min_doc_ids[key] = excerpt["doc_id"]
        elif not excerpt["asks"]:
            excerpt["words"] = b""
        yield excerpt


def _tiles(excerpts: DataFrame) -> DataFrame:
    """Partition excerpts so each query shares a tile with each distinct candidate of its origin.

    A query is replicated across one row of its origin's tile grid, and a candidate down one column.
    The records of a tile are contiguous in the output.
    """
    is_query = col("asks")
    is_candidate = col("holds")
    size = col("size")
    grid_sizes = excerpts.groupBy("origin").agg(
        ceil(F.sum(when(is_query, size)) / TILE_BYTES).alias("downs"),
        ceil(F.sum(size) / TILE_BYTES).alias("acrosses"),
    )
    # Safe to broadcast: there is less than one such origin per `TILE_BYTES` of excerpts.
    large_origins = broadcast(grid_sizes.where("acrosses > 1 and downs > 0"))
    salted = excerpts.where(is_query | is_candidate).join(
        large_origins, "origin", "left"
    )
    salted = salted.fillna(1, ["downs", "acrosses"]).withColumns(
        {
            "row": hash_salt(["doc_id", "first"], col("downs")),
            "column": pmod("digest", "acrosses").cast("int"),
        }
    )

    def list_tiles(
        condition: Column, count_col: str, make_tile: Callable[[Column], Column]
    ) -> Column:
        indices = sequence(lit(0), (col(count_col) - 1).cast("int"))
        return when(condition, F.transform(indices, make_tile)).otherwise(array())

    row, column = col("row"), col("column")
    tiles = array_union(
        list_tiles(
            is_query, "acrosses", lambda i: struct(row.alias("down"), i.alias("across"))
        ),
        list_tiles(
            is_candidate,
            "downs",
            lambda i: struct(i.alias("down"), column.alias("across")),
        ),
    )
    replicated = salted.select("*", inline(tiles)).withColumns(
        {
            "asks": is_query & (col("down") == row),
            "holds": is_candidate & (col("across") == column),
        }
    )
    return repartition_for_fanout(
        replicated.select(*_DEALT, *_TILE[1:]), *_TILE
    ).sortWithinPartitions(*_TILE)


def _search_tiles(
    rows: Iterable[dict], rule: PassageMatchConfig, margin: int
) -> Iterator[dict]:
    content_key = itemgetter(*_CONTENT)
    for _, tile in groupby(rows, itemgetter(*_TILE)):
        queries, candidates = [], {}
        for row in tile:
            if row["asks"]:
                queries.append(row)
            if (
                row["holds"]
                and row["doc_id"] <= candidates.get(content_key(row), row)["doc_id"]
            ):
                candidates[content_key(row)] = row
        if queries and candidates:
            index = _ShingleIndex(
                _sort_and_hash_excerpts(list(candidates.values()), rule.shingle_words),
                rule,
            )
            for query in _sort_and_hash_excerpts(queries, rule.shingle_words):
                yield from index.search(query, margin)


def _sort_and_hash_excerpts(excerpts: list[dict], width: int) -> list[dict]:
    """Add each excerpt's shingle hashes as `tokens` and return the excerpts sorted by id."""
    words = np.frombuffer(b"".join(row["words"] for row in excerpts), np.uint64)
    shingles = combine_word_hashes(words, width)
    start = 0
    for row in excerpts:
        end = start + len(row["words"]) // words.itemsize
        row["tokens"], start = shingles[start : end - width + 1], end
    return sorted(excerpts, key=lambda row: (row["doc_id"], row["tokens"].tobytes()))


class _Outline(NamedTuple):
    """The alignment of a query with its candidates, reduced to the endpoints of shared shingle runs."""

    own: np.ndarray  # The position of each endpoint in the query.
    weights: (
        np.ndarray
    )  # The number of shingles each endpoint represents: itself and those before it.
    places: np.ndarray  # Per candidate, the position of each endpoint, or -1 if absent.

    def of(self, candidates: np.ndarray) -> "_Outline":
        return self._replace(places=self.places.T.take(candidates, axis=1).T)

    def bridges(self, last_uncut: np.ndarray, rule: PassageMatchConfig) -> np.ndarray:
        """Check, per candidate, whether shared shingles cover or closely surround a removable word."""
        lower_bounds = self.own - self.weights - rule.length
        ends = (lower_bounds[1:] < last_uncut[1:]).nonzero()[0] + 1
        if not len(ends):
            return np.zeros(len(self.places), bool)
        nearby = slice(
            min(self.own.searchsorted(lower_bounds[ends].min()), ends[0] - 1),
            ends[-1] + 1,
        )
        shared = self.places[:, nearby] >= 0
        prev_shared = _accumulate_rows(
            np.maximum, np.where(shared, self.own[nearby], -rule.length)
        )[:, :-1]
        is_close = shared[:, 1:] & (prev_shared > lower_bounds[nearby][1:])
        return (is_close & (prev_shared <= last_uncut[nearby][1:])).any(axis=1)

    def may_cut(self, last_uncut: np.ndarray, rule: PassageMatchConfig) -> np.ndarray:
        """Check, per candidate, whether it may contain a repeat that covers a removable word.

        A repeat starts and ends with shared runs and satisfies `common >= similarity * (query_len +
        candidate_len - common)`, which is a difference of two prefix sums. This must hold for the
        actual `candidate_len`, and therefore also for its lower bound, the passage length.
        """
        query_pos = self.own
        similarity = rule.similarity
        may_match = np.zeros(len(self.places), bool)
        last_begin = (
            query_pos.searchsorted(
                np.minimum(query_pos - (rule.length - 1), last_uncut), "right"
            )
            - 1
        )
        if not len(may_match) or last_begin[-1] < 0:
            return may_match
        begins = slice(last_begin[-1] + 1)
        ends = slice(last_begin.searchsorted(0), None)
        shared, last_begin = self.places >= 0, last_begin[ends]

        def has_min_gain(
            totals: np.ndarray, mask: np.ndarray, min_gain: float
        ) -> np.ndarray:
            running_min = _accumulate_rows(
                np.minimum, np.where(mask[:, begins], totals[:, begins], _CEILING)
            )
            return (
                totals[:, ends] - (min_gain - 1)
                >= running_min.T.take(last_begin, axis=0).T
            )

        cum_score = (1 + similarity) * _accumulate_rows(
            np.add, shared * self.weights
        ) - similarity * query_pos
        may_end = has_min_gain(
            cum_score, shared, similarity * rule.length - _ROUNDING_SLACK
        )
        may_end &= shared[:, ends]
        (remaining,) = may_end.any(axis=1).nonzero()
        if not len(remaining):
            return may_match
        matrices = self.places, shared, cum_score, may_end
        if len(remaining) < len(may_match):
            matrices = [matrix.T.take(remaining, axis=1).T for matrix in matrices]
        candidate_pos, shared, cum_score, may_end = matrices
        may_end &= has_min_gain(candidate_pos, shared, rule.length)
        if may_end.any():
            may_end &= has_min_gain(
                cum_score - similarity * candidate_pos,
                shared,
                similarity - _ROUNDING_SLACK,
            )
            may_match[remaining] = may_end.any(axis=1)
        return may_match


class _ShingleIndex:
    """Inverted index of each shingle's first position in a tile's candidates, given in id order."""

    def __init__(self, candidates: list[dict], rule: PassageMatchConfig):
        self._holders, self._rule = candidates, rule
        self._ids = np.array([candidate["doc_id"] for candidate in candidates])
        self._sizes = np.array(
            [len(candidate["tokens"]) for candidate in candidates], np.int32
        )
        self._more = np.array(
            [
                (candidate["more_before"], candidate["more_after"])
                for candidate in candidates
            ]
        )
        order, shingles = sort_hashes(
            np.concatenate([candidate["tokens"] for candidate in candidates])
        )
        owners = np.arange(len(candidates)).repeat(self._sizes)[order]
        is_new = np.append(True, shingles[1:] != shingles[:-1])
        is_first = is_new | np.append(True, owners[1:] != owners[:-1])
        self._known, self._first_ids = shingles[is_new], self._ids[owners[is_new]]
        self._bounds = np.flatnonzero(np.append(is_new[is_first], True))
        self._owners = owners[is_first]
        self._places = order[is_first] - lengths_to_offsets(self._sizes)[self._owners]
        # Fingerprint each shingle's candidates and positions to detect always-consecutive shingles.
        owner_hashes = mix_hashes(
            mix_hashes(np.arange(1, len(candidates) + 1, dtype=np.uint64))
        )[self._owners]
        self._who = np.add.reduceat(owner_hashes, self._bounds[:-1])
        self._where = np.add.reduceat(
            owner_hashes * self._places.astype(np.uint64), self._bounds[:-1]
        )
        # Common shingles also get a dense row of positions in all candidates, which is fast to copy.
        counts = np.diff(self._bounds)
        is_common = counts > max(len(candidates) * _COMMON_SHARE, 1 / _COMMON_SHARE)
        self._rows = np.where(is_common, is_common.cumsum() - 1, -1)
        self._table = np.full(
            (np.count_nonzero(is_common), len(candidates)), -1, np.int32
        )
        rows, postings = self._holdings(is_common.nonzero()[0])
        self._table[rows, self._owners[postings]] = self._places[postings]

    def search(self, query: dict, margin: int) -> Iterator[dict]:
        """Compare the query with earlier candidates in order, while any could remove another word.

        Yields the query with each span found, and without a span if it needs a wider margin.
        """
        shingles, rule = query["tokens"], self._rule
        entries = self._known[:-1].searchsorted(shingles)
        seen = (self._known[entries] == shingles) & (
            self._first_ids[entries] < query["doc_id"]
        )
        if np.count_nonzero(seen) < rule.fewest_shared:
            return
        endpoints, weights = self._run_ends(entries, seen)
        offset = query["offset"]
        uncut = np.flatnonzero(np.unpackbits(np.frombuffer(query["uncut"], np.uint8)))
        uncut = np.append(
            -1, uncut + _window_word_slice(query, rule, rule.min_words).start - offset
        )
        last_uncut = uncut[np.searchsorted(uncut, endpoints + rule.shingle_words) - 1]
        if not _Outline(endpoints, weights, endpoints[None]).bridges(last_uncut, rule)[
            0
        ]:
            return

        candidates, positions = self._likely_holders(
            entries[endpoints], weights, query["doc_id"]
        )
        if not len(candidates):
            return
        alignment = _Outline(endpoints, weights, positions.T)
        overlapping = np.flatnonzero(alignment.bridges(last_uncut, rule))
        pending = overlapping[alignment.of(overlapping).may_cut(last_uncut, rule)]
        initial_count = len(uncut)
        while len(pending):
            candidate = self._holders[candidates[pending[0]]]
            pending = pending[1:]
            for start, end in find_repeated_word_ranges(
                shingles, candidate["tokens"], rule
            )[0]:
                if (covered := (start <= uncut) & (uncut < end)).any():
                    span = {"start": offset + start, "end": offset + end}
                    yield query | span | {"source_id": candidate["doc_id"]}
                    uncut = uncut[~covered]
                    last_uncut = uncut[
                        np.searchsorted(uncut, endpoints + rule.shingle_words) - 1
                    ]
                    pending = pending[alignment.of(pending).may_cut(last_uncut, rule)]
        if len(uncut) < initial_count:
            overlapping = overlapping[
                alignment.of(overlapping).bridges(last_uncut, rule)
            ]
        if len(overlapping) and self._may_run_on(
            query, candidates[overlapping], alignment.of(overlapping)
        ):
            yield query

    def _holdings(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for every posting of `entries`, its entry's position and its row in the index."""
        starts = self._bounds[entries]
        counts = self._bounds[entries + 1] - starts
        entry_indices = np.arange(len(entries)).repeat(counts)
        return (
            entry_indices,
            np.arange(len(entry_indices))
            + (starts - counts.cumsum() + counts)[entry_indices],
        )

    def _likely_holders(
        self, entries: np.ndarray, weights: np.ndarray, doc_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return earlier candidates with enough of `entries`, and each entry's position in each, or -1."""
        n_earlier = self._ids.searchsorted(doc_id)
        rows = self._rows[entries]
        (common,), (rare,) = (rows >= 0).nonzero(), (rows < 0).nonzero()
        table = self._table[rows[common], :n_earlier]
        entry_indices, postings = self._holdings(entries[rare])
        rare = rare[entry_indices]
        owners = self._owners[postings]
        shared_counts = np.bincount(owners, weights[rare], n_earlier)[:n_earlier]
        shared_counts = shared_counts + np.einsum("i,ij", weights[common], table >= 0)
        (candidates,) = (shared_counts >= self._rule.fewest_shared).nonzero()
        # Rejected candidates write to an extra last column, which is discarded.
        slots = np.full(len(self._ids), -1)
        slots[candidates] = np.arange(len(candidates))
        positions = np.full((len(entries), len(candidates) + 1), -1, np.int32)
        positions[common, :-1] = table.take(candidates, axis=1)
        positions[rare, slots[owners]] = self._places[postings]
        return candidates, positions[:, :-1]

    def _run_ends(
        self, entries: np.ndarray, seen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        owner_hash = self._who[entries]
        pos_hash = self._where[entries]
        linked = (
            seen[1:]
            & seen[:-1]
            & (owner_hash[1:] == owner_hash[:-1])
            & (pos_hash[1:] - pos_hash[:-1] == owner_hash[1:])
        )
        is_endpoint = seen.copy()
        is_endpoint[1:-1] &= ~(linked[1:] & linked[:-1])
        (endpoints,) = is_endpoint.nonzero()
        weights = np.ones(len(endpoints), np.int32)
        weights[1:] = np.where(
            linked[endpoints[:-1]], endpoints[1:] - endpoints[:-1], 1
        )
        return endpoints.astype(np.int32), weights

    def _may_run_on(
        self, query: dict, candidates: np.ndarray, alignment: _Outline
    ) -> bool:
        """Check whether a candidate has a repeat that could continue where either excerpt is truncated."""
        (endpoints, _, positions), length = alignment, self._rule.length
        near_boundary = query["more_before"] & (endpoints < length)
        near_boundary |= query["more_after"] & (
            endpoints >= len(query["tokens"]) - length
        )
        if (truncated := self._more[candidates]).any():
            ends = np.where(
                truncated[:, 1:], self._sizes[candidates, None] - length, _CEILING
            )
            near_boundary = (
                near_boundary
                | (positions < truncated[:, :1] * np.int32(length))
                | (positions >= ends)
            )
        elif not near_boundary.any():
            return False
        (boundary_matches,) = (near_boundary & (positions >= 0)).any(axis=1).nonzero()
        # One match is enough and the first candidate usually matches, so check it separately.
        parts = boundary_matches[:1], boundary_matches[1:]
        return any(
            alignment.of(part).may_cut(endpoints, self._rule).any()
            for part in parts
            if len(part)
        )


def _accumulate_rows(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Accumulate along each row, in place. For many short rows, iterating over columns is faster."""
    if len(rows) < _MANY_ROWS:
        return ufunc.accumulate(rows, axis=1, out=rows)
    for previous, column in pairwise(rows.T):
        ufunc(previous, column, out=column)
    return rows
