"""The lattice of all segmentations of a text into pieces, with Viterbi and n-best search.

A lattice has a position at every byte boundary and an edge for each piece that matches there.
Where no piece matches, it falls back to the single-byte piece, so every text has a path.
"""

import heapq
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from nextbuy.functions.arrays import as_lists, lengths_to_offsets

# A path's score and its piece ids for each segment.
Path = tuple[float, list[list[int]]]

_END_MARKER = 0xFF  # This byte never occurs in UTF-8.
_LOCKSTEP_BYTES = 64


class Lattice:
    """Segmentation search over one vocabulary, given as the bytes and score of each piece id."""

    def __init__(
        self, pieces: dict[bytes, int], byte_ids: Sequence[int], scores: Sequence[float]
    ):
        self._byte_ids = list(byte_ids)
        self._scores = list(scores)
        prefixes = {
            piece[:size] for piece in pieces for size in range(1, len(piece) + 1)
        }
        self._prefixes = {
            prefix: pieces.get(prefix, -1) for prefix in sorted(prefixes, key=len)
        }

        states = {b"": 0} | {
            prefix: state for state, prefix in enumerate(self._prefixes, 1)
        }
        self._next_state = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        transitions = np.array(
            [(states[prefix[:-1]], prefix[-1]) for prefix in self._prefixes]
        ).T
        self._next_state[transitions[0], transitions[1]] = np.arange(1, len(states))
        self._piece_at = np.array([-1, *self._prefixes.values()], np.int32)

        # Text is safe to split between two bytes that are never adjacent within a piece.
        self.may_cut = np.ones((256, 256), bool)
        pairs = np.array(
            [list(prefix[-2:]) for prefix in prefixes if len(prefix) > 1], int
        )
        self.may_cut[tuple(pairs.reshape(-1, 2).T)] = False

    def n_best(self, segments: Sequence[bytes], n: int) -> list[Path]:
        """Return the `n` best paths through the consecutive segments, best first.

        The forward pass finds the best score up to each position, which the backward A* search
        uses as its heuristic. Because the heuristic is exact, paths are found in score order.
        """
        forward, incoming = self._viterbi(segments)
        paths, tiebreaker = [], count()
        # Prefer the position nearest the start on equal estimates, or ties would blow up the queue.
        queue = [(-forward[-1], len(forward) - 1, next(tiebreaker), 0.0, None)]
        while queue and len(paths) < n:
            _, position, _, score, tail = heapq.heappop(queue)
            for start, piece, segment in incoming[position]:
                suffix_score = score + self._scores[piece]
                entry = (start, next(tiebreaker), suffix_score, (piece, segment, tail))
                heapq.heappush(queue, (-(forward[start] + suffix_score), *entry))
            if position == 0:
                ids = [[] for _ in segments]
                while tail:
                    piece, segment, tail = tail
                    ids[segment].append(piece)
                paths.append((score, ids))
        return paths

    def best_paths(
        self, segments: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each non-empty segment's best ids, their score, and the margin over the second best.

        The forward pass is vectorized across segments; the rare long ones are decoded individually.
        """
        texts = segments.to_numpy(zero_copy_only=False)
        content = np.frombuffer(bytes([_END_MARKER]).join([*texts, b""]), np.uint8)
        ends = np.flatnonzero(content == _END_MARKER)
        starts = np.concatenate([[0], ends + 1])[:-1]
        is_short = ends - starts <= _LOCKSTEP_BYTES
        best, second, last_piece, last_start = self._viterbi_in_lockstep(
            content, starts[is_short]
        )

        path_ids = np.full(len(content), -1, np.int32)
        cursors = ends[is_short]
        while len(cursors):
            path_ids[cursors] = last_piece[cursors]
            cursors = last_start[cursors]
            cursors = cursors[last_piece[cursors] >= 0]
        for index in np.flatnonzero(~is_short):
            (score, (ids,)), *others = self.n_best([texts[index]], 2)
            end = ends[index]
            best[end], second[end] = score, others[0][0] if others else -np.inf
            path_ids[end + 1 - len(ids) : end + 1] = ids

        positions = np.flatnonzero(path_ids >= 0)
        lengths = np.diff(np.searchsorted(positions, ends, "right"), prepend=0)
        return (
            as_lists(lengths_to_offsets(lengths), path_ids[positions]),
            best[ends],
            best[ends] - second[ends],
        )

    def _viterbi(
        self, segments: Sequence[bytes]
    ) -> tuple[list[float], list[list[tuple]]]:
        """Return each position's best forward score and incoming `(start, id, segment)` edges."""
        size = sum(map(len, segments))
        forward = [0.0] + [-np.inf] * size
        incoming = [[] for _ in range(size + 1)]
        offset = 0
        for index, segment in enumerate(segments):
            for start in range(len(segment)):
                if (prefix_score := forward[offset + start]) == -np.inf:
                    continue
                for end, piece in self._edges(segment, start):
                    incoming[offset + end].append((offset + start, piece, index))
                    forward[offset + end] = max(
                        forward[offset + end], prefix_score + self._scores[piece]
                    )
            offset += len(segment)
        return forward, incoming

    def _edges(self, segment: bytes, start: int) -> list[tuple[int, int]]:
        edges = []
        for end in range(start + 1, len(segment) + 1):
            if (piece := self._prefixes.get(segment[start:end])) is None:
                break
            if piece >= 0:
                edges.append((end, piece))
        return edges or [(start + 1, self._byte_ids[segment[start]])]

    def _viterbi_in_lockstep(self, content: np.ndarray, starts: np.ndarray) -> tuple:
        """Return each position's top two forward scores and the id and start of its best edge."""
        scores = np.array(self._scores)
        byte_ids = np.array(self._byte_ids)
        best, second = np.full((2, len(content)), -np.inf)
        last_piece, last_start = np.full((2, len(content)), -1, np.int32)
        has_edge = np.zeros(len(content), bool)
        best[starts] = 0

        def relax(start: np.ndarray, size: int, piece: np.ndarray) -> None:
            end, piece_score = start + size, scores[piece]
            new_score = best[start] + piece_score
            old_score = best[end]
            runner_up = np.maximum(second[end], second[start] + piece_score)
            second[end] = np.maximum(runner_up, np.minimum(new_score, old_score))
            improved = np.flatnonzero(new_score > old_score)
            end = end[improved]
            best[end], last_piece[end], last_start[end] = (
                new_score[improved],
                piece[improved],
                start[improved],
            )
            has_edge[start] = True

        frontier = starts
        while len(frontier):
            start = reachable = frontier[best[frontier] > -np.inf]
            state, size = np.zeros(len(start), int), 0
            while len(start):
                state = self._next_state[state, content[start + size]]
                active = np.flatnonzero(state)
                start, state, size = start[active], state[active], size + 1
                piece = self._piece_at[state]
                matched = np.flatnonzero(piece >= 0)
                relax(start[matched], size, piece[matched])
            unmatched = reachable[~has_edge[reachable]]
            relax(unmatched, 1, byte_ids[content[unmatched]])
            frontier = frontier[content[frontier + 1] != _END_MARKER] + 1
        return best, second, last_piece, last_start
