"""Lattice of all segmentations of words into vocabulary pieces, with n-best path search.

A node is a byte boundary, and an edge is a piece matching the bytes between its nodes. A forward Viterbi pass
computes the best score for reaching each node. A backward A* search (Nagata 1994) uses these scores as an exact
heuristic, so complete paths are popped from its priority queue in score order.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcast.llm.batches import lengths_to_offsets, ranges, is_code_point_start

# Scores are fixed-point integers in millionths, so paths with equal scores tie exactly.
SCORE_UNIT = 1e-6

# Sentinel loss for a word with only one segmentation.
NO_ALTERNATIVE = np.iinfo(np.int64).max

# Word terminator. This byte never occurs in UTF-8, so no piece can span it.
_WORD_END = 0xFF


@dataclass(frozen=True)
class PieceTrie:
    """Byte trie rooted at 0. ``children[node, byte]`` is the next node, and ``pieces[node]`` is a piece id or -1.

    A character with no piece of its own falls back to ``byte_pieces``, or to the ``unknown`` piece if there are none.
    """

    children: np.ndarray
    pieces: np.ndarray
    scores: np.ndarray
    byte_pieces: np.ndarray | None
    unknown: int

    @classmethod
    def of(
        cls,
        piece_to_id: dict[bytes, int],
        scores: np.ndarray,
        byte_pieces: np.ndarray | None,
        unknown_id: int,
    ) -> "PieceTrie":
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in piece_to_id:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        children = np.zeros(
            (len(transitions) + 1, 256), np.min_scalar_type(len(transitions))
        )
        children.ravel()[list(transitions)] = list(transitions.values())
        piece_ids = np.full(len(children), -1, np.int32)
        piece_ids[terminal_nodes] = list(piece_to_id.values())
        return cls(
            children,
            piece_ids,
            np.rint(scores / SCORE_UNIT).astype(np.int64),
            byte_pieces,
            unknown_id,
        )

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece in ``_WORD_END``-terminated words, shorter pieces first."""
        char_offsets = np.flatnonzero(is_code_point_start(data))
        char_widths = np.zeros(len(data), np.int8)
        char_widths[char_offsets[:-1]] = np.diff(char_offsets)
        char_widths[data == _WORD_END] = 0
        needs_fallback = char_widths > 0

        matches, starts = [], np.flatnonzero(char_widths)
        nodes, length = np.zeros(len(starts), int), 0
        while len(starts):
            nodes = self.children.take(nodes << 8 | data[length:][starts])
            active = np.flatnonzero(nodes > 0)
            starts = starts[active]
            nodes = nodes[active].astype(int)
            length = length + 1
            piece_ids = self.pieces[nodes]
            match_indices = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[match_indices]
            matches.append(
                (match_starts, match_starts + length, piece_ids[match_indices])
            )
            needs_fallback[match_starts[char_widths[match_starts] == length]] = False

        unmatched = np.flatnonzero(needs_fallback)
        if self.byte_pieces is None:
            fallback = (
                unmatched,
                unmatched + char_widths[unmatched],
                np.full(len(unmatched), self.unknown),
            )
        else:
            byte_offsets = ranges(unmatched, char_widths[unmatched])
            fallback = (
                byte_offsets,
                byte_offsets + 1,
                self.byte_pieces[data[byte_offsets]],
            )
        return tuple(np.concatenate(column) for column in zip(fallback, *matches))


class Lattice:
    """Lattices for a batch of non-empty words, with the forward pass vectorised across the batch.

    ``best_ids`` and ``best_scores`` hold each word's best path, with ties broken by the longer final piece.
    ``least_losses`` holds the score gap between its best and second-best paths.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        terminated = pc.binary_join_element_wise(
            words.cast(pa.binary()), b"", bytes([_WORD_END])
        )
        self._bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self._last_nodes = self._bounds[1:] - 1
        data = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, self._bounds[-1])
        self._begins, self._ends, self._ids = trie.edges(data)
        self._scores = trie.scores[self._ids]

        depths = ranges(np.zeros(len(words), int), np.diff(self._bounds))
        self._forward = self._viterbi(
            depths.astype(np.min_scalar_type(depths.max(initial=0)))
        )
        self.best_scores = self._forward[self._last_nodes]

        losses = self._forward[self._ends] - self._forward[self._begins] - self._scores
        backpointers = np.zeros(len(data), np.int64)
        optimal_edges = np.flatnonzero(losses == 0)
        np.maximum.at(backpointers, self._ends[optimal_edges], optimal_edges)
        on_path = np.zeros(len(data), bool)
        nodes = self._last_nodes
        while len(nodes):
            on_path[nodes] = True
            nodes = self._begins[backpointers[nodes]]
            nodes = nodes[depths[nodes] > 0]
        path_offsets = lengths_to_offsets(on_path)[self._bounds]
        self.best_ids = pa.LargeListArray.from_arrays(
            path_offsets, self._ids[backpointers[on_path]]
        )

        # Every alternative path makes its final merge into the best path through an edge that is not on the best path.
        losses[backpointers[on_path]] = NO_ALTERNATIVE
        merge_losses = np.full(len(data), NO_ALTERNATIVE)
        ends_on_path = on_path[self._ends]
        np.minimum.at(merge_losses, self._ends[ends_on_path], losses[ends_on_path])
        self.least_losses = np.minimum.reduceat(merge_losses, self._bounds[:-1])

    def best_paths(
        self, phrases: Sequence[Sequence[int]], n: int
    ) -> list[list[tuple[int, list[list[int]]]]]:
        """Return the ``n`` best paths for each phrase of word indices, best first, as (score, piece ids per word)."""
        columns = self._begins, self._ids, self._scores, self._forward[self._begins]
        in_edges = defaultdict(list)
        for end, edge in zip(
            self._ends.tolist(), zip(*(column.tolist() for column in columns))
        ):
            in_edges[end].append(edge)
        return [
            self._search(phrase, in_edges, n) if len(phrase) else [(0, [])]
            for phrase in phrases
        ]

    def _viterbi(self, depths: np.ndarray) -> np.ndarray:
        forward_scores = np.where(depths == 0, 0, np.iinfo(np.int64).min)
        end_depths = depths[self._ends]
        for edges in np.split(
            np.argsort(end_depths, kind="stable"), np.cumsum(np.bincount(end_depths))
        ):
            np.maximum.at(
                forward_scores,
                self._ends[edges],
                forward_scores[self._begins[edges]] + self._scores[edges],
            )
        return forward_scores

    def _search(
        self, phrase: Sequence[int], in_edges: dict[int, list], n: int
    ) -> list[tuple[int, list[list[int]]]]:
        """Run backward A*, ranking each hypothesis (a path from a node to the end) by its score plus the forward score.

        Ties are broken in LIFO order, so each path is completed before the next is started and the best comes first.
        """
        last_nodes = self._last_nodes[phrase].tolist()
        prefix_scores = list(accumulate(self.best_scores[phrase].tolist(), initial=0))
        tiebreaker, paths = count(0, -1), []
        heap = [
            (
                -prefix_scores[-1],
                next(tiebreaker),
                len(phrase) - 1,
                last_nodes[-1],
                0,
                None,
            )
        ]
        while heap and len(paths) < n:
            _, _, word_pos, node, score, suffix = heapq.heappop(heap)
            if node not in in_edges:
                if word_pos == 0:
                    paths.append((score, _ids_by_slot(suffix, len(phrase))))
                    continue
                word_pos, node = word_pos - 1, last_nodes[word_pos - 1]
            for start, piece_id, piece_score, forward_score in in_edges[node]:
                priority = prefix_scores[word_pos] + forward_score + piece_score + score
                hypothesis = (
                    word_pos,
                    start,
                    score + piece_score,
                    (word_pos, piece_id, suffix),
                )
                heapq.heappush(heap, (-priority, next(tiebreaker), *hypothesis))
            if len(heap) > 64 * n:
                # Every hypothesis has a completion whose score equals its priority, so pruning to the top n is safe.
                heap = heapq.nsmallest(n, heap)
        return paths


def _ids_by_slot(path: tuple | None, n_words: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(n_words)]
    while path:
        word_pos, piece_id, path = path
        ids[word_pos].append(piece_id)
    return ids
