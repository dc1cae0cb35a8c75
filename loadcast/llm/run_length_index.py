"""Run-length encoded Burrows-Wheeler transform (BWT) index over passages, sampled at run boundaries.

Repetitive text produces long runs, and the index stores only a few integers per run (Gagie, Navarro and Prezza 2018).
This is enough to stream each passage's matching statistics against the rest of the index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loadcast.llm.batches import lengths_to_offsets, ranges, run_starts


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length BWT index whose rows are the sorted suffixes.

    ``lengths`` holds each passage's length and ``end_rows`` the row of its sentinel.

    Each entry in ``runs`` has five values: the run's first and last row; its LF-mapping shift (how far its rows move on
    a backward step in the text); and the longest common prefix (LCP) with the row above or below after LF-mapping its
    first or last row. LCPs are computed from the suffix array samples at run boundaries and capped at ``reach``.
    """

    reach: int
    lengths: np.ndarray
    end_rows: np.ndarray
    runs: np.ndarray

    @classmethod
    def build(
        cls, passages: Sequence[bytes], max_match_length: int
    ) -> "RunLengthIndex":
        text = b"\0".join([*passages, b""])
        lengths = np.array([len(passage) for passage in passages])
        remaining = -ranges(-lengths, lengths + 1)
        symbols = np.where(
            remaining > 0, np.frombuffer(text, np.uint8) + np.int16(1), 0
        )

        suffixes = suffix_array(symbols)
        first_rows = run_starts(symbols[suffixes - 1])
        last_rows = np.append(first_rows[1:], len(text)) - 1
        first_samples = suffixes[first_rows] - 1
        last_samples = suffixes[last_rows] - 1

        # LF-mapping orders runs by symbol, so consecutive runs in this order map to adjacent rows.
        order = np.argsort(symbols[first_samples], kind="stable")
        lf_rows, lcp_above, lcp_below = np.zeros((3, len(order)), int)
        lf_rows[order] = lengths_to_offsets((last_rows - first_rows + 1)[order])[:-1]
        upper = last_samples[order[:-1]]
        lower = first_samples[order[1:]]
        limits = np.minimum(remaining[upper], remaining[lower]).clip(
            max=max_match_length
        )
        lcp_above[order[1:]] = lcp_below[order[:-1]] = _common_prefix_lengths(
            text, upper, lower, limits
        )
        runs = np.stack(
            [first_rows, last_rows, lf_rows - first_rows, lcp_above, lcp_below],
            axis=1,
            dtype=np.int32,
        )
        return cls(
            max_match_length, lengths, np.argsort(suffixes[: len(passages)]), runs
        )

    @classmethod
    def side_by_side(cls, indexes: Sequence["RunLengthIndex"]) -> "RunLengthIndex":
        """Concatenate indexes so they can be streamed together. Passages still match only within their own index."""
        row_offsets = lengths_to_offsets([index.runs[-1, 1] + 1 for index in indexes])
        return cls(
            indexes[0].reach,
            np.concatenate([index.lengths for index in indexes]),
            np.concatenate(
                [index.end_rows + offset for index, offset in zip(indexes, row_offsets)]
            ),
            np.concatenate(
                [
                    index.runs + np.int32([offset, offset, 0, 0, 0])
                    for index, offset in zip(indexes, row_offsets)
                ]
            ),
        )

    def matching_statistics(self, passage_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte of the given passages.

        Lengths are capped at ``reach``. The passages are scanned backwards in lockstep. The longest match is always in
        an adjacent row. Within a run, that row stays adjacent after LF-mapping and the match grows by one byte; at a
        run boundary, the match length resets to the sampled LCP.
        """
        lengths = self.lengths[passage_ids]
        longest_first = np.argsort(-lengths, kind="stable")
        rows = self.end_rows[passage_ids][longest_first]
        positions = np.cumsum(lengths)[longest_first]
        match_lengths, (match_above, match_below) = np.zeros(
            lengths.sum(), np.int32
        ), np.zeros((2, len(rows)), np.int32)

        # Bit vector of run starts. A rank query (counting the set bits up to a row) gives that row's run.
        run_bits = np.zeros(self.runs[-1, 1] // 64 + 1, np.uint64)
        np.add.at(
            run_bits,
            self.runs[:, 0] >> 6,
            np.uint64(1) << (self.runs[:, 0] & 63).astype(np.uint64),
        )
        runs_before = lengths_to_offsets(np.bitwise_count(run_bits)) - 1

        for n_active in np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max())
        ).tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            run = runs_before[rows >> 6] + np.bitwise_count(
                run_bits[rows >> 6] << (~rows & 63).view(np.uint64)
            )
            first, last, lf_shift, lcp_above, lcp_below = self.runs.take(run, axis=0).T
            match_above = np.where(rows == first, lcp_above, match_above[:n_active] + 1)
            match_below = np.where(rows == last, lcp_below, match_below[:n_active] + 1)
            match_lengths[positions] = np.maximum(match_above, match_below)
            rows = rows + lf_shift
        return np.minimum(match_lengths, self.reach)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. ``symbols`` must end in zero and have no consecutive zeros.

    As in prefix doubling, each round sorts by the previous round's ranks, but packs as many as fit into an int64 key.
    """
    order = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    width = 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros_like(ranks)
        for part in range(63 // bits):
            shifted_ranks = ranks[part * width :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys = keys[order]
        # After the first round the keys are nearly sorted, which merge sort exploits.
        permutation = np.argsort(keys, kind="stable" if width > 1 else None)
        order = order[permutation]
        keys = keys[permutation]
        width = width * (63 // bits)
        ranks[order] = lengths_to_offsets(keys[1:] != keys[:-1])
        if ranks[order[-1]] == len(symbols) - 1:
            return order


def _common_prefix_lengths(
    text: bytes, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of offsets, capped at its limit. Compares eight bytes at a time."""
    blocks = np.ndarray(len(text), "<u8", text + bytes(7), strides=1).copy()
    lcp = np.zeros(len(left), int)
    active = np.flatnonzero(limits)
    while len(active):
        n_matched = lcp[active]
        diff_bits = blocks[left[active] + n_matched] ^ blocks[right[active] + n_matched]
        lcp[active] = n_matched + (np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3)
        active = active[(diff_bits == 0) & (n_matched + 8 < limits[active])]
    return np.minimum(lcp, limits)
