"""Segmentation lattices over a fixed subword vocabulary, with likelihoods and expected piece counts."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np

from footfall.llm.words import ranks_within_groups, find_run_starts

_POSITIONS_PER_BATCH = 1 << 19


class Vocabulary:
    """Subword pieces stored in a byte trie. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = list(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces])
        )
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        node_ids = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        # Nodes are numbered breadth-first, so their edge keys (parent * 256 + byte) are in ascending order.
        self._branches = np.array(
            [
                node_ids[prefix[:-1]] * 256 + prefix[-1] if prefix else -1
                for prefix in node_ids
            ]
        )
        self._piece_at = np.full(len(node_ids), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer rank file, where each line holds a Base64-encoded piece and its rank."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(length, range indices, piece ids)`` for pieces that prefix the ``data`` ranges, shortest first."""
        rows = np.flatnonzero(starts < stops)
        nodes, length = np.zeros(len(rows), np.int64), 0
        while len(rows):
            edge_keys = nodes * 256 + data[starts[rows] + length]
            nodes = (
                np.searchsorted(self._branches, edge_keys) if length else edge_keys + 1
            )
            exists = self._branches.take(nodes, mode="clip") == edge_keys
            rows = rows[exists]
            nodes = nodes[exists]
            length = length + 1
            pieces = self._piece_at[nodes]
            yield length, rows[pieces >= 0], pieces[pieces >= 0]
            has_more = starts[rows] + length < stops[rows]
            rows, nodes = rows[has_more], nodes[has_more]

    def free_cuts(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the positions inside ascending ranges that no piece spans. Every segmentation splits at these."""
        positions = np.repeat(starts, stops - starts) + ranks_within_groups(
            stops - starts
        )
        ends = np.repeat(stops, stops - starts)
        match_ends = positions + 1
        for batch_start in range(0, len(positions), _POSITIONS_PER_BATCH):
            batch = slice(batch_start, batch_start + _POSITIONS_PER_BATCH)
            for length, rows, _ in self.matches(data, positions[batch], ends[batch]):
                match_ends[batch][rows] = positions[batch][rows] + length
        return (
            positions[
                (np.maximum.accumulate(match_ends) == positions + 1)
                & (positions + 1 < ends)
            ]
            + 1
        )


class Lattice:
    """A segmentation lattice, vectorized over many byte ranges.

    Probabilities are summed in linear space, so the ranges must be short enough to avoid underflow.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ):
        self._ends = stops - starts, np.arange(len(starts))
        self._shape = self._ends[0].max(initial=0) + 1, len(starts)
        self._edges = [
            (offset, offset + length, rows, pieces)
            for offset in range(self._shape[0])
            for length, rows, pieces in vocabulary.matches(data, starts + offset, stops)
        ]

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each range's likelihood, summed over its segmentations, for each column of piece probabilities."""
        return self._forward(probabilities)[self._ends]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        return np.log(self.likelihoods(probabilities))

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count by forward-backward, with ``weights`` as the range frequencies."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._shape)
        counts = np.zeros(len(probabilities))
        backward[self._ends] = weights / forward[self._ends]
        for start, stop, rows, pieces in reversed(self._edges):
            edge_backward = probabilities[pieces] * backward[stop][rows]
            backward[start][rows] += edge_backward
            np.add.at(counts, pieces, forward[start][rows] * edge_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._shape + probabilities.shape[1:])
        forward[0] = 1
        for start, stop, rows, pieces in self._edges:
            forward[stop][rows] += forward[start].take(
                rows, axis=0
            ) * probabilities.take(pieces, axis=0)
        return forward


class LogSpaceLattice:
    """A log-space variant of :class:`Lattice`. It is slower, but handles ranges of any length."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ):
        # A node is a position in a range, including its end, and an edge is a piece between two nodes.
        node_counts = stops - starts + 1
        self._ranges = np.repeat(np.arange(len(starts)), node_counts)
        self._offsets = ranks_within_groups(node_counts)
        self._firsts = np.cumsum(node_counts) - node_counts
        self._lasts = np.cumsum(node_counts) - 1
        matches = vocabulary.matches(
            data, starts[self._ranges] + self._offsets, stops[self._ranges]
        )
        edges = [
            (origins, origins + length, pieces) for length, origins, pieces in matches
        ]
        self._origins, self._targets, self._pieces = map(np.concatenate, zip(*edges))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        return self._sums(
            np.log(probabilities), self._firsts, self._origins, self._targets, 1
        )[self._lasts]

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        log_probs = np.log(probabilities)
        ranges = self._ranges[self._origins]
        forward = self._sums(log_probs, self._firsts, self._origins, self._targets, 1)
        backward = self._sums(log_probs, self._lasts, self._targets, self._origins, -1)
        log_posteriors = (
            forward[self._origins]
            + log_probs[self._pieces]
            + backward[self._targets]
            - forward[self._lasts][ranges]
        )
        return np.bincount(
            self._pieces, weights[ranges] * np.exp(log_posteriors), len(probabilities)
        )

    def _sums(
        self,
        log_probs: np.ndarray,
        start_nodes: np.ndarray,
        origins: np.ndarray,
        targets: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return the log-sum over all paths to each node from its start node. All ranges advance one byte per step."""
        log_sums = np.full((len(self._offsets), *log_probs.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        order = np.lexsort((targets, direction * self._offsets[targets]))
        origins = origins[order]
        targets = targets[order]
        pieces = self._pieces[order]
        for start, stop in pairwise(
            [*find_run_starts(self._offsets[targets]).tolist(), len(order)]
        ):
            step_targets = targets[start:stop]
            path_scores = log_sums[origins[start:stop]] + log_probs[pieces[start:stop]]
            run_starts = find_run_starts(step_targets)
            log_sums[step_targets[run_starts]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return log_sums
