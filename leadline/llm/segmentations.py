"""Vectorized forward-backward algorithm over all subword segmentations of a batch of words."""

from collections.abc import Iterable
from itertools import count, pairwise

import numpy as np
import pandas as pd

from leadline.llm.batches import sizes_to_offsets

# Longer lattice segments are split into chunks of this many bytes, which are processed in lockstep.
CHUNK_BYTES = 256


class Vocabulary:
    """Subword vocabulary with byte fallback, so any input can be segmented. Only word-initial pieces have a space."""

    def __init__(self, pieces: Iterable[bytes]):
        valid_pieces = {piece for piece in pieces if piece and b" " not in piece[1:]}
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        self.lengths = np.array([len(piece) for piece in self.pieces])
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}

        # Every piece ending at a position is a suffix of the longest piece ending there.
        suffixes = [
            [piece_to_id[p[i:]] for i in range(len(p)) if p[i:] in piece_to_id]
            for p in self.pieces
        ]
        self.suffix_counts = np.array([len(suffix_ids) for suffix_ids in suffixes])
        self.suffix_offsets = sizes_to_offsets(self.suffix_counts)
        self.suffixes = np.concatenate(suffixes)

        # Build a trie: transition n is keyed by (parent node, byte) and leads to node n + 1. Node 0 is the root.
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self._steps = pd.Index(
            [256 * prefix_to_node[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefix_to_node]
        )

    def longest_endings(self, data: bytes) -> np.ndarray:
        """Return the id of the longest piece ending at each byte position."""
        byte_values = np.frombuffer(data + b" ", np.uint8)
        longest_ids = np.empty(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for depth in count():
            nodes = (
                self._steps.get_indexer(256 * nodes + byte_values[starts + depth]) + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            if not len(starts):
                return longest_ids
            piece_ids = self._piece_at[nodes]
            longest_ids[starts[piece_ids >= 0] + depth] = piece_ids[piece_ids >= 0]


class Lattice:
    """Segmentation lattice with one edge per piece occurrence in a batch of words, each prefixed with a space.

    Boundaries that no piece crosses split the lattice into independent segments, so the sum over segmentations
    factorizes into a product over segments.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        data = f" {' '.join(words)}".encode()
        self._word_of_byte = np.cumsum(np.frombuffer(data, np.uint8) == ord(" ")) - 1
        longest_ids = vocabulary.longest_endings(data)
        positions = np.arange(len(data))
        is_start = (
            np.minimum.accumulate(
                (positions + 1 - vocabulary.lengths[longest_ids])[::-1]
            )[::-1]
            == positions
        )
        self._closes = np.roll(is_start, -1)

        in_degrees = vocabulary.suffix_counts[longest_ids]
        shifts = np.repeat(
            vocabulary.suffix_offsets[longest_ids] - sizes_to_offsets(in_degrees)[:-1],
            in_degrees,
        )
        piece_ids = vocabulary.suffixes[np.arange(len(shifts)) + shifts]
        self._forward = _ForwardPass(
            is_start, in_degrees, vocabulary.lengths[piece_ids]
        )
        self.pieces = piece_ids[self._forward.order]

    def words(self) -> np.ndarray:
        """Return the word index for each entry of ``pieces``."""
        return self._word_of_byte[self._forward.targets - 1]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood marginalized over segmentations. ``log_probs`` aligns with ``pieces``."""
        return np.bincount(
            self._word_of_byte[self._closes],
            self._forward.sums(log_probs)[1:][self._closes],
        )

    def posteriors(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each entry of ``pieces`` is used in its word's segmentation.

        The backward pass is computed by running the forward algorithm on the reversed words.
        """
        forward = self._forward
        num_bytes = len(self._closes)
        reversed_ends = num_bytes - 1 - (forward.targets - forward.lengths)
        end_order = np.argsort(reversed_ends, kind="stable")
        backward = _ForwardPass(
            self._closes[::-1], np.bincount(reversed_ends), forward.lengths[end_order]
        )
        backward_order = end_order[backward.order]
        log_alpha = forward.sums(log_probs)
        segment_totals = log_alpha[1:][self._closes][
            np.cumsum(self._closes) - self._closes
        ]
        log_posteriors = (
            log_alpha[forward.sources] + log_probs - segment_totals[forward.targets - 1]
        )
        log_posteriors[backward_order] += backward.sums(log_probs[backward_order])[
            backward.sources
        ]
        return np.exp(log_posteriors)


class _ForwardPass:
    """Forward algorithm over edges with the given ``lengths``, where ``in_degrees[i]`` edges end at byte ``i``.

    ``is_start`` marks the first byte of each segment. All chunks of all segments advance in lockstep, one byte per
    step, so the number of steps is bounded by the chunk size. Node ``n`` follows byte ``n - 1``, and node 0 is the
    shared start node of every segment. Edges are sorted by step using the permutation ``order``, and edge weights
    must be passed in that order.
    """

    def __init__(
        self, is_start: np.ndarray, in_degrees: np.ndarray, lengths: np.ndarray
    ):
        self._chunk = max(CHUNK_BYTES, int(lengths.max()))
        positions = np.arange(len(is_start))
        depths = positions - np.maximum.accumulate(positions * is_start)
        steps = (depths % self._chunk).astype(np.uint16)
        step_order = np.argsort(steps, kind="stable")
        self._nodes = step_order + 1
        self._steps = sizes_to_offsets(np.bincount(steps))
        self._first_edges = sizes_to_offsets(in_degrees[step_order])
        shifts = sizes_to_offsets(in_degrees)[step_order] - self._first_edges[:-1]
        self.order = np.arange(len(lengths)) + np.repeat(shifts, in_degrees[step_order])
        self.targets, self.lengths = (
            np.repeat(self._nodes, in_degrees[step_order]),
            lengths[self.order],
        )
        self.sources = np.where(
            self.lengths > depths[self.targets - 1], 0, self.targets - self.lengths
        )

        # Start offset of each non-final chunk, and whether that chunk is the first in its segment.
        self._inner_starts = np.flatnonzero((steps == 0) & ~is_start) - self._chunk
        self._inner_opens = is_start[self._inner_starts]

    def sums(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each node's forward score: the log of the total weight of all paths from the start of its segment."""
        log_alpha = np.zeros(len(self._nodes) + 1)
        if len(self._inner_starts):
            self._fill_chunk_ends(log_alpha, log_weights)
        for start, end in pairwise(self._steps):
            edges = slice(self._first_edges[start], self._first_edges[end])
            incoming_scores = log_alpha[self.sources[edges]] + log_weights[edges]
            edge_offsets = self._first_edges[start:end] - edges.start
            log_alpha[self._nodes[start:end]] = np.logaddexp.reduceat(
                incoming_scores, edge_offsets
            )
        return log_alpha

    def _fill_chunk_ends(self, log_alpha: np.ndarray, log_weights: np.ndarray) -> None:
        """Chain transfer matrices to fill in each non-final chunk's last nodes, which the next chunk depends on."""
        transfers = self._transfers(log_weights)
        width = transfers.shape[1]
        for start, is_first_chunk, transfer in zip(
            self._inner_starts + 1, self._inner_opens, transfers
        ):
            prev_scores = 0 if is_first_chunk else log_alpha[start - width : start]
            log_alpha[start + self._chunk - width : start + self._chunk] = (
                np.logaddexp.reduce(transfer + prev_scores, axis=1)
            )

    def _transfers(self, log_weights: np.ndarray) -> np.ndarray:
        """Return a matrix per non-final chunk of log path weights from the nodes just before it to its last nodes.

        A ring buffer holds only as many nodes as the longest edge spans. Each node is stored as a vector of
        normalized weights plus a log scale factor.
        """
        node_to_chunk = np.full(len(self._nodes) + 1, -1)
        node_to_chunk[self._inner_starts[:, None] + np.arange(1, self._chunk + 1)] = (
            np.c_[: len(self._inner_starts)]
        )
        chunk_ids = node_to_chunk[self.targets]
        width = self.lengths[chunk_ids >= 0].max()
        normalized = np.tile(np.eye(width), (len(self._inner_starts), 1, 1))
        log_scales = np.zeros(normalized.shape[:2])
        for step, (start, end) in enumerate(pairwise(self._first_edges[self._steps])):
            edges = start + np.flatnonzero(chunk_ids[start:end] >= 0)
            incoming_scores = np.full(log_scales.shape, -np.inf)
            incoming_scores[chunk_ids[edges], (step - self.lengths[edges]) % width] = (
                log_weights[edges]
            )
            incoming_scores += log_scales
            max_score = incoming_scores.max(axis=1, keepdims=True)
            scaled = np.exp(incoming_scores - max_score)
            scaled_sum = scaled.sum(axis=1, keepdims=True)
            normalized[:, step % width] = np.einsum(
                "ck,ckj->cj", scaled / scaled_sum, normalized
            )
            log_scales[:, step % width] = (max_score + np.log(scaled_sum))[:, 0]
        with np.errstate(divide="ignore"):
            return np.roll(
                np.log(normalized) + log_scales[:, :, None], -self._chunk, axis=1
            )
