"""Build the SentencePiece segmentation lattice for a batch of words and find its best paths.

Nodes are byte boundaries and edges are pieces. A forward Viterbi pass, vectorized over the batch, computes the best
prefix score for each node. In a backward search this score is an exact heuristic for the rest of the path, so A*
enumerates the best paths in order without exploring dead ends.
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from aerosol_qc.llm.ragged import lengths_to_offsets, concat_ranges, argsort_rows

SPACE_MARK = "▁"
FALLBACK_PENALTY = 10.0

# Scores are quantized to this step so that sums are exact and ties do not depend on summation order.
SCORE_STEP = 2.0**-20


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert the stored scores of a model's ordinary pieces, in id order, to quantized log probabilities.

    Unigram models already store log probabilities. BPE models store integer merge ranks, whose sums would favour many
    early pieces over one late piece. Frequent merges come first, so their probabilities are approximated by Zipf's law.
    """
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(weights / weights.sum())
    return np.round(scores / SCORE_STEP) * SCORE_STEP


class PieceVocabulary:
    """A SentencePiece vocabulary with each piece's bytes and log probability, and a trie of the ordinary pieces."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(processor.vocab_size()))
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError("the model needs byte fallback to spell every text")
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.ordinary = ~np.any([check(ids) for check in special_checks], axis=0)
        self.spellings = [
            piece.replace(SPACE_MARK, " ").encode() if is_ordinary else b""
            for piece, is_ordinary in zip(processor.id_to_piece(ids), self.ordinary)
        ]
        if any(b" " in piece_bytes.lstrip(b" ") for piece_bytes in self.spellings):
            raise ValueError("the model has pieces that span words")
        for byte, piece_id in enumerate(self.byte_ids):
            self.spellings[piece_id] = bytes([byte])
        self.scores = np.array(processor.get_score(ids))
        self.scores[self.ordinary] = log_probabilities(self.scores[self.ordinary])
        self.scores[self.byte_ids] = self.scores[self.ordinary].min() - FALLBACK_PENALTY

    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the trie's transition table and each state's piece id (-1 for non-terminal states).

        The table is indexed by `state * 256 + byte`. State 0 is the root and also marks a missing transition.
        """
        transitions, terminals = {}, {}
        for piece_id in np.flatnonzero(self.ordinary):
            state = 0
            for byte in self.spellings[piece_id]:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminals[state] = piece_id
        table = np.zeros(
            (len(transitions) + 1) * 256, np.min_scalar_type(len(transitions))
        )
        state_to_piece = np.full(len(transitions) + 1, -1, np.int32)
        table[list(transitions)], state_to_piece[list(terminals)] = list(
            transitions.values()
        ), list(terminals.values())
        return table, state_to_piece


class Lattice(NamedTuple):
    """A segmentation lattice in which every word starts at node 0 and word `w` ends at node `ends[w]`.

    The incoming edges of node `n` are `into[n]:into[n + 1]`. An edge's `slack` is the best score at its target node
    minus the best score that reaches the node through this edge.
    """

    ends: np.ndarray
    forward: np.ndarray
    into: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    slack: np.ndarray


def _match_pieces(
    vocab: PieceVocabulary, trie: tuple, data: np.ndarray, remaining: np.ndarray
) -> list[tuple]:
    """Return piece matches as `(length, starts, ids)` tuples. Out-of-vocabulary characters use byte fallback."""
    transitions, state_to_piece = trie
    is_continuation = data & 0xC0 == 0x80
    starts = char_starts = np.flatnonzero(~is_continuation)
    char_lengths = np.zeros(len(data), np.int64)
    char_lengths[char_starts] = np.diff(char_starts, append=len(data))
    states = np.zeros(len(starts), np.int32)
    matches = []
    needs_fallback = np.ones(len(data), bool)
    for length in count(1):
        states = transitions[states << 8 | data[starts + (length - 1)]].astype(np.int32)
        ids = state_to_piece[states]
        matched = np.flatnonzero(ids >= 0)
        match_starts = starts[matched]
        matches.append((length, match_starts, ids[matched]))
        needs_fallback[
            match_starts[char_lengths[match_starts] == length, None] + np.arange(length)
        ] = False
        active = np.flatnonzero((states > 0) & (remaining[starts] > length))
        starts, states = starts[active], states[active]
        if not len(starts):
            return [
                *matches,
                (
                    1,
                    np.flatnonzero(needs_fallback),
                    vocab.byte_ids[data[needs_fallback]],
                ),
            ]


def build_lattice(
    vocab: PieceVocabulary, trie: tuple, data: np.ndarray, offsets: np.ndarray
) -> Lattice:
    """Build the lattice for non-empty words. Nodes are numbered by depth so each Viterbi step uses contiguous edges."""
    lengths = np.diff(offsets)
    depth = concat_ranges(np.zeros_like(lengths), lengths)
    matches = _match_pieces(vocab, trie, data, np.repeat(lengths, lengths) - depth)
    in_degree = np.zeros(len(data), np.int32)
    for length, starts, _ in matches:
        in_degree[starts + (length - 1)] += 1
    last_bytes = np.flatnonzero(in_degree)
    last_bytes = last_bytes[argsort_rows(depth[last_bytes])]
    node_after = np.zeros(len(data), np.int32)
    node_after[last_bytes] = np.arange(1, len(last_bytes) + 1)
    node_before = np.where(depth > 0, np.roll(node_after, 1), 0)
    edge_offsets = lengths_to_offsets(np.append(0, in_degree[last_bytes]))
    source = np.empty(edge_offsets[-1], np.int32)
    piece = np.empty(edge_offsets[-1], np.int32)
    next_edge = edge_offsets[node_after]
    for length, starts, ids in reversed(matches):
        edges = next_edge[starts + (length - 1)]
        source[edges], piece[edges], next_edge[starts + (length - 1)] = (
            node_before[starts],
            ids,
            edges + 1,
        )
    forward = np.zeros(len(edge_offsets) - 1)
    path_scores = vocab.scores[piece]
    layers = 1 + np.unique(lengths_to_offsets(np.bincount(depth[last_bytes])))
    for start, stop in zip(layers.tolist(), layers[1:].tolist()):
        edges = slice(edge_offsets[start], edge_offsets[stop])
        path_scores[edges] += forward[source[edges]]
        np.maximum.reduceat(
            path_scores[: edges.stop], edge_offsets[start:stop], out=forward[start:stop]
        )
    slack = np.repeat(forward, np.diff(edge_offsets)) - path_scores
    return Lattice(
        node_after[offsets[1:] - 1], forward, edge_offsets, source, piece, slack
    )


def find_best_paths(lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece ids of each word's best path, their offsets, and each word's margin over its second best."""
    best_edge = np.zeros(len(lattice.forward), np.int64)
    tight_edges = np.flatnonzero(lattice.slack == 0)
    best_edge[1:] = tight_edges[np.searchsorted(tight_edges, lattice.into[1:-1])]
    alternative_slack = lattice.slack.copy()
    alternative_slack[best_edge[1:]] = np.inf
    margins = np.append(
        np.inf, np.minimum.reduceat(alternative_slack, lattice.into[1:-1])
    )
    word_ids = np.arange(len(lattice.ends))
    nodes = lattice.ends
    backtrace = []
    while len(nodes):
        backtrace.append((word_ids, nodes))
        nodes = lattice.source[best_edge[nodes]]
        word_ids = word_ids[nodes > 0]
        nodes = nodes[nodes > 0]
    word_ids, nodes = map(np.concatenate, zip(*reversed(backtrace)))
    nodes = nodes[np.argsort(word_ids, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(word_ids))
    return (
        lattice.piece[best_edge[nodes]],
        offsets,
        np.minimum.reduceat(margins[nodes], offsets[:-1]),
    )


def find_n_best_paths(
    lattice: Lattice, word_ids: list[int], n_best: int
) -> list[tuple[float, list[list[int]]]]:
    """Return up to `n_best` paths through a word sequence, best first, as `(cost, piece ids per word)` tuples.

    A hypothesis is a partial path from a node to the end. Its cost and priority is the sum of its edge slacks, which
    equals the best overall score minus the sum of its own score and the node's forward score. Ties are broken in LIFO
    order to avoid expanding them breadth-first.
    """
    ends = lattice.ends[word_ids].tolist()
    tie_breaker = count(0, -1)
    paths = []
    heap = [(0.0, next(tie_breaker), len(word_ids), 0, None)]
    while heap and len(paths) < n_best:
        cost, _, word_idx, node, tail = heapq.heappop(heap)
        if not node and not word_idx:
            segmentation = [[] for _ in word_ids]
            while tail:
                word_idx, piece_id, tail = tail
                segmentation[word_idx].append(piece_id)
            paths.append((cost, segmentation))
            continue
        if not node:
            word_idx, node = word_idx - 1, ends[word_idx - 1]
        for edge in range(
            lattice.into.item(node + 1) - 1, lattice.into.item(node) - 1, -1
        ):
            path = (word_idx, lattice.piece.item(edge), tail)
            heapq.heappush(
                heap,
                (
                    cost + lattice.slack.item(edge),
                    next(tie_breaker),
                    word_idx,
                    lattice.source.item(edge),
                    path,
                ),
            )
        if len(heap) > 64 * n_best:
            # Pruning is safe: every hypothesis can be completed at its current cost, so only the top `n_best` matter.
            heap = heapq.nsmallest(n_best, heap)
    return paths
