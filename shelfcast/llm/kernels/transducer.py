"""SentencePiece tokenization as a shortest-path search over composed weighted finite-state transducers.

A model is compiled into three transducers:

* the *normaliser* applies the model's whitespace rules to the input characters;
* the *lexicon* is a trie that consumes normalised characters, emits a piece or a byte fallback, and resets to its root;
* the *grammar* assigns weights to piece sequences. In a unigram model, a piece costs its negative score. A BPE model
  uses merge ranks instead, and its encoding is the unique sequence in which no adjacent pair would have been merged
  differently (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). Invalid pairs have infinite cost.

Composing a text with the first two produces a lattice. The grammar is composed lazily during edge relaxation in the
tropical semiring (min-plus). Throughout this module, a space represents the SentencePiece whitespace marker U+2581.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfcast.llm.kernels.arrays import (
    GOLDEN_RATIO,
    Ragged,
    sizes_to_offsets,
    find_sorted_positions,
    concat_ranges,
    stable_argsort,
)

SPACE = ord(" ")
# Arc labels are code points or piece ids. Pairs are packed into one integer, with this many bits for the second value.
LABEL_BITS = 21
NEVER = np.iinfo(np.int32).max


class Normaliser:
    """Whitespace normalisation transducer with three states: start of text, after a space, and after a non-space."""

    def __init__(self, add_dummy_prefix: bool, remove_extra_whitespace: bool):
        # Number of characters to emit, indexed by state and then by input (non-space, space). The last character
        # emitted is the input character, and any preceding one is a space.
        if remove_extra_whitespace:
            self.n_written = np.array(
                [[1 + add_dummy_prefix, 0], [2, 0], [1, 0]], np.uint8
            )
        else:
            self.n_written = np.array(
                [[1 + add_dummy_prefix, 1 + add_dummy_prefix], [1, 1], [1, 1]], np.uint8
            )

    def transduce(self, texts: Ragged) -> Ragged:
        is_space = texts.values == SPACE
        states = np.full(len(is_space), 2, np.uint8)
        states[1:] -= is_space[:-1]
        # A text starts at the first character that produces output in the initial state.
        text_starts = texts.starts[texts.sizes > 0]
        if not self.n_written[0, 1]:
            text_starts = (
                texts.holding(np.arange(len(is_space))).where(~is_space).heads(1).values
            )
        states[text_starts] = 0
        counts = self.n_written.ravel()[2 * states + is_space]
        output = np.repeat(texts.values, counts)
        offsets = sizes_to_offsets(counts)
        output[offsets[:-1][counts == 2]] = SPACE
        return Ragged(offsets[texts.offsets], output)


class PieceTrie:
    """Trie of vocabulary pieces, rooted at state 0. ``outputs`` maps each state to the piece ending there, or -1."""

    def __init__(self, ids: Mapping[str, int]):
        arcs: dict[int, int] = {}
        outputs = {}
        for piece, piece_id in ids.items():
            state = 0
            for character in piece:
                state = arcs.setdefault(
                    state << LABEL_BITS | ord(character), len(arcs) + 1
                )
            outputs[state] = piece_id
        self.arcs, self.targets = (
            np.array(sorted(arcs.items()), np.int64).reshape(-1, 2).T.copy()
        )
        self.outputs = np.full(len(arcs) + 1, -1, np.int32)
        self.outputs[list(outputs)] = list(outputs.values())

    def follow(self, arcs: np.ndarray) -> np.ndarray:
        """Return the next state for each packed (state, character) pair, or 0 if there is no transition."""
        positions = find_sorted_positions(self.arcs, arcs)
        return np.where(positions < 0, 0, self.targets[positions])


class MergeGrammar:
    """Determines which BPE pieces may be adjacent, using the merge sequence that builds each piece in isolation.

    Merge ``k`` of a piece has priority ``ranks[piece, k]``. Before that merge, the piece's first and last symbols are
    ``firsts[piece, k]`` and ``lasts[piece, k]``. ``reachable`` is false if merging its text does not produce the piece.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self.piece_ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        rank_by_piece = {
            piece: int(self.piece_ranks[piece_id]) for piece, piece_id in ids.items()
        }
        shape = (len(scores), max(map(len, ids), default=1))
        self.ranks = np.full(shape, NEVER, np.int32)
        self.firsts, self.lasts = (
            np.indices(shape, np.int32)[0].copy() for _ in range(2)
        )
        self.reachable = np.ones(len(scores), bool)
        merge_ranks = {}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merge_ranks[
                        ids[piece[:split]] << LABEL_BITS | ids[piece[split:]]
                    ] = rank_by_piece[piece]
            symbols = list(piece)
            for step in range(len(piece) - 1):
                rank, pos = min(
                    (rank_by_piece.get(left + right, NEVER), pos)
                    for pos, (left, right) in enumerate(pairwise(symbols))
                )
                if rank == NEVER or symbols[0] not in ids or symbols[-1] not in ids:
                    self.reachable[piece_id] = False
                    break
                self.firsts[piece_id, step], self.lasts[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                self.ranks[piece_id, step] = rank
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self.joins = np.array(sorted(merge_ranks), np.int64)
        self.join_ranks = np.array(
            [*(merge_ranks[pair] for pair in sorted(merge_ranks)), NEVER]
        )

    def weigh(self, pairs: np.ndarray) -> np.ndarray:
        """Replay the merges for each pair of pieces. Return infinity if a merge crosses their boundary, otherwise 0."""
        weights = np.zeros(len(pairs))
        rows = np.arange(len(pairs))
        left, right = np.divmod(pairs, 1 << LABEL_BITS)
        left = left * self.ranks.shape[1]
        right = right * self.ranks.shape[1]
        while len(rows):
            left_ranks = self.ranks.flat[left]
            right_ranks = self.ranks.flat[right]
            boundary_pairs = (
                self.lasts.flat[left].astype(np.int64) << LABEL_BITS
                | self.firsts.flat[right]
            )
            boundary_ranks = self.join_ranks[
                find_sorted_positions(self.joins, boundary_pairs)
            ]
            # On a rank tie, the leftmost merge is applied first.
            crosses_boundary = (boundary_ranks < left_ranks) & (
                boundary_ranks <= right_ranks
            )
            weights[rows[crosses_boundary]] = np.inf
            active = ~crosses_boundary & (np.minimum(left_ranks, right_ranks) < NEVER)
            left = left + (left_ranks <= right_ranks)
            right = right + (right_ranks < left_ranks)
            rows = rows[active]
            left = left[active]
            right = right[active]
        return weights


class MemoCache:
    """Fixed-size, direct-mapped cache for a vectorised function of non-negative integers."""

    BITS = 19

    def __init__(self, function: Callable[[np.ndarray], np.ndarray], result_type: type):
        self.function = function
        self.arguments, self.results = np.full(1 << self.BITS, -1), np.zeros(
            1 << self.BITS, result_type
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - self.BITS)).view(
            np.int64
        )
        results = self.results[slots]
        misses = np.flatnonzero(self.arguments[slots] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results[misses] = self.function(unique_keys)[inverse]
            self.arguments[slots[misses]] = keys[misses]
            stored = misses[self.arguments[slots[misses]] == keys[misses]]
            self.results[slots[stored]] = results[stored]
        return results


@dataclass(frozen=True)
class Lattice:
    """Token lattice. Arc ``i`` consumes characters ``firsts[i]`` to ``lasts[i]`` inclusive and emits ``pieces[i]``."""

    firsts: np.ndarray
    lasts: np.ndarray
    pieces: np.ndarray


class ShortestPathSearch:
    """Shortest-path search over a batch of words. ``fallback`` is the label for characters that use byte fallback."""

    def __init__(
        self,
        lexicon: PieceTrie,
        weights: np.ndarray,
        grammar: MergeGrammar | None,
        fallback: int,
    ):
        self.outputs = lexicon.outputs
        self.weights = weights
        self.fallback = fallback
        self.follow = MemoCache(lexicon.follow, np.int64)
        self.weigh = MemoCache(grammar.weigh, np.float32) if grammar else np.zeros_like

    def compose(self, words: Ragged) -> Lattice:
        """Build the lattice by traversing the trie from every character position in the words."""
        starts = np.arange(len(words.values))
        word_stops = np.repeat(words.offsets[1:], words.sizes)
        states, arcs = np.zeros(len(starts), np.int64), []
        while not arcs or len(starts):
            ends = starts + len(arcs)
            states = self.follow(states << LABEL_BITS | words.values[ends])
            pieces = self.outputs[states]
            if not arcs:
                pieces[pieces < 0] = self.fallback
            matched = np.flatnonzero(pieces >= 0)
            arcs.append((starts[matched], ends[matched], pieces[matched]))
            active = np.flatnonzero((states > 0) & (ends + 1 < word_stops))
            starts = starts[active]
            word_stops = word_stops[active]
            states = states[active]
        return Lattice(*map(np.concatenate, zip(*arcs)))

    def shortest_path(self, lattice: Lattice, n_characters: int) -> np.ndarray:
        """Return the piece on the shortest path that ends at each character, or -1 if there is none.

        Every path visits the boundaries that no arc spans. These split the lattice into segments relaxed as one batch.
        """
        start_counts, end_counts = (
            np.bincount(positions, minlength=n_characters)
            for positions in (lattice.firsts, lattice.lasts)
        )
        segment_ends = np.flatnonzero(np.cumsum(start_counts - end_counts) == 0)
        depths = concat_ranges(0, np.diff(segment_ends, prepend=-1))[lattice.firsts]
        order = stable_argsort(depths)
        ends = lattice.lasts[order]
        pieces = lattice.pieces[order]
        # A state's id is the index of the preceding character. Every segment starts in the sentinel state -1.
        sources = np.where(depths > 0, lattice.firsts - 1, -1)[order]
        weights = self.weights[pieces]
        distances = np.append(np.full(n_characters, np.inf), 0.0)
        best_pieces = np.full(n_characters + 1, self.fallback)
        predecessors = np.full(n_characters, -1)
        for start, stop in pairwise(sizes_to_offsets(np.bincount(depths)).tolist()):
            source = sources[start:stop]
            costs = distances[source] + weights[start:stop]
            costs += self.weigh(best_pieces[source] << LABEL_BITS | pieces[start:stop])
            improved = np.flatnonzero(costs < distances[ends[start:stop]])
            targets = ends[start + improved]
            distances[targets], predecessors[targets] = (
                costs[improved],
                source[improved],
            )
            best_pieces[targets] = pieces[start + improved]
        path = np.full(n_characters, -1, np.int32)
        states = segment_ends
        while len(states):
            path[states] = best_pieces[states]
            states = predecessors[states]
            states = states[states >= 0]
        return path
