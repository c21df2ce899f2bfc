"""A lattice of all segmentations of a batch of texts under a SentencePiece vocabulary."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from crosstally.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    concat_ranges,
)

# SentencePiece's whitespace marker and its decoded text for the unknown piece.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model as UTF-8, with their log probabilities.

    Attributes:
        byte_ids: The fallback piece id for each byte.
        steps: The trie of the other pieces: state ``i + 1`` is reached by the byte ``steps[i] % 256`` from
            the state ``steps[i] // 256``.
        spelt: The id of the piece matched at each trie state, or -1 if there is none.
        joined: Whether two bytes can be adjacent within a piece or a character.
    """

    texts: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    spelt: np.ndarray
    joined: np.ndarray

    @classmethod
    def load(cls, model_path: str, alpha: float = 1.0) -> Vocabulary:
        """Load a lossless model: one with byte fallback whose only normalization is adding a leading space.

        Unigram scores are log probabilities. BPE scores are merge ranks, converted to log probabilities by Zipf's law.
        Probabilities are raised to the power ``alpha``; smaller values flatten the distribution.
        """
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        probe = " A  ﬁ\t"
        if not all(map(model.is_byte, byte_ids)) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(f"{model_path} does not encode every text without loss")
        texts, states, piece_by_state = [], {}, {}
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for piece in range(len(model)):
            if model.is_byte(piece):
                texts.append(bytes([byte_ids.index(piece)]))
            elif (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                texts.append(_UNKNOWN_TEXT.encode() if model.is_unknown(piece) else b"")
            else:
                text, state = (
                    model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode(),
                    0,
                )
                for byte in text:
                    state = states.setdefault(state * 256 + byte, len(states) + 1)
                for pair in itertools.pairwise(text):
                    joinable[pair] = True
                piece_by_state[state] = piece
                texts.append(text)
        scores = np.array([model.get_score(piece) for piece in range(len(model))])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(model) + 1)
            scores = np.log(weights / weights[list(piece_by_state.values())].sum())
        pieces = np.array(
            [piece_by_state.get(state, -1) for state in range(len(states) + 1)],
            np.int32,
        )
        return cls(
            pa.array(texts),
            alpha * scores,
            np.array(byte_ids),
            np.array(list(states)),
            pieces,
            joinable,
        )

    @cached_property
    def transitions(self) -> np.ndarray:
        """The trie transition table, mapping ``state * 256 + byte`` to the next state, or 0 if there is none."""
        table = np.zeros(len(self.spelt) * 256, np.min_scalar_type(len(self.spelt)))
        table[self.steps] = np.arange(1, len(self.spelt))
        return table

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, including the leading space."""
        data, offsets = to_byte_buffers(self.texts.take(ids.flatten()))
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )


class Lattice:
    """A segmentation lattice with a node for each byte of the texts and an edge for each piece that starts there.

    Texts are split into *chunks* at boundaries that no piece can span, and identical chunks share nodes. A node's edges
    are ``first_edge[node]`` up to ``first_edge[node + 1]``, longest first. Each has a ``piece``, a ``length``, and the
    log probabilities that a path through its node takes it (``log_share``) or takes another edge (``log_others``).
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        data, self.text_bounds = to_byte_buffers(texts)
        self._is_cut = np.ones(len(data) + 1, bool)
        self._is_cut[1:-1] = ~vocabulary.joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        self._is_cut[self.text_bounds] = True
        self._cuts = np.flatnonzero(self._is_cut)
        chunks = to_binary_array(data, self._cuts).dictionary_encode()
        chunk_data, offsets = to_byte_buffers(chunks.dictionary)
        self.node_at = concat_ranges(
            offsets[chunks.indices.to_numpy()], np.diff(self._cuts)
        )
        self._find_edges(vocabulary, chunk_data, offsets)
        self._weigh_edges(vocabulary, offsets)

    def draw_paths(self, starts: np.ndarray, uniforms: np.ndarray) -> list[np.ndarray]:
        """Sample each text's edges from byte ``starts[text]`` to its end, using one value of ``uniforms`` per byte.

        Chunks are independent, so they are all traversed at once.
        """
        chunk_starts = self._cuts[:-1]
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        is_after_start = chunk_starts > np.repeat(
            starts, np.diff(np.searchsorted(chunk_starts, self.text_bounds))
        )
        positions = np.concatenate(
            [starts[starts < self.text_bounds[1:]], chunk_starts[is_after_start]]
        )
        while len(positions):
            edges = self.first_edge[self.node_at[positions]]
            residuals = uniforms[positions] - self._chance[edges]
            pending = np.flatnonzero(residuals >= 0)
            while len(pending):
                edges[pending] += 1
                residuals[pending] -= self._chance[edges[pending]]
                pending = pending[residuals[pending] >= 0]
            sampled_edges[positions] = edges
            positions += self.length[edges]
            positions = positions[~self._is_cut[positions]]
        piece_starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[piece_starts].astype(np.intp),
            np.searchsorted(piece_starts, self.text_bounds[1:-1]),
        )

    def _find_edges(
        self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Traverse the trie from every character at once. Out-of-vocabulary characters get byte fallback edges."""
        is_end = np.zeros(len(data) + 1, bool)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_end[offsets] = True
        char_lengths = np.diff(np.flatnonzero(is_char_start))
        nodes = np.flatnonzero(is_char_start[:-1])
        states = np.zeros_like(nodes)
        min_lengths = np.zeros(len(data), np.uint8)
        edge_groups = []
        while len(nodes):
            length = len(edge_groups) + 1
            states = vocabulary.transitions[
                states * 256 + data[length - 1 :][nodes]
            ].astype(np.intp)
            pieces = vocabulary.spelt[states]
            matches = np.flatnonzero(pieces >= 0)
            edge_groups.append((nodes[matches], pieces[matches], length))
            active = np.flatnonzero((states > 0) & ~is_end[length:][nodes])
            nodes, states = nodes[active], states[active]
        edge_groups.reverse()
        for nodes, _, length in edge_groups:
            min_lengths[nodes] = length
        fallback_nodes = np.flatnonzero(
            np.repeat(min_lengths[is_char_start[:-1]] != char_lengths, char_lengths)
        )
        edge_groups.append(
            (fallback_nodes, vocabulary.byte_ids[data[fallback_nodes]], 1)
        )

        self.first_edge = lengths_to_offsets(
            np.bincount(
                np.concatenate([nodes for nodes, *_ in edge_groups]),
                minlength=len(data),
            )
        )
        self.piece, self.length = np.empty(self.first_edge[-1], np.int32), np.empty(
            self.first_edge[-1], np.uint8
        )
        next_slot = self.first_edge.copy()
        for nodes, pieces, length in edge_groups:
            edges = next_slot[nodes]
            self.piece[edges], self.length[edges], next_slot[nodes] = (
                pieces,
                length,
                edges + 1,
            )

    def _weigh_edges(self, vocabulary: Vocabulary, offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm, starting from the ends of all chunks at once."""
        log_beta, self.log_share = np.zeros(offsets[-1] + 1), np.empty(len(self.piece))
        ends = offsets[1:]
        sizes = np.diff(offsets)
        degrees = np.diff(self.first_edge)
        for distance in range(1, sizes.max(initial=0) + 1):
            ends = ends[sizes >= distance]
            sizes = sizes[sizes >= distance]
            nodes = ends[degrees[ends - distance] > 0] - distance
            counts = degrees[nodes]
            edges = concat_ranges(self.first_edge[nodes], counts)
            lengths = self.length[edges]
            suffix_scores = np.where(
                lengths < distance, log_beta[np.repeat(nodes, counts) + lengths], 0.0
            )
            edge_scores = vocabulary.log_probs[self.piece[edges]] + suffix_scores
            log_beta[nodes] = node_scores = np.logaddexp.reduceat(
                edge_scores, lengths_to_offsets(counts)[:-1]
            )
            self.log_share[edges] = edge_scores - np.repeat(node_scores, counts)
        self.log_others = np.log(
            np.maximum(-np.expm1(self.log_share), np.finfo(float).tiny)
        )
        self.log_others[self.first_edge[:-1][degrees == 1]] = -np.inf
        self._chance = np.exp(self.log_share.astype(np.float32))
        # The last edge of each node absorbs any probability mass lost to rounding.
        self._chance[self.first_edge[1:] - 1] = np.inf
