"""Array-backed SentencePiece vocabulary and the lattice of all possible segmentations of a text."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wickline.llm import ragged
from wickline.llm.hashing import GOLDEN_RATIO_64, mix64
from wickline.llm.texts import TextBatch, is_utf8_continuation

# Longer units are split at roughly this many bytes, which bounds the number of iterations per lattice pass.
MAX_UNIT_LENGTH = 128
# Sentinel appended to every lattice unit. The byte never occurs in UTF-8, so no piece can match across it.
_END_MARKER = 0xFF
_NONE = -1
# Any normalisation of spaces, case or compatibility characters would change this text.
_NORMALISATION_PROBE = " A  ﬁ\t１ "


def _log_probabilities(scores: np.ndarray, is_text: np.ndarray) -> np.ndarray:
    """Convert scores to log probabilities. Unigram scores are used as is; BPE merge ranks are mapped by Zipf's law."""
    if (scores == scores.round()).all():
        weights = 1 / np.maximum(np.cumsum(is_text), 1)
        scores = np.log(weights / weights[is_text].sum())
    return np.where(is_text, scores, scores[is_text].min())


def read_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model. It must be lossless, with byte fallback and no normalisation."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    if model.unk_id() in byte_ids or model.normalize(
        _NORMALISATION_PROBE
    ) != f" {_NORMALISATION_PROBE}".replace(" ", "▁"):
        raise ValueError(
            f"{model_file} must have byte fallback, a dummy prefix and no other normalisation"
        )

    is_text = np.array(
        [
            not (model.is_byte(i) or model.is_control(i) or model.is_unused(i))
            for i in ids
        ]
    )
    surfaces = [
        model.id_to_piece(i).replace("▁", " ").encode() if is_text[i] else b""
        for i in ids
    ]
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    is_text[model.unk_id()], surfaces[model.unk_id()] = False, "\ufffd".encode()
    scores = _log_probabilities(np.array([model.get_score(i) for i in ids]), is_text)
    return Vocabulary(surfaces, scores, is_text, byte_ids, model.unk_id())


class Vocabulary:
    """Surface form and log probability of each piece id, with a double-array trie for longest-prefix matching.

    All other matches at a position are prefixes of the longest one and are linked through `shorter`. Byte fallback
    is used only where no other piece matches.
    """

    def __init__(
        self,
        surfaces: list[bytes],
        scores: np.ndarray,
        is_text: np.ndarray,
        byte_ids: np.ndarray,
        unk_id: int,
    ) -> None:
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.sizes = np.array([len(s) for s in surfaces])
        self.scores = scores
        self.byte_ids = byte_ids
        self.unknown = unk_id
        piece_to_id = {surfaces[i]: i for i in np.flatnonzero(is_text).tolist()}
        transitions = defaultdict(set)
        for piece in piece_to_id:
            for prefix_len, byte in enumerate(piece):
                transitions[piece[:prefix_len]].add(byte)

        # The child of `node` for `byte` is `base[node] + byte`, valid only if its `parent` entry is `node`.
        capacity = 512 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        self.base = np.zeros(capacity, int)
        self.parent = np.full(capacity, _NONE)
        self.longest = np.full(capacity, _NONE)
        self.shorter = np.full(len(surfaces), _NONE)
        self.joinable = np.zeros((256, 256), bool)
        nodes, next_free = {b"": 0}, 256
        for prefix in sorted(transitions, key=len):
            node, next_bytes = nodes[prefix], transitions[prefix]
            self.base[node] = base = next_free - min(next_bytes)
            next_free = base + max(next_bytes) + 1
            for byte in next_bytes:
                nodes[child_prefix := prefix + bytes([byte])] = base + byte
                self.parent[base + byte], self.longest[base + byte] = (
                    node,
                    piece_to_id.get(child_prefix, self.longest[node]),
                )
                if child_prefix in piece_to_id:
                    self.shorter[piece_to_id[child_prefix]] = self.longest[node]
                if prefix:
                    self.joinable[prefix[-1], byte] = True

    def longest_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece starting at each byte. `data` must end in a byte that no piece contains."""
        piece_ids = np.full(len(data), _NONE)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), int)
        depth = 0
        while len(positions):
            children = self.base.take(nodes) + data[depth:].take(positions)
            active = np.flatnonzero(self.parent.take(children) == nodes)
            positions = positions.take(active)
            nodes = children.take(active)
            depth = depth + 1
            piece_ids[positions] = self.longest.take(nodes)
        unmatched = np.flatnonzero(piece_ids == _NONE)
        piece_ids[unmatched] = self.byte_ids.take(data[unmatched])
        return piece_ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to bytes and strip the dummy prefix."""
        data, starts = ragged.from_binary_array(self.surfaces.take(ids))
        decoded = ragged.to_binary_array(data, starts[offsets])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


class Lattice:
    """Segmentation lattice of a text batch. A path's weight is the product of its piece probabilities raised to `alpha`.

    Texts are split into units, roughly words, between any two bytes that are never adjacent in a piece. A text's
    lattice is the concatenation of its units' lattices, and units are deduplicated. Each node is a byte position:
    `longest` gives its outgoing edges, and `remaining` the log of the total weight of all paths to the unit's end.
    """

    def __init__(self, vocabulary: Vocabulary, texts: TextBatch, alpha: float) -> None:
        self.sizes = vocabulary.sizes
        self.shorter = vocabulary.shorter
        self.scores = alpha * vocabulary.scores
        non_empty = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][non_empty], ord(" "))
        offsets = texts.offsets + ragged.counts_to_offsets(non_empty)
        boundaries = self._cuts(vocabulary, data, offsets)

        units = ragged.to_binary_array(data, boundaries).dictionary_encode()
        padded, padded_offsets = ragged.pad_lists(
            *ragged.from_binary_array(units.dictionary), 1, _END_MARKER
        )
        self.entries = padded_offsets.take(units.indices.to_numpy())
        self.unit_offsets = np.searchsorted(boundaries, offsets)
        self.longest = vocabulary.longest_pieces(padded)
        self.longest[padded_offsets[1:] - 1] = _NONE
        self.remaining = np.zeros(len(padded))
        self.longest_chance = np.ones(len(padded))
        self._sum_backwards(padded_offsets[:-1], padded_offsets[1:] - 2)
        self.log_totals = ragged.sums(
            self.remaining.take(self.entries), self.unit_offsets
        )

    @staticmethod
    def _cuts(
        vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        forced_splits = ragged.subdivide_gaps(
            np.flatnonzero(is_boundary), MAX_UNIT_LENGTH
        )
        for _ in range(3):
            forced_splits -= is_utf8_continuation(data[forced_splits])
        is_boundary[forced_splits] = True
        return np.flatnonzero(is_boundary)

    def _through(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all paths from `positions` that start with `pieces`."""
        return self.scores.take(pieces) + self.remaining.take(
            positions + self.sizes.take(pieces)
        )

    def _sum_backwards(self, unit_starts: np.ndarray, positions: np.ndarray) -> None:
        while len(positions):
            pieces = self.longest.take(positions)
            longest_log_weight = self._through(positions, pieces)
            log_total = longest_log_weight.copy()
            rows = np.arange(len(positions))
            while len(
                has_shorter := np.flatnonzero(
                    (pieces := self.shorter.take(pieces)) != _NONE
                )
            ):
                rows = rows.take(has_shorter)
                pieces = pieces.take(has_shorter)
                acc = log_total.take(rows)
                log_weight = self._through(positions.take(rows), pieces)
                log_total[rows] = np.maximum(acc, log_weight) + np.log1p(
                    np.exp(-np.abs(acc - log_weight))
                )
            self.remaining[positions], self.longest_chance[positions] = (
                log_total,
                np.exp(longest_log_weight - log_total),
            )
            active = np.flatnonzero(positions > unit_starts)
            unit_starts = unit_starts.take(active)
            positions = positions.take(active) - 1

    def _choose(
        self, positions: np.ndarray, pieces: np.ndarray, uniform: np.ndarray
    ) -> None:
        """Sample a piece at each position by inverse transform sampling, overwriting the longest matches in `pieces`."""
        uniform -= self.longest_chance.take(positions)
        rows = np.flatnonzero(uniform >= 0)
        while len(rows := rows[self.shorter.take(pieces.take(rows)) != _NONE]):
            position = positions.take(rows)
            piece = self.shorter.take(pieces.take(rows))
            residual = uniform.take(rows) - np.exp(
                self._through(position, piece) - self.remaining.take(position)
            )
            pieces[rows], uniform[rows] = piece, residual
            rows = rows.take(np.flatnonzero(residual >= 0))

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through each unit using that unit's seed. Return the piece ids and per-unit offsets."""
        units, positions, steps = np.arange(len(seeds)), self.entries, []
        pieces, counts = self.longest.take(positions), np.zeros(len(seeds), int)
        while len(units):
            seeds = mix64(seeds + GOLDEN_RATIO_64)
            self._choose(positions, pieces, (seeds >> 11).view(np.int64) * 2.0**-53)
            steps.append((units, pieces.astype(np.int32)))
            counts[units] = len(steps)
            positions = positions + self.sizes.take(pieces)
            active = np.flatnonzero((pieces := self.longest.take(positions)) != _NONE)
            units, positions, pieces, seeds = (
                values.take(active) for values in (units, positions, pieces, seeds)
            )

        offsets = ragged.counts_to_offsets(counts)
        path = np.empty(offsets[-1], np.int32)
        for step, (units, pieces) in enumerate(steps):
            path[step:][offsets.take(units)] = pieces
        return path, offsets
