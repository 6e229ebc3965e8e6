"""Vectorized SentencePiece BPE encoding and decoding over flat arrays.

The symbols of all uncached words in a batch are stored in one array, with a parallel array of each
symbol's candidate merge with the next. Each round finds every word's best rank, applies the
leftmost merges of that rank to all words at once, and compacts the arrays. Finished words are
removed, and rounds continue until no mergeable pair remains.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from macroloom.llm.arrays import (
    Ragged,
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions_in_rows,
    run_offsets,
)
from macroloom.llm.frames import map_column_batches, sanitize_text, with_struct_fields
from macroloom.llm.piece_model import CONTROL, SPACE_MARK, UNKNOWN, PieceModel
from macroloom.llm.words import SPACE, WordCache

# A merge is packed into one integer: rank in the high bits, merged piece id in the low bits.
_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1
_LONG_WORD_THRESHOLD = 64

# Neither byte is valid in UTF-8. The first is a sentinel for control pieces until validation.
_CONTROL_BYTE, _OTHER_BROKEN_BYTE = 0xFF, 0xFE
_INVALID_BYTE_REPLACEMENTS = {
    0xDC00 + byte: "\N{REPLACEMENT CHARACTER}" for byte in range(0x80, _CONTROL_BYTE)
}
_INVALID_BYTE_REPLACEMENTS[0xDC00 + _CONTROL_BYTE] = ""


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``: the sentencepiece library's ids for ``text``, without BOS or EOS ids.

    Null or empty text yields no ids, and merges with equal scores apply left to right. Rows are
    encoded independently, without a shuffle. All input columns are kept, but an existing
    ``token_ids`` is replaced.
    """
    return docs.withColumn(
        "token_ids",
        map_column_batches(sanitize_text(), PieceEncoder(model), "array<int>"),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing one.

    A null list decodes to an empty string. Null and out-of-range ids decode as the unknown piece.
    """
    return df.withColumn(
        "decoded", map_column_batches("token_ids", PieceDecoder(model), "string")
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply `encode_pieces` then `decode_pieces`, in one Python worker per task instead of two."""
    encode = PieceEncoder(model)
    decode = PieceDecoder(model)
    field_names = ["token_ids", "decoded"]

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], field_names)

    result = map_column_batches(
        sanitize_text(), encode_and_decode, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, result, field_names)


class PieceEncoder:
    """Encodes an Arrow array of strings into an array of token id lists."""

    def __init__(self, model: PieceModel):
        piece_ids = model.ordinary_ids()
        _, ranks = np.unique(np.negative(model.scores), return_inverse=True)
        merge_rules = [
            (piece_ids[text[:split]], piece_ids[text[split:]], merged_id)
            for text, merged_id in piece_ids.items()
            for split in range(1, len(text))
            if text[:split] in piece_ids and text[split:] in piece_ids
        ]
        left_ids, right_ids, merged_ids = np.array(sorted(merge_rules)).T
        self._pairs = left_ids << _ID_BITS | right_ids
        self._merges = ranks[merged_ids] << _ID_BITS | merged_ids
        self._no_rank = int(ranks.max()) + 1
        id_by_code_point = {
            ord(text): id_ for text, id_ in piece_ids.items() if len(text) == 1
        }
        self._character_ids = np.full(max(id_by_code_point) + 2, -1, np.int32)
        self._character_ids[list(id_by_code_point)] = list(id_by_code_point.values())
        self._neighbours = np.unique(
            [
                piece_ids[a] << _ID_BITS | piece_ids[b]
                for text in piece_ids
                for a, b in pairwise(text)
            ]
        )
        byte_values = model.byte_values()
        self._byte_ids = np.array(sorted(byte_values, key=byte_values.get))
        self._space_run = self._space_period(piece_ids, ranks)
        self._prefix = " " if model.adds_leading_space else ""
        self._cache = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.string())
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        text_bytes = Ragged.of_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        return self._cache.encode(text_bytes, self._word_starts(text_bytes)).to_lists()

    def _word_starts(self, texts: Ragged) -> np.ndarray:
        """Return the start of each run of spaces, splitting long runs at piece boundaries."""
        spaces = np.flatnonzero(texts.values == SPACE)
        row_indices = offsets_to_row_indices(np.searchsorted(spaces, texts.offsets))
        run_positions = positions_in_rows(
            run_offsets(spaces - np.arange(len(spaces)), row_indices)
        )
        return spaces[
            (run_positions % self._space_run if self._space_run else run_positions) == 0
        ]

    def _encode_words(self, words: Ragged) -> Ragged:
        symbols = self._symbols(words)
        # Split long words at character bigrams that occur in no piece, as no merge can span them.
        positions = (
            np.flatnonzero(
                np.repeat(symbols.lengths > _LONG_WORD_THRESHOLD, symbols.lengths)[1:]
            )
            + 1
        )
        bigrams = symbols.values[positions - 1] << _ID_BITS | symbols.values[positions]
        segment_offsets = np.union1d(
            symbols.offsets, positions[~np.isin(bigrams, self._neighbours)]
        )
        merged = self._merged(Ragged(symbols.values, segment_offsets))
        return merged.regrouped(np.searchsorted(segment_offsets, symbols.offsets))

    def _symbols(self, words: Ragged) -> Ragged:
        """Map each character to its id, falling back to byte ids if it is out of vocabulary."""
        is_char_start = words.values & 0xC0 != 0x80
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        ids = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_char_start) - 1
        ]
        keep_mask = is_char_start | (ids < 0)
        symbols = np.where(ids < 0, self._byte_ids[words.values], ids)
        return Ragged(symbols[keep_mask], lengths_to_offsets(keep_mask)[words.offsets])

    def _merged(self, words: Ragged) -> Ragged:
        symbols = words.values.copy()
        word_indices = offsets_to_row_indices(words.offsets)
        merges = self._merges_at(np.arange(len(symbols)), symbols, word_indices)
        final_symbols, final_word_indices = [], []
        while len(symbols):
            offsets = run_offsets(word_indices)
            ranks = merges >> _ID_BITS
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = best_ranks < self._no_rank
            final_symbols.append(symbols[~is_active])
            final_word_indices.append(word_indices[~is_active])
            positions = self._leftmost(
                np.flatnonzero(is_active & (ranks == best_ranks)),
                symbols,
                merges,
                word_indices,
            )
            symbols[positions] = merges[positions] & _ID_MASK
            is_active[positions + 1] = False
            merges[positions] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_indices = word_indices[active]
            merges = merges[active]
            positions = np.flatnonzero(merges < 0)
            changed = np.concatenate([positions, positions[positions > 0] - 1])
            merges[changed] = self._merges_at(changed, symbols, word_indices)
        word_indices = np.concatenate(final_word_indices)
        ids = np.concatenate(final_symbols)[np.argsort(word_indices, kind="stable")]
        return Ragged(
            ids.astype(np.int32), lengths_to_offsets(np.bincount(word_indices))
        )

    def _leftmost(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        merges: np.ndarray,
        word_indices: np.ndarray,
    ) -> np.ndarray:
        """Select the best-ranked merges that left-to-right BPE is guaranteed to apply in each word.

        The selected merges don't overlap, and they end with the first one that enables a merge of
        equal or better rank.
        """
        positions = positions[
            positions_in_rows(run_offsets(positions - np.arange(len(positions)))) & 1
            == 0
        ]
        non_last = np.flatnonzero(
            word_indices[positions[:-1]] == word_indices[positions[1:]]
        )
        starts = positions[non_last]
        merged_ids = merges[starts] & _ID_MASK
        prev_ids = np.where(
            np.diff(starts, prepend=-3) == 2,
            np.roll(merged_ids, 1),
            symbols[starts - 1],
        )
        enabled_merges = np.minimum(
            self._merges_of(prev_ids, merged_ids),
            self._merges_of(merged_ids, symbols[starts + 2]),
        )
        ends_round = np.zeros(len(positions), bool)
        ends_round[non_last] = enabled_merges >> _ID_BITS <= merges[starts] >> _ID_BITS
        n_ends_before = lengths_to_offsets(ends_round)
        offsets = run_offsets(word_indices[positions])
        return positions[
            n_ends_before[:-1]
            == np.repeat(n_ends_before[offsets[:-1]], np.diff(offsets))
        ]

    def _merges_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        is_last = (next_positions == positions) | (
            word_indices[next_positions] != word_indices[positions]
        )
        return self._merges_of(
            symbols[positions], np.where(is_last, -1, symbols[next_positions])
        )

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << _ID_BITS | right
        return lookup_sorted(
            self._pairs, self._merges, pairs, self._no_rank << _ID_BITS
        )

    def _space_period(self, piece_ids: dict[str, int], ranks: np.ndarray) -> int:
        """Return the piece length that every run of spaces splits into from the left, or 0 if none.

        Spaces merge one per round, so splitting long runs up front saves rounds. This is only valid
        if space merges have the lowest priority.
        """
        space_pieces = [text for text in piece_ids if text.startswith("  ")]
        if not space_pieces or any(
            piece.strip(" ") or ranks[piece_ids[piece]] < ranks.max()
            for piece in space_pieces
        ):
            return 0
        period = len(max(space_pieces))
        offsets = lengths_to_offsets(range(1, 2 * period + 1))
        encoded_runs = self._merged(
            Ragged(np.full(offsets[-1], piece_ids[" "]), offsets)
        )
        first_ids = encoded_runs.values[encoded_runs.offsets[period - 1 : -1]]
        return period if np.all(first_ids == piece_ids[max(space_pieces)]) else 0


class PieceDecoder:
    """Decodes an Arrow array of token id lists into an array of strings."""

    def __init__(self, model: PieceModel):
        special_surfaces = {
            UNKNOWN: model.unknown_surface,
            CONTROL: bytes([_CONTROL_BYTE]),
        }
        pieces = list(zip(model.texts, model.kinds, strict=True))
        surfaces = [special_surfaces.get(kind, text.encode()) for text, kind in pieces]
        for id_, value in model.byte_values().items():
            surfaces[id_] = bytes([min(value, _OTHER_BROKEN_BYTE)])
        # Strip the leading space added during encoding from a text's first visible piece.
        initial_surfaces = [
            (
                surface[1:]
                if model.adds_leading_space and text.startswith(" ")
                else surface
            )
            for surface, text in zip(surfaces, model.texts, strict=True)
        ]
        self._surfaces = Ragged.of_bytes(pa.array(surfaces + initial_surfaces))
        self._is_visible = np.array(model.kinds) != CONTROL
        self._unknown_id = model.kinds.index(UNKNOWN)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        texts = self._surfaces.take(ids).regrouped(offsets).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
            )
