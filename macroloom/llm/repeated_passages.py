"""Substring deduplication with sharded Aho-Corasick automata.

Documents are partitioned once into small shards. Each shard builds its own automaton from only the
duplicate passages that can occur in it, so the work scales linearly with the corpus:

1. Each window gets an anchor: its minimizer, or smallest n-gram hash. Identical windows share an
   anchor and adjacent windows usually do too, so few rows are needed to identify the windows that
   may recur in other shards.
2. Those candidate windows are counted by fingerprint to confirm the duplicates and locate the first
   occurrence of each.
3. The text is read from that first occurrence, merging windows that always co-occur into a passage.
4. Each document is scanned with its shard's automaton to find every occurrence.

A shard emits each distinct anchor or window only once, so a passage that appears in most documents
does not create a hot key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from macroloom.llm.arrays import (
    Ragged,
    to_numpy_columns,
    offsets_to_row_indices,
    run_offsets,
    splitmix64_mix,
    slices_by_size,
)
from macroloom.llm.frames import unpack_row, packed_row_schema, apply_in_shards
from macroloom.llm.words import Words, is_non_whitespace

_WHITESPACE = b" \t\n\v\f\r"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# An automaton uses about 60 bytes of memory per byte of passage text.
_AUTOMATON_BYTES = 1 << 20
_PASSAGE_WINDOWS = 128
# The automaton is freed recursively, so cap the key length for passages with very long words.
_KEY_BYTES = 1 << 13


@dataclass(frozen=True)
class PassageSettings:
    """``window`` is the minimum duplicate length in words. ``shard_bytes`` does not affect results."""

    window: int = 20
    shard_bytes: int = 1 << 21


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same
    document. All windows are evaluated against the original input. Each word is removed with its
    trailing whitespace, and the rest of the text is unchanged. All rows are returned, with
    ``n_words`` and ``n_removed`` added, replacing any existing columns of those names.

    Null text stays null and has zero words. Null ids sort last. Duplicate rows are treated as one
    document and get the same result, and different texts with the same id are ordered by hash.
    Text is only removed on a byte-for-byte match; a 64-bit fingerprint collision could at worst
    leave a duplicate window in place.
    """
    deduplicated_df = apply_in_shards(
        docs, settings.shard_bytes, partial(_deduplicate_shards, window=settings.window)
    )
    return unpack_row(deduplicated_df, docs, ["text", "n_words", "n_removed"])


def _deduplicate_shards(sharded_df: DataFrame, window: int) -> DataFrame:
    shards = sharded_df.groupBy("shard")

    def cogroup_with_shards(
        df: DataFrame, func: Callable, schema: str | StructType
    ) -> DataFrame:
        return shards.cogroup(df.groupBy("shard")).applyInArrow(
            lambda members, other: func(_Shard(members, window), other), schema
        )

    shared_anchors = (
        shards.applyInArrow(
            lambda table: _Shard(table, window).anchors(), "shard int, anchor long"
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY anchor) AS n_shards")
        .filter("n_shards > 1")
        .drop("n_shards")
    )
    candidates = cogroup_with_shards(
        shared_anchors,
        _Shard.candidates,
        "fingerprint long, place int, id long, reader int, repeats boolean, continues boolean",
    )
    over_clause = "OVER (PARTITION BY fingerprint ORDER BY id, reader, place ROWS UNBOUNDED PRECEDING)"
    duplicates = (
        candidates.selectExpr(
            "*",
            f"first(reader) {over_clause} AS shard",
            f"first(place) {over_clause} AS origin",
        )
        .filter("repeats OR reader != shard")
        .select("shard", "origin", "reader", "place", "continues")
    )
    passages = cogroup_with_shards(
        duplicates, _Shard.passages, "shard int, wording binary, spared int"
    )
    schema = packed_row_schema(sharded_df, "text string, n_words long, n_removed long")
    return cogroup_with_shards(passages, _Shard.cleaned, schema)


class _Shard:
    """The tokenized documents of one shard, with word positions that are the same in every step.

    A window's position (the ``place`` column) is the index of its first word.
    """

    def __init__(self, members: pa.Table, window: int):
        self._window = window
        self._number = members["shard"][0]
        self._members = members.sort_by([("id", "ascending"), ("hash", "ascending")])
        self._copies = run_offsets(*to_numpy_columns(self._members, "id", "hash"))
        self._documents = self._members.select(["id", "text"]).take(self._copies[:-1])
        self._words = Words.of(self._documents["text"])

    def anchors(self) -> pa.Table:
        """Return the distinct anchors of the shard's windows."""
        anchors = np.sort(self._anchors(self._words.hashes())[self._window_places()])
        anchors = anchors[run_offsets(anchors)[:-1]]
        return pa.table(
            {"shard": pa.repeat(self._number, len(anchors)), "anchor": anchors}
        )

    def candidates(self, shared_anchors: pa.Table) -> pa.Table:
        """Return the first position of each window that repeats locally or has a shared anchor.

        ``continues`` is true if a window and its predecessor only occur together in this shard.
        """
        hashes = self._words.hashes()
        positions = self._window_places()
        fingerprints = _hash_ngrams(hashes, self._window)[positions]
        unique_fingerprints, window_ids, counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        first_idx = np.full(len(unique_fingerprints), len(positions))
        np.minimum.at(first_idx, window_ids, np.arange(len(positions)))
        doc_idx = offsets_to_row_indices(self._words.offsets)[positions]
        prev_ids = np.where(
            np.diff(doc_idx, prepend=-1) == 0, np.roll(window_ids, 1), -1
        )
        is_continuation = (prev_ids[first_idx] >= 0) & (
            counts[prev_ids[first_idx]] == counts
        )
        is_continuation[window_ids[prev_ids != prev_ids[first_idx][window_ids]]] = False
        positions = positions[first_idx]
        is_shared = pc.is_in(self._anchors(hashes)[positions], shared_anchors["anchor"])
        windows = {
            "fingerprint": unique_fingerprints,
            "place": positions.astype(np.int32),
            "id": self._documents["id"].to_numpy()[doc_idx[first_idx]],
            "reader": pa.repeat(self._number, len(positions)),
            "repeats": counts > 1,
            "continues": is_continuation,
        }
        # Sort by position so that every column except the fingerprint compresses well.
        return pa.table(windows).filter(pc.or_(is_shared, counts > 1)).sort_by("place")

    def passages(self, duplicates: pa.Table) -> pa.Table:
        """Emit the text of windows that first occur here to each shard that contains a duplicate.

        ``spared`` is the position of the first occurrence if the target is this shard, else -1.
        """
        duplicates = duplicates.sort_by(
            [("reader", "ascending"), ("place", "ascending")]
        )
        target_shard, position, source_pos, is_continuation = to_numpy_columns(
            duplicates, "reader", "place", "origin", "continues"
        )
        row_idx = np.arange(len(position))
        runs = run_offsets(
            target_shard,
            position - row_idx,
            source_pos - row_idx,
            np.cumsum(~is_continuation),
            position // _PASSAGE_WINDOWS,
        )
        target_shard = target_shard[runs[:-1]]
        source_pos = source_pos[runs[:-1]]
        data, word_offsets = self._words.spelled
        spans = zip(
            word_offsets[source_pos],
            word_offsets[source_pos + np.diff(runs) + self._window - 1],
            strict=True,
        )
        patterns = pa.array(
            [data[start:end].tobytes() for start, end in spans], pa.binary()
        )
        keep_positions = np.where(target_shard == self._number.as_py(), source_pos, -1)
        return pa.table(
            {"shard": target_shard, "wording": patterns, "spared": keep_positions}
        )

    def cleaned(self, passages: pa.Table) -> pa.Table:
        """Return the shard's rows with all but the first occurrence of each passage removed."""
        patterns, keep_positions = to_numpy_columns(passages, "wording", "spared")
        data, word_offsets = self._words.spelled
        words_remaining = self._words.remaining()
        sizes = np.fromiter(map(len, patterns), np.int64, len(patterns))
        match_ends = np.zeros(len(words_remaining), np.int64)
        for batch in slices_by_size(sizes, _AUTOMATON_BYTES):
            pattern_idx, byte_starts = _find_occurrences(
                patterns[batch], data.tobytes()
            )
            start_pos = np.searchsorted(word_offsets, byte_starts)
            stop = np.searchsorted(
                word_offsets, byte_starts + sizes[batch][pattern_idx]
            )
            is_duplicate = (start_pos != keep_positions[batch][pattern_idx]) & (
                stop - start_pos <= words_remaining[start_pos]
            )
            np.maximum.at(match_ends, start_pos[is_duplicate], stop[is_duplicate])
        remove_mask = Ragged(
            np.maximum.accumulate(match_ends) > np.arange(len(match_ends)),
            self._words.offsets,
        )
        n_removed = remove_mask.sums().astype(np.int64)
        texts = self._documents["text"].cast(pa.binary()).to_pylist()
        for doc_idx in np.flatnonzero(n_removed):
            start, stop = remove_mask.offsets[doc_idx : doc_idx + 2]
            texts[doc_idx] = _remove_words(
                texts[doc_idx], remove_mask.values[start:stop]
            )
        results = {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": remove_mask.lengths,
            "n_removed": n_removed,
        }
        row_results = pa.table(results).take(offsets_to_row_indices(self._copies))
        return row_results.add_column(0, "row", self._members["row"])

    def _window_places(self) -> np.ndarray:
        return np.flatnonzero(self._words.remaining() >= self._window)

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum n-gram hash within the window starting at each position."""
        ngram_size = max(1, self._window * 2 // 5)
        ngram_hashes = _hash_ngrams(hashes, ngram_size)
        min_hashes = ngram_hashes.copy()
        for shift in range(1, self._window - ngram_size + 1):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        return min_hashes


def _hash_ngrams(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Return a rolling hash of the ``n_words`` words starting at each position."""
    rolling_hashes = hashes.copy()
    for shift in range(1, n_words):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes[:-shift] += hashes[shift:]
    return splitmix64_mix(rolling_hashes).view(np.int64)


def _find_occurrences(
    patterns: np.ndarray, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern index and starting byte offset of every match in ``text``.

    In both inputs, every word must be followed by exactly one space.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    indices_by_key: dict[bytes, list[int]] = {}
    for index, pattern in enumerate(patterns):
        indices_by_key.setdefault(pattern[:_KEY_BYTES], []).append(index)
    for key, indices in indices_by_key.items():
        automaton.add_word(" " + key.decode("latin-1"), indices[0])
    automaton.make_automaton()
    matches = automaton.iter(" " + text.decode("latin-1"))
    ends, pattern_idx = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    key_sizes = np.array([min(len(pattern), _KEY_BYTES) for pattern in patterns])[
        pattern_idx
    ]
    starts = ends - key_sizes
    is_full_match = key_sizes < _KEY_BYTES
    verified_matches = [
        (index, start)
        for start in starts[~is_full_match]
        for index in indices_by_key[text[start : start + _KEY_BYTES]]
        if text.startswith(patterns[index], start)
    ]
    verified_idx, verified_starts = (
        np.array(verified_matches, np.int64).reshape(-1, 2).T
    )
    return np.append(pattern_idx[is_full_match], verified_idx), np.append(
        starts[is_full_match], verified_starts
    )


def _remove_words(text: bytes, remove_mask: np.ndarray) -> bytes:
    data = np.frombuffer(text, np.uint8)
    word_numbers = np.cumsum(
        np.diff(is_non_whitespace(data).view(np.int8), prepend=np.int8(0)) > 0
    )
    cleaned_text = data[~np.append(False, remove_mask)[word_numbers]].tobytes()
    return cleaned_text.rstrip(_WHITESPACE) if remove_mask[-1] else cleaned_text
