"""Text scoring with a hashed maximum-entropy language model trained on the corpus with Spark.

Tokens are words, with ASCII letters lowercased, plus one end token per text. The most frequent
tokens get a dedicated slot in the class-factored softmax of `macroloom.llm.maxent`. The rest share
slots by suffix and prefix, and split a slot's probability in proportion to their counts. The weights
therefore have a fixed size, while the vocabulary stays a table that is joined and never collected.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each step, tasks run
gradient ascent on their own partition of the texts, and their updates are averaged. Each text is
used in exactly one step.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import named_columns
from macroloom.llm.arrays import (
    Ragged,
    bounded_slices,
    lookup_sorted,
    to_numpy_columns,
    lengths_to_offsets,
    run_offsets,
    splitmix64_mix,
    slices_by_size,
)
from macroloom.llm.frames import (
    DOCUMENT_HASH,
    group_round_robin,
    flat_map_batches,
    map_column_batches,
    unpack_row,
    packed_row_schema,
    checkpoint_to_parquet,
    apply_in_shards,
)
from macroloom.llm.maxent import N_SLOTS, BRANCHING_FACTOR, SlotModel
from macroloom.llm.words import SPACE, hash_byte_ranges

# A token's key is a 64-bit hash whose low bits encode its shared slot.
_SHARED_SLOTS = N_SLOTS // 2
_END_TOKEN_KEY = 0
_PSEUDO_COUNT = 0.5

# Lowercases ASCII letters and maps all ASCII whitespace to spaces.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_PAIR_HASHES = splitmix64_mix(np.arange(1 << 16, dtype=np.uint64)).astype(np.uint8)
# Sized so that the intermediate arrays for one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 1 << 17

# Updates are averaged per block of the weight table, at most _FAN_IN trainers at a time.
_N_WEIGHT_BLOCKS = 64
_FAN_IN = 128
_UPDATES_SCHEMA = "trainer int, block int, visits binary, change binary"


@dataclass(frozen=True)
class MaxEntSettings:
    """Training hyperparameters for the maximum-entropy model.

    The weights take ``2 ** (hash_bits + 7)`` bytes. Each task trains on about ``trainer_tokens``
    tokens.
    """

    hash_bits: int = 17
    mixing_steps: int = 3
    learning_rate: float = 0.25
    trainer_tokens: int = 3_000_000


@dataclass(frozen=True)
class _SlotMapping:
    """Token-to-slot lookup, holding the sorted keys of frequent tokens and their dedicated slots."""

    keys: np.ndarray
    slots: np.ndarray

    def of_keys(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys & (_SHARED_SLOTS - 1)).astype(np.int16)
        # A lookup on the low 16 bits filters out nearly all other tokens and yields one candidate.
        index_by_low_bits = np.full(1 << 16, -1, np.int16)
        index_by_low_bits[self.keys.astype(np.uint16)] = np.arange(len(self.keys))
        candidates = index_by_low_bits.take(keys.astype(np.uint16))
        hits = np.flatnonzero(candidates >= 0)
        candidates = candidates.take(hits)
        collisions = hits[self.keys.take(candidates) != keys.take(hits)]
        dedicated_slots = lookup_sorted(self.keys, self.slots, keys[collisions], -1)
        slots[hits] = self.slots.take(candidates)
        slots[collisions] = np.where(
            dedicated_slots < 0, keys[collisions] % _SHARED_SLOTS, dedicated_slots
        )
        return slots

    def of_texts(self, texts: pa.Array) -> pa.Array:
        keys, offsets = _hash_tokens(texts)
        return Ragged(self.of_keys(keys), offsets).to_binary()


@dataclass(frozen=True)
class _Scorer:
    """The fixed-size parts of the model, which can be shipped to every task."""

    slots: _SlotMapping
    slot_masses: np.ndarray
    context: SlotModel
    unigram_mass: float

    def score_shard(self, members: pa.Table, token_counts: pa.Table) -> pa.Table:
        vocab_arrays = to_numpy_columns(token_counts.sort_by("key"), "key", "n")
        texts = members["text"]
        scores = [
            self._score(texts[row_slice], *vocab_arrays)
            for row_slice in bounded_slices(texts)
        ]
        return pa.concat_tables(scores).add_column(0, "row", members["row"])

    def _score(
        self, texts: pa.ChunkedArray, vocab_keys: np.ndarray, vocab_counts: np.ndarray
    ) -> pa.Table:
        keys, (tokens, offsets) = _factorize_tokens(texts)
        # Look up the keys in sorted order for CPU cache locality in the large vocabulary table.
        order = np.argsort(keys)
        counts = np.empty_like(keys)
        counts[order] = lookup_sorted(vocab_keys, vocab_counts, keys[order], 0)
        slots = self.slots.of_keys(keys)
        smoothed_counts = counts + _PSEUDO_COUNT
        slot_log_probs = self.context.log10_probabilities(
            Ragged(slots[tokens], offsets)
        )
        within_slot_log_probs = np.log10(smoothed_counts / self.slot_masses[slots])
        unigram_log_probs = np.log10(smoothed_counts / self.unigram_mass)
        return pa.table(
            {
                "n_tokens": np.diff(offsets),
                "n_known": Ragged((counts > 0)[tokens], offsets)
                .sums()
                .astype(np.int64),
                "base_score": Ragged(unigram_log_probs[tokens], offsets).sums(),
                "score": Ragged(
                    slot_log_probs + within_slot_log_probs[tokens], offsets
                ).sums(),
            }
        )


@dataclass(frozen=True)
class MaxEntModel:
    """A fitted model. ``vocabulary`` has the ``key`` and count ``n`` of all ``n_tokens`` tokens."""

    vocabulary: DataFrame
    n_tokens: int
    scorer: _Scorer


def fit_language_model(
    docs: DataFrame, settings: MaxEntSettings = MaxEntSettings()
) -> MaxEntModel:
    """Build the vocabulary and train on every token. The result is independent of partitioning.

    A null text yields only the end token, duplicate rows are counted each time, and ``doc_id`` is
    only used to distribute the rows. Empty input gives a model that is uniform over slots.
    """
    texts_df = docs.selectExpr(
        f"{DOCUMENT_HASH} AS hash", "CAST(text AS string) AS text"
    )
    partial_counts_df = flat_map_batches(
        texts_df.select("text"), "text", _count_tokens, "key long, n long"
    )
    vocabulary_df = checkpoint_to_parquet(
        partial_counts_df.groupBy("key").agg(*named_columns(n="sum(n)")), "vocabulary"
    )
    top_tokens = (
        vocabulary_df.orderBy(F.desc("n"), "key")
        .limit(N_SLOTS - _SHARED_SLOTS)
        .toArrow()
    )
    slot_totals = (
        vocabulary_df.groupBy(F.pmod("key", F.lit(_SHARED_SLOTS)).alias("slot"))
        .agg(*named_columns(n="sum(n)", n_different="count(*)"))
        .toArrow()
    )
    keys, counts = to_numpy_columns(top_tokens, "key", "n")
    shared_slots, n_tokens, n_distinct = to_numpy_columns(
        slot_totals, "slot", "n", "n_different"
    )
    slot_mapping = _SlotMapping(np.sort(keys), _SHARED_SLOTS + np.argsort(keys))
    # Each shared slot reserves one pseudo-count for out-of-vocabulary words.
    masses = np.full(N_SLOTS, _PSEUDO_COUNT)
    masses[shared_slots] += n_tokens + _PSEUDO_COUNT * n_distinct
    np.subtract.at(masses, keys % _SHARED_SLOTS, counts + _PSEUDO_COUNT)
    masses[slot_mapping.of_keys(keys)] += counts

    total_tokens = int(n_tokens.sum())
    n_steps = settings.mixing_steps
    n_trainers = max(2, math.ceil(total_tokens / n_steps / settings.trainer_tokens))
    context_model = SlotModel.of_frequencies(masses, settings.hash_bits)
    for step in range(n_steps):
        step_df = texts_df.filter(f"hash % {n_steps} = {step}").select(
            "hash",
            F.expr(f"int(hash DIV {n_steps} % {n_trainers}) AS trainer"),
            map_column_batches("text", slot_mapping.of_texts, "binary").alias("slots"),
        )
        context_model = _run_parameter_mixing_step(
            context_model, step_df, n_trainers, settings.learning_rate
        )
    unigram_mass = total_tokens + _PSEUDO_COUNT * (int(n_distinct.sum()) + 1)
    return MaxEntModel(
        vocabulary_df,
        total_tokens,
        _Scorer(slot_mapping, masses, context_model, unigram_mass),
    )


def score_texts(
    docs: DataFrame, model: MaxEntModel, shard_bytes: int = 1 << 24
) -> DataFrame:
    """Drop ``text`` and add or replace ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the unigram
    baseline. Both use add-0.5 smoothing, including for unknown tokens. A null or empty text yields
    only the end token. Every row is scored, even if its id is null or duplicated.

    Tokens are deduplicated per shard before the vocabulary join, so even the most frequent word
    contributes only one row per shard.
    """
    scored_df = apply_in_shards(docs, shard_bytes, partial(_score_shards, model=model))
    return unpack_row(
        scored_df, docs.drop("text"), ["n_tokens", "n_known", "base_score", "score"]
    )


def _score_shards(sharded_df: DataFrame, model: MaxEntModel) -> DataFrame:
    scorer = model.scorer
    shards = group_round_robin(sharded_df, "shard")
    token_counts_df = shards.applyInArrow(
        _distinct_shard_keys, "shard int, key long"
    ).join(model.vocabulary, "key")
    return shards.cogroup(group_round_robin(token_counts_df, "shard")).applyInArrow(
        lambda members, token_counts: scorer.score_shard(members, token_counts),
        packed_row_schema(
            sharded_df, "n_tokens long, n_known long, base_score double, score double"
        ),
    )


def _hash_tokens(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Tokenize each text and return its token keys."""
    byte_lengths = Ragged.of_bytes(texts).lengths
    chunks = [
        _hash_tokens_in_chunk(texts[row_slice])
        for row_slice in slices_by_size(byte_lengths, _CHUNK_BYTES)
    ]
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    return Ragged(
        np.concatenate([chunk.values for chunk in chunks]), lengths_to_offsets(lengths)
    )


def _hash_tokens_in_chunk(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Hash each word and one trailing space in place, without copying words out of the buffer."""
    raw_bytes, text_offsets = Ragged.of_bytes(texts).ended_with(SPACE)
    data = np.frombuffer(raw_bytes.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    suffix_hash = _PAIR_HASHES.take(byte_pairs.take(np.maximum(starts, ends - 2)))
    prefix_hash = _PAIR_HASHES.take(byte_pairs.take(starts))
    slot = (suffix_hash & (_SHARED_SLOTS // BRANCHING_FACTOR - 1)) * np.uint16(
        BRANCHING_FACTOR
    ) + (prefix_hash & (BRANCHING_FACTOR - 1))
    keys = (
        hash_byte_ranges(data, starts, ends - starts + 1) * _SHARED_SLOTS + slot
    ).view(np.int64)
    return Ragged(keys, np.searchsorted(starts, text_offsets)).ended_with(
        _END_TOKEN_KEY
    )


def _factorize_tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct token keys, and each text's tokens as indices into them."""
    keys, offsets = _hash_tokens(texts)
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), Ragged(
        encoded.indices.to_numpy().astype(np.intp), offsets
    )


def _count_unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    runs = run_offsets(keys)
    return keys[runs[:-1]], np.diff(runs)


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        list(_count_unique_keys(_hash_tokens(batch["text"]).values)), ["key", "n"]
    )


def _distinct_shard_keys(members: pa.Table) -> pa.Table:
    texts = members["text"]
    keys_per_slice = [
        _count_unique_keys(_hash_tokens(texts[row_slice]).values)[0]
        for row_slice in bounded_slices(texts)
    ]
    keys, _ = _count_unique_keys(np.concatenate(keys_per_slice))
    return pa.table({"shard": pa.repeat(members["shard"][0], len(keys)), "key": keys})


def _run_parameter_mixing_step(
    model: SlotModel, step_df: DataFrame, n_trainers: int, learning_rate: float
) -> SlotModel:
    """Train in parallel from ``model`` and average the updates with a bounded fan-in tree reduce."""
    trainers = group_round_robin(step_df, "trainer")
    updates_df = trainers.applyInArrow(
        lambda texts: _train_local_model(model, texts, learning_rate), _UPDATES_SCHEMA
    )
    n_remaining = n_trainers
    while n_remaining > 1:
        grouped_df = updates_df.withColumn(
            "team", F.expr(f"int(trainer DIV {_FAN_IN})")
        )
        updates_df = grouped_df.groupBy("team", "block").applyInArrow(
            _average_updates, _UPDATES_SCHEMA
        )
        n_remaining = math.ceil(n_remaining / _FAN_IN)
    averaged_updates = updates_df.toArrow().sort_by("block")
    if not len(averaged_updates):
        return model
    visits, change = _deserialize_updates(averaged_updates)
    return SlotModel(
        model.biases,
        model.weights + change.reshape(-1, BRANCHING_FACTOR),
        model.visits + visits.ravel() / n_trainers,
    )


def _train_local_model(
    model: SlotModel, texts: pa.Table, learning_rate: float
) -> pa.Table:
    data, byte_offsets = Ragged.of_bytes(texts.sort_by("hash")["slots"])
    local_model = model.trained_on(
        Ragged(data.view(np.int16), byte_offsets // 2), learning_rate
    )
    return _serialize_updates(
        texts["trainer"][0],
        np.arange(_N_WEIGHT_BLOCKS, dtype=np.int32),
        local_model.visits - model.visits,
        local_model.weights - model.weights,
    )


def _average_updates(changes: pa.Table) -> pa.Table:
    """Average the trainers' updates to each weight row, weighted by their visit counts."""
    visits, change = _deserialize_updates(changes.sort_by("trainer"))
    total_visits = visits.sum(axis=0)
    mean_change = np.einsum("tr,trw->rw", visits / np.maximum(total_visits, 1), change)
    return _serialize_updates(
        changes["team"][0], changes["block"][:1].to_numpy(), total_visits, mean_change
    )


def _serialize_updates(
    trainer: pa.Scalar, blocks: np.ndarray, visits: np.ndarray, change: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "trainer": pa.repeat(trainer, len(blocks)),
            "block": blocks,
            "visits": [part.tobytes() for part in np.split(visits, len(blocks))],
            "change": [
                part.tobytes()
                for part in np.split(change.astype(np.float16), len(blocks))
            ],
        }
    )


def _deserialize_updates(changes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    visits = Ragged.of_bytes(changes["visits"]).values.view(np.float32)
    change = (
        Ragged.of_bytes(changes["change"]).values.view(np.float16).astype(np.float32)
    )
    return visits.reshape(len(changes), -1), change.reshape(
        len(changes), -1, BRANCHING_FACTOR
    )
