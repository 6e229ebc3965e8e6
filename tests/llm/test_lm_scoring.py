"""Test the maximum-entropy model's token counts, normalization and held-out likelihood."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from macroloom.llm import lm_scoring, maxent, queries
from macroloom.llm.arrays import Ragged
from macroloom.llm.lm_scoring import MaxEntSettings, fit_language_model, score_texts
from macroloom.llm.maxent import N_SLOTS, SlotModel
from macroloom.llm.words import Words
from tests.llm.brute_force import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    read_sample_texts,
    add_conflicting_columns,
)

SMALL_SETTINGS = MaxEntSettings(hash_bits=14, mixing_steps=2, trainer_tokens=4000)


def assert_counts_are_exact(rows, training_texts, texts):
    for row, expected in zip(rows, unigram_scores(training_texts, texts), strict=True):
        assert (row["n_tokens"], row["n_known"]) == expected[:2]
        assert row["base_score"] == pytest.approx(expected[2], rel=1e-9)
        assert -math.inf < row["score"] < 0


def bracketed(seed, shift=0):
    """Generate open/close pairs two positions apart, which only skip-grams capture directly."""
    rng = random.Random(seed)
    bracket_types = rng.choices(range(5), k=30)
    return " ".join(
        f"open{k} w{rng.randrange(200)} close{(k + shift) % 5}" for k in bracket_types
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = read_sample_texts(sample_dir)
    rows = collect_records(queries.lm_scoring(spark, sample_dir))
    training_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    assert_counts_are_exact(
        rows, training_texts, [text for _, text in sorted(texts.items())]
    )
    n_train_tokens = sum(row["n_tokens"] for row in rows if not row["held_out"])
    assert {row["train_tokens"] for row in rows} == {n_train_tokens}
    held_out = [row for row in rows if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.15


def test_conditional_slot_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    slots = rng.zipf(1.3, 20_000) % N_SLOTS
    model = SlotModel.of_frequencies(np.bincount(slots, minlength=N_SLOTS) + 0.5, 12)
    model = model.trained_on(Ragged(slots, np.array([0, 5, len(slots)])), 0.25)
    sequences = np.column_stack([np.tile([3, 1, 2], (N_SLOTS, 1)), np.arange(N_SLOTS)])
    log_probs = model.log10_probabilities(
        Ragged(sequences.ravel(), np.arange(N_SLOTS + 1) * 4)
    )
    assert np.sum(10 ** log_probs[3::4]) == pytest.approx(1, abs=1e-5)


def test_learns_skip_grams_regardless_of_partitioning_and_fan_in(spark, monkeypatch):
    docs = make_documents_df(spark, list(map(bracketed, range(300))))
    held_out_docs = make_documents_df(spark, [bracketed(999), bracketed(999, shift=1)])
    matched, mismatched = collect_records(
        score_texts(held_out_docs, fit_language_model(docs, SMALL_SETTINGS))
    )
    assert matched["score"] > matched["base_score"] + 30
    assert matched["score"] > mismatched["score"] + 15

    monkeypatch.setattr(lm_scoring, "_FAN_IN", 2)
    rescored, _ = collect_records(
        score_texts(
            held_out_docs, fit_language_model(docs.repartition(5), SMALL_SETTINGS)
        )
    )
    assert rescored["score"] == pytest.approx(matched["score"], rel=1e-3)


def test_scores_edge_case_duplicate_and_long_texts_with_conflicting_columns(spark):
    training_texts = [*EDGE_CASE_TEXTS, "one", "one", "la " * 20_000]
    texts = [
        *training_texts,
        "ONE Àé never seen",
        generate_text(1, 400_000),
        "x" * 100_000,
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, training_texts, ids=[None, 1] * 7)
    )
    model = fit_language_model(docs, SMALL_SETTINGS)
    rows = collect_records(
        score_texts(
            add_conflicting_columns(make_documents_df(spark, texts)), model, 1 << 18
        )
    )
    assert_counts_are_exact(rows, training_texts, texts)
    assert {row["shard"] for row in rows} == {"mine"}


def test_model_fit_on_empty_input_is_uniform(spark):
    model = fit_language_model(make_documents_df(spark, []), SMALL_SETTINGS)
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    (row,) = collect_records(score_texts(make_documents_df(spark, ["word"]), model))
    assert (model.n_tokens, row["n_known"], row["base_score"]) == (0, 0, 0)
    assert row["score"] == pytest.approx(-2 * math.log10(N_SLOTS))


def test_scatter_add_accumulates_updates_for_duplicate_indices():
    rng = np.random.default_rng(0)
    table, updates = (
        rng.integers(-9, 9, (n, maxent.BRANCHING_FACTOR)).astype("f4")
        for n in (900, 2000)
    )
    indices = rng.zipf(1.2, len(updates)) % len(table)
    expected = table.copy()
    np.add.at(expected, indices, updates)
    maxent._scatter_add_rows(
        table, indices, updates, np.empty_like(updates), np.empty(900, np.int16)
    )
    assert np.array_equal(table, expected)


def test_in_place_token_hashes_match_split_word_hashes():
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 60_000),
            "A\tb\vCD\r\n",
            None,
            "Long" * 40,
            "Àé Z",
        ]
    )
    words = Words.of(texts, lower=True)
    keys = lm_scoring._hash_tokens(texts)
    expected = Ragged(words.hashes() << 9, words.offsets).ended_with(0)
    assert np.array_equal(keys.offsets, expected.offsets)
    assert np.array_equal(keys.values.view(np.uint64) >> 9 << 9, expected.values)


def test_tokens_with_colliding_low_bits_map_to_distinct_slots():
    vocab_keys = np.array([7 - (1 << 20), 7, 7 + (1 << 20)])
    mapping = lm_scoring._SlotMapping(vocab_keys, np.array([600, 601, 602]))
    assert mapping.of_keys(np.array([*vocab_keys, 7 + (2 << 20), -1])).tolist() == [
        600,
        601,
        602,
        7,
        511,
    ]
