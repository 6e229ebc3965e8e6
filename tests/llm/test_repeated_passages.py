"""Test substring deduplication against a brute-force set of all word windows."""

import random

import pyarrow.parquet as pq
import pytest

from macroloom.llm.queries import substring_dedup
from macroloom.llm.queries_sql import WORDS_OUTSIDE_REPEATS
from macroloom.llm.repeated_passages import PassageSettings, remove_repeated_passages
from tests.helpers import assert_matches_sql, get_executed_plan
from tests.llm.brute_force import kept_words, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    add_conflicting_columns,
)


def assert_equals_brute_force(spark, texts, settings=PassageSettings()):
    rows = collect_records(
        remove_repeated_passages(make_documents_df(spark, texts), settings)
    )
    expected = kept_words(enumerate(texts), settings.window)
    assert [split_words(row["text"]) for row in rows] == list(expected.values())
    assert [row["n_words"] for row in rows] == [
        len(split_words(text)) for text in texts
    ]
    assert [row["n_words"] - row["n_removed"] for row in rows] == list(
        map(len, expected.values())
    )


def test_substring_dedup_matches_sql(spark, sample_dir):
    assert_matches_sql(
        substring_dedup(spark, sample_dir), sample_dir, WORDS_OUTSIDE_REPEATS
    )


def test_substring_dedup_matches_sql_on_edge_cases(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{text} {generate_text(0, 20)} \n{text}" for text in EDGE_CASE_TEXTS),
    ]
    pq.write_table(
        make_documents_df(spark, texts).toArrow(), tmp_path / "documents.parquet"
    )
    assert_matches_sql(
        substring_dedup(spark, str(tmp_path)), str(tmp_path), WORDS_OUTSIDE_REPEATS
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(1, 900), (5, 300), (7, 900), (7, 1 << 20)]
)
def test_overlapping_repeats_match_brute_force_across_shard_sizes(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "b", "ab"], k=rng.randint(0, 40)))
        for _ in range(150)
    ]
    assert_equals_brute_force(
        spark, texts + EDGE_CASE_TEXTS * 2, PassageSettings(window, shard_bytes)
    )


def test_handles_long_texts_long_words_and_heavy_repetition(spark):
    long_text = generate_text(1, 250_000)
    long_words = " ".join(f"{n}{'x' * 30_000}" for n in range(21))
    texts = [
        long_text,
        f"new {long_text}",
        "la " * 50_000,
        long_words,
        long_words[:-1],
        f"{long_words} more",
        long_words[:-30_003],
    ]
    assert_equals_brute_force(spark, texts)


def test_preserves_whitespace_outside_removed_passages(spark):
    passage = generate_text(2, 25)
    texts = [
        f"{passage}\n",
        f" Title\n\n{passage} The\tend\n",
        f"Only this\n{passage}\n",
        None,
    ]
    rows = collect_records(remove_repeated_passages(make_documents_df(spark, texts)))
    assert [row["text"] for row in rows] == [
        texts[0],
        " Title\n\nThe\tend\n",
        "Only this",
        None,
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = make_documents_df(spark, [generate_text(3, 30)] * 4, ids=[-5, -5, 9, None])
    rows = collect_records(remove_repeated_passages(docs))
    assert [row["n_removed"] for row in rows] == [0, 0, 30, 30]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = add_conflicting_columns(make_documents_df(spark, ["a b"]))
    (before,), (after,) = collect_records(docs), collect_records(
        remove_repeated_passages(docs)
    )
    assert after == before | {"n_words": 2, "n_removed": 0}
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_scans_documents_once(spark, sample_dir, capsys):
    assert (
        get_executed_plan(substring_dedup(spark, sample_dir), capsys).count("FileScan")
        == 1
    )
