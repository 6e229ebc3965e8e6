"""Test skewed tables where copies of one row, including its ID, make up a third of all rows."""

from collections import Counter

import pytest

from macroloom.llm.frames import apply_in_shards
from macroloom.llm.lm_scoring import MaxEntSettings, fit_language_model, score_texts
from macroloom.llm.packing import PackingSettings, pack_pieces
from macroloom.llm.repeated_passages import PassageSettings, remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    collect_records,
    add_conflicting_columns,
)

SMALL_SHARD_SIZE = 2000


@pytest.fixture(scope="module")
def crowded(spark):
    """Skewed corpus whose duplicated document shares passages with an earlier and a later one."""
    duplicate_text = f"{generate_text(3, 30)} {generate_text(1000, 30)}"
    texts = [*(generate_text(seed, 30) for seed in range(100)), generate_text(1000, 30)]
    ids = [*range(100), 999, *[500] * 100, *[None] * 99]
    docs = make_documents_df(spark, texts + [duplicate_text] * 100 + [None] * 99, ids)
    return add_conflicting_columns(docs).selectExpr("*", "'mine' AS number")


def test_duplicate_rows_are_spread_across_shards(crowded):
    def count_rows_per_shard(sharded_df):
        return sharded_df.selectExpr(
            "row", "count(*) OVER (PARTITION BY shard) AS n_rows"
        )

    sizes = [
        row.n_rows
        for row in apply_in_shards(
            crowded, SMALL_SHARD_SIZE, count_rows_per_shard
        ).collect()
    ]
    assert len(sizes) == 300 and max(sizes) < 20


def test_passage_removal_is_independent_of_shard_size(crowded):
    rows = collect_records(
        remove_repeated_passages(crowded, PassageSettings(shard_bytes=SMALL_SHARD_SIZE))
    )
    assert rows == collect_records(remove_repeated_passages(crowded))
    removal_counts = Counter(
        (row["doc_id"], row["n_removed"]) for row in rows if row["n_removed"]
    )
    assert removal_counts == {(500, 30): 100, (999, 30): 1}


def test_text_scores_are_independent_of_shard_size(crowded):
    model = fit_language_model(crowded, MaxEntSettings(hash_bits=10, mixing_steps=1))
    rows = collect_records(score_texts(crowded, model, SMALL_SHARD_SIZE))
    assert rows == [
        pytest.approx(row) for row in collect_records(score_texts(crowded, model))
    ]


@pytest.mark.parametrize("shared_id", ["7L", "NULL"])
def test_hot_key_is_spread_across_packing_groups(spark, shared_id):
    pieces = spark.range(3000).selectExpr(
        f"IF(id % 3 = 0, {shared_id}, id) AS doc_id",
        "0 AS piece",
        "512L AS length",
        "id AS number",
    )
    rows = collect_records(
        pack_pieces(pieces, PackingSettings(lot_pieces=100)), "number"
    )
    assert [row["number"] for row in rows] == list(range(3000))
    assert len({(row["sequence_id"], row["offset"]) for row in rows}) == 3000
    assert max(Counter(row["sequence_id"] >> 32 for row in rows).values()) < 200
