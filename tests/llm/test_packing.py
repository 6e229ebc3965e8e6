"""Test sequence packing, and check tokenization against the tokenizers library."""

import math
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macroloom.llm import packing
from macroloom.llm.byte_bpe import ByteBpe
from macroloom.llm.queries import sequence_packing
from macroloom.llm.tokenizer_files import BYTE_BPE_FILE, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    read_sample_texts,
    add_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\u00a0",
    "\u2028",
    "a",
    "é",
    "'s",
    "1",
    ".",
    "漢",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(get_tokenizer_path(BYTE_BPE_FILE))


@cache
def library():
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILE)))


def library_ids(text):
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_tokenizers_library(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts)).to_lists().to_pylist()
    assert encoded == list(map(library_ids, texts))


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe(get_tokenizer_path("word_bpe_49k.json"))


def test_query_packs_each_token_once_with_near_optimal_sequence_count(
    spark, sample_dir
):
    rows = collect_records(sequence_packing(spark, sample_dir), "offset")
    expected = []
    for doc_id, text in read_sample_texts(sample_dir).items():
        ids = np.array([*library_ids(text), 0], "<u4")
        for piece, end in enumerate(sorted(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.005 * math.ceil(
        sum(sequence_lengths.values()) / 2048
    )


def test_assign_bins_pairs_large_items_greedily_then_uses_best_fit():
    lengths = [12, 7, 6, 5, 5, 4, 4, 3, 1]
    bins = [
        [lengths[item] for item in items] for items in packing.assign_bins(lengths, 12)
    ]
    assert bins == [[12], [7, 5], [6, 5, 1], [4, 4, 3]]


@given(st.lists(st.integers(1, 30)))
def test_bins_contain_each_item_once_and_cannot_be_merged(lengths):
    lengths.sort(reverse=True)
    bins = packing.assign_bins(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    loads = sorted(sum(lengths[item] for item in items) for items in bins)
    assert all(load <= 30 for load in loads)
    assert len(loads) < 2 or loads[0] + loads[1] > 30


def test_preserves_token_ids_of_edge_case_duplicate_and_long_texts(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        " a" * 63,
        " a" * 64,
        generate_text(1, 20_000),
        "x" * 100_000,
    ]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50, 51, 52, 53, 54]
    packing_settings = packing.PackingSettings(capacity=64, lot_pieces=200)
    docs = add_conflicting_columns(make_documents_df(spark, texts, ids))
    pieces = packing.tokenize_into_pieces(docs, tokenizer, packing_settings)
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "'' AS offset", "'' AS lot"), packing_settings
    )
    token_ids_by_doc = defaultdict(list)
    for row in collect_records(packed, "piece"):
        token_ids_by_doc[row["doc_id"]] += np.frombuffer(
            row["token_ids"], "<u4"
        ).tolist()
    expected = defaultdict(list)
    for doc_id, text in zip(ids, texts):
        expected[doc_id] += [*library_ids(text), 0]
    assert token_ids_by_doc == expected

    sequences_df = packing.build_training_sequences(packed)
    sequences = dict(sequences_df.select("sequence_id", "token_ids").collect())
    assert max(map(len, sequences.values())) == 4 * 64
    for row in packed.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.token_ids)


@pytest.mark.parametrize(("length", "fewest"), [(512, 750), (600, 1000)])
def test_repacks_underfilled_sequences_across_batches(spark, length, fewest):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", f"{length}L AS length"
    )
    rows = collect_records(
        packing.pack_pieces(pieces, packing.PackingSettings(lot_pieces=100)), "offset"
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(3000))
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) == fewest


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(make_documents_df(spark, []), tokenizer)
        ).count()
        == 0
    )
