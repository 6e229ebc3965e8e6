"""Test the vectorized encoder and decoder against the sentencepiece library."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from macroloom.llm.piece_codec import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from macroloom.llm.piece_model import PieceModel
from macroloom.llm.queries import sentencepiece_round_trip
from macroloom.llm.tokenizer_files import PIECE_BPE_FILE, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    read_sample_texts,
    sha256,
    add_conflicting_columns,
)

REPEATED_STRINGS = st.builds(
    str.__mul__,
    st.sampled_from([*"  a-=.*_0\né漢😀▁", "th", "in", "ab"]),
    st.integers(1, 40),
)
TOKEN_IDS = (
    st.integers(0, 300)
    | st.integers(0, 31_999)
    | st.sampled_from([1, 2, 229, 153, 132, 28705])
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_BPE_FILE)))


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(get_tokenizer_path(PIECE_BPE_FILE))


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


def test_query_matches_sentencepiece(spark, sample_dir, library):
    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert collect_records(sentencepiece_round_trip(spark, sample_dir)) == [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(library.decode(ids)),
        }
        for doc_id, ids in sorted(encoded.items())
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(REPEATED_STRINGS).map("".join) | st.text(), min_size=1))
def test_encoder_matches_sentencepiece_on_arbitrary_text(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoder_matches_sentencepiece_on_repeated_pieces(model, encoder, library):
    texts = [piece.lstrip(" ") * 5 for piece in model.ordinary_ids()]
    texts += [f"{' ' * n}{suffix}" for n in range(70) for suffix in ("", "a", "😀")]
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TOKEN_IDS), min_size=1))
def test_decoder_matches_sentencepiece_on_arbitrary_ids(decoder, library, id_lists):
    decoded = decoder(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


def test_round_trip_preserves_columns_for_edge_case_duplicate_and_long_texts(
    spark, model, library
):
    random_text = "".join(
        random.Random(0).choices(string.ascii_letters + "+/", k=200_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "l" * 300_000,
        " " * 300_000,
        random_text,
    ]
    docs = add_conflicting_columns(make_documents_df(spark, texts))
    rows = collect_records(decode_pieces(encode_pieces(docs, model), model))
    assert [row["token_ids"] for row in rows] == library.encode(
        [text or "" for text in texts]
    )
    assert [row["decoded"] for row in rows] == [
        (t or "").replace("▁", " ") for t in texts
    ]
    assert {row["score"] for row in rows} == {"mine"}


def test_null_and_out_of_range_ids_decode_as_unknown(decoder, library):
    id_lists = pa.array([None, [None], [-1], [32_000]], pa.list_(pa.int32()))
    assert decoder(id_lists).to_pylist() == ["", *[library.decode([0])] * 3]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_rejects_model_that_removes_extra_whitespace(tmp_path):
    # Append a synthetic normalizer spec that enables remove_extra_whitespaces.
    model_path = tmp_path / "altered.model"
    model_path.write_bytes(
        get_tokenizer_path(PIECE_BPE_FILE).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="squeezed spaces"):
        PieceModel.read(model_path)
