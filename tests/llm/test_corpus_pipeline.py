"""Test the pipeline end to end and each stage on edge cases. All addresses are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from macroloom.llm.tokenizer_files import BYTE_BPE_FILE, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    add_conflicting_columns,
)

NAMES, STAGES = zip(*corpus_pipeline.STAGES)


def test_output_sequences_reflect_every_stage(spark, tmp_path):
    clean = [
        f"{generate_text(seed, 200)}\n\n{generate_text(-seed - 1000, 200)}\n"
        for seed in range(40)
    ]
    long_text = generate_text(100, 30_000)
    duplicate_passage = " ".join(clean[3].split()[50:120])
    unique_prefix = generate_text(101, 60)
    email_prefix = generate_text(102, 60)
    cases = {
        long_text: long_text,
        f"{long_text} ka": None,
        clean[0].upper(): None,
        "αβγ δεζ ηθι " * 40: None,
        "12345": None,
        f"{unique_prefix} {duplicate_passage}": unique_prefix,
        duplicate_passage: None,
        f"{email_prefix} jo@example.com": f"{email_prefix} [EMAIL]",
    }
    texts = [*clean, *cases]
    docs = make_documents_df(
        spark, texts, lang=["aa"] * len(clean) + [None] * len(cases)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    token_ids_by_doc = {}
    for row in collect_records(corpus_pipeline.run(spark, str(tmp_path)), "piece"):
        token_ids_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["token_ids"], "<u4").tolist()
        )
    decode = Tokenizer.from_file(str(get_tokenizer_path(BYTE_BPE_FILE))).decode
    expected = {n: text for n, text in enumerate([*clean, *cases.values()]) if text}
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("stage", "n_kept"), [*zip(STAGES, [11, 10, 14, 15])], ids=NAMES[:4]
)
def test_stage_preserves_columns_on_edge_case_rows(spark, stage, n_kept):
    passage = generate_text(1, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        passage,
        f"{passage} é a@b.cd {generate_text(2, 350_000)}",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, None, 21]
    docs = make_documents_df(
        spark, texts, ids, lang=[str(n) for n in range(len(texts))]
    )
    docs = add_conflicting_columns(docs).selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    result = stage(spark, docs, "")
    rows = collect_records(result)
    assert (result.dtypes, len(rows)) == (docs.dtypes, n_kept)
    for row in rows:
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert {row[name] for name in docs.columns[3:-2]} == {"mine"}


def test_fills_missing_language(spark):
    docs = make_documents_df(
        spark, [generate_text(1, 50), generate_text(2, 50)], lang=["aa", None]
    )
    assert [row["lang"] for row in collect_records(STAGES[0](spark, docs, ""))] == [
        "aa",
        "aa",
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, [], lang=[]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
