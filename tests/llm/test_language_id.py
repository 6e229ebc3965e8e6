"""Test language identification accuracy on held-out texts and rejection of outliers."""

import zlib

import numpy as np
import pytest

from macroloom.llm.language_id import (
    LanguageSettings,
    fit_language_classifier,
    identify_languages,
)
from macroloom.llm.queries import language_id
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_records,
    collect_records,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a classifier where language 'two' has two scripts and a third of rows share one text."""
    variants = [("aa", "one"), ("bb", "two"), ("cc", "two")] * 40
    texts = [
        generate_text(seed, 5 + seed, variant)
        for seed, (variant, _) in enumerate(variants)
    ]
    labels = [label for _, label in variants]
    texts += [texts[0]] * 60 + [None, "123", generate_text(0, 50, "bb")]
    labels += ["one"] * 60 + ["empty", "digits", None]
    docs = add_conflicting_columns(make_documents_df(spark, texts, lang=labels))
    return fit_language_classifier(docs, LanguageSettings(sample_per_language=30))


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_records(sample_dir, "documents")
    }
    rows = collect_records(language_id(spark, sample_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert [row["doc_id"] for row in rows] == sorted(true_labels)
    assert held_out == [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.99
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.002
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_fits_separate_centroid_per_script(spark, model):
    texts = [generate_text(900, 300, variant) for variant in ("aa", "bb", "cc")]
    rows = collect_records(identify_languages(make_documents_df(spark, texts), model))
    assert model.languages == ["one", "two"]
    assert [row["lang_pred"] for row in rows] == ["one", "two", "two"]
    assert all(row["score"] > 0.9 and not row["rejected"] for row in rows)


def test_outliers_are_rejected_but_assigned_nearest_language(spark, model):
    texts = ["αβγ δεζ ηθι " * 30, "qxj jyq xyx dqf " * 30, "漢"]
    rows = collect_records(identify_languages(make_documents_df(spark, texts), model))
    assert all(row["rejected"] and row["lang_pred"] in model.languages for row in rows)


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 300_000, 'bb')}"
    assert (
        collect_records(identify_languages(make_documents_df(spark, [text]), model))[0][
            "lang_pred"
        ]
        == "two"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3!", "\u0301", "a", "a"]
    rows = collect_records(
        identify_languages(
            add_conflicting_columns(make_documents_df(spark, texts)), model
        )
    )
    for text, row in zip(texts, rows, strict=True):
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert row["lang_pred"] != "und" or (row["score"], row["rejected"]) == (0, True)
        assert (row["text"], row["result"]) == (text, "mine")


def test_breaks_ties_alphabetically_by_label(spark):
    docs = make_documents_df(spark, ["same text"] * 2, lang=["zz", "yy"])
    rows = collect_records(identify_languages(docs, fit_language_classifier(docs)))
    assert [row["lang_pred"] for row in rows] == ["yy", "yy"]


def test_model_fit_on_empty_input_predicts_undetermined_without_rejecting(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    model = fit_language_classifier(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    (row,) = collect_records(
        identify_languages(make_documents_df(spark, ["word"]), model)
    )
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, False)


def test_raises_when_labels_exceed_max_languages(spark):
    docs = make_documents_df(spark, ["a", "b", "c"], lang=["x", "y", "z"])
    with pytest.raises(ValueError, match="over 2 different"):
        fit_language_classifier(docs, LanguageSettings(max_languages=2))
