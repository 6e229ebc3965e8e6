"""Test PII detection against reference regexes, and identifier discovery by bootstrapping.

All addresses, numbers and usernames here are synthetic.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import queries
from macroloom.llm.identifiers import IDENTIFIER_KINDS, find_identifier_spans
from macroloom.llm.personal_data import (
    bootstrap_patterns,
    find_personal_data,
    redact_spans,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    read_sample_texts,
    sha256,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"a@.-_+ (é\n01",
    "a@b.c",
    "255",
    "256",
    "1.2.",
    "4111 1111 ",
    "1111",
    "+44 20",
]


def redact_texts(docs):
    return [
        row["text"]
        for row in collect_records(
            find_personal_data(docs).withColumn("text", redact_spans())
        )
    ]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_identifier_spans_match_reference_regexes(text):
    actual = [(span.kind, span.start, span.end) for span in find_identifier_spans(text)]
    assert sorted(actual) == sorted(brute_force.find_formal_spans(text))


def test_query_includes_regex_spans_and_flags_no_other_documents(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = collect_records(queries.personal_data(spark, sample_dir))
    assert [row["doc_id"] for row in rows] == sorted(texts)
    for row in rows:
        spans = brute_force.find_formal_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert spans or row["spans"] == ""
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in IDENTIFIER_KINDS
        )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    def make_sentence(seed, phrase):
        return f"{generate_text(seed, 3)} {phrase} {generate_text(-seed, 3, 'bb')}"

    seed_texts = [make_sentence(n, f"Write to user{n}@example.com") for n in range(30)]
    handles = [make_sentence(n, f"write to (jo_{n}77),") for n in range(30, 38)]
    logins = [make_sentence(n + 10, f"logged in as jo_{n}77") for n in range(30, 38)]
    transitive_matches = ["logged in as kim-2041", "who is kim-2041?"]
    low_confidence = [make_sentence(n, f"see the 10.0.0.{n}") for n in range(50, 54)]
    negatives = [make_sentence(n, "see the garden") for n in range(60, 90)]
    duplicates = ["ring up +1 202 555 0100"] * 50
    clean = ["see the 1987-edition", "ring up 100500 items", "write to me"]
    docs = make_documents_df(
        spark,
        [
            *transitive_matches,
            *clean,
            *handles,
            *seed_texts,
            *logins,
            *low_confidence,
            *negatives,
        ],
    )
    docs = docs.union(make_documents_df(spark, duplicates, ids=range(1000, 1050)))

    texts = redact_texts(docs)
    assert texts[:5] == ["logged in as [IDENTIFIER]", "who is [IDENTIFIER]?", *clean]
    assert all("write to ([IDENTIFIER])," in text for text in texts[5:13])
    accepted_patterns = {
        row.wording for row in bootstrap_patterns(docs).patterns.collect()
    }
    assert {"write to _", "in as _"} <= accepted_patterns
    assert not {"see the _", "ring up _"} & accepted_patterns


def test_pattern_confidence_counts_duplicate_negatives_once(spark):
    seed_texts = [
        f"{generate_text(n, 3)} write to user{n}@example.com {generate_text(n, 2)}"
        for n in range(30)
    ]
    duplicates = ["write to me"] * 500
    duplicate_passages = [
        f"{generate_text(n, 4)} write to us at once {generate_text(-n, 4, 'bb')}"
        for n in range(500)
    ]
    distinct_texts = [f"write to me {'o' * n}" for n in range(1, 6)]
    low_confidence = [
        f"see the 10.0.0.{n} {generate_text(n, 2, 'cc')}" for n in range(30)
    ]
    negatives = [f"see the garden {generate_text(n, 2)}" for n in range(3000)]
    texts = [
        "write to jo_1977",
        "see the 1987-edition",
        *seed_texts,
        *duplicates,
        *duplicate_passages,
        *distinct_texts,
    ]
    docs = make_documents_df(spark, [*texts, *low_confidence, *negatives])

    assert redact_texts(docs)[:2] == ["write to [IDENTIFIER]", "see the 1987-edition"]
    pattern = bootstrap_patterns(docs).patterns.filter("wording = 'write to _'").first()
    assert pattern.n_ordinary == 7
    assert pattern.confidence == pytest.approx(0.79, abs=0.01)


def test_handles_edge_cases_long_texts_and_overlapping_spans_with_conflicting_columns(
    spark,
):
    filler = f"{'a' * 300_000} {'7' * 300_000} {generate_text(1, 300_000)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é a@b.cd.",
        "1.2.3.4@x.yz +4111 1111 1111 1111",
        f"{filler} 9.9.9.9",
    ]
    docs = add_conflicting_columns(make_documents_df(spark, texts))
    redacted_df = find_personal_data(docs).withColumn("clean", redact_spans())
    *edge_case_rows, multibyte_row, overlapping_row, long_row = collect_records(
        redacted_df
    )
    assert [(row["clean"], row["spans"]) for row in edge_case_rows] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert multibyte_row["spans"] == [{"kind": "email", "start": 3, "end": 9}]
    assert (multibyte_row["clean"], multibyte_row["key"]) == ("😀é [EMAIL].", "mine")
    assert [span["kind"] for span in overlapping_row["spans"]] == [
        "email",
        "ip",
        "card",
    ]
    assert overlapping_row["clean"] == "[EMAIL] +[CARD]"
    assert long_row["clean"] == f"{filler} [IP]"


def test_redacts_rows_with_null_or_duplicate_ids_independently(spark):
    docs = make_documents_df(
        spark, ["a@b.cd", "a@b.cd", "at 1.2.3.4", "a@b.cd x"], ids=[1, 1, 1, None]
    )
    assert sorted(redact_texts(docs)) == ["[EMAIL]", "[EMAIL]", "[EMAIL] x", "at [IP]"]


def test_empty_input_returns_no_rows(spark):
    assert redact_texts(make_documents_df(spark, [])) == []
