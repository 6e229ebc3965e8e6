"""Test that every query handles tables with no usable content, which produce empty batches."""

import pytest

from macroloom.llm.queries import QUERIES, neighbour_search
from tests.llm.corpus import make_documents_df, make_embeddings_df


@pytest.fixture(scope="module")
def wordless_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("wordless")
    docs = make_documents_df(
        spark, [None, "", " \n"], ids=[None, 20, 40], lang=[None, "aa", "aa"]
    )
    tables = {
        "documents": docs,
        "pages": docs.toDF("page_id", "html", "url"),
        "embeddings": make_embeddings_df(
            spark, [None, [], [0]], [None, 20, 40], [None, 1, 1]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_returns_expected_row_count_without_usable_content(spark, wordless_dir, query):
    assert len(query(spark, wordless_dir).collect()) == (
        0 if query is neighbour_search else 3
    )
