"""Test running a corpus query from the command line."""

from macroloom.llm.__main__ import main
from tests.llm.corpus import make_documents_df, collect_records


def test_cli_writes_query_result(spark, tmp_path):
    make_documents_df(spark, ["one two"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["substring_dedup", str(tmp_path), str(tmp_path / "result")])
    assert [
        row["n_words"]
        for row in collect_records(spark.read.parquet(str(tmp_path / "result")))
    ] == [2]
