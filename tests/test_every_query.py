"""Test properties shared by all queries: scalable physical plans and support for empty tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from macroloom.queries import features, research, streams, usage, var
from macroloom.queries.features_sql import FEATURES_INCREMENTAL_REFRESH
from macroloom.queries.registry import QUERIES
from macroloom.queries.streams_sql import LOAD_COUNTS
from macroloom.queries.usage_sql import CONNECTION_SESSIONS
from tests.helpers import assert_matches_sql

# On empty input these queries return rows of zero counts; all others return no rows.
N_ROWS_WHEN_EMPTY = {features.live_views_sql: 10, research.store_constraint_check: 27}


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_has_scalable_plan_and_handles_empty_tables(
    spark, empty_dir, query, capsys
):
    result = query(spark, empty_dir)
    plan = get_plan(result, capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )
    assert len(result.collect()) == N_ROWS_WHEN_EMPTY.get(query, 0)


def test_var_input_pushes_down_filters_and_prunes_columns(spark, sample_dir, capsys):
    plan = get_plan(var.var_input(spark, sample_dir), capsys)
    assert re.search(
        r"PushedFilters: .*In\(series_id.*GreaterThanOrEqual\(obs_date,1985", plan
    )
    columns = "panel_id:bigint,series_id:string,obs_date:date,obs_value:double"
    assert f"ReadSchema: struct<{columns}>" in plan


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.features_incremental_refresh, FEATURES_INCREMENTAL_REFRESH),
        (usage.connection_sessions, CONNECTION_SESSIONS),
        (streams.stream_load_counts, LOAD_COUNTS),
    ],
    ids=["refresh", "sessions", "load_counts"],
)
def test_results_are_independent_of_session_time_zone(
    spark, awkward_dir, configure, query, sql
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
