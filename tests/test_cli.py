"""End-to-end CLI tests covering the store lifecycle."""

import json
import shutil
from functools import partial
from urllib.parse import parse_qsl, urlsplit

import pytest

from macroloom import cli
from macroloom.sources.service import HttpService


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_bootstrap_sync_and_resume(run, awkward_dir, tmp_path):
    requests_path = f"{awkward_dir}/sync_requests.parquet"
    input_args = [f"{awkward_dir}/api_responses.parquet", "--requests", requests_path]
    assert "metadata_failed" in run(
        "bootstrap", tmp_path, *input_args, "--end", "2025-03-31"
    )
    assert "Stopped at:" in run("sync", tmp_path, *input_args, "--stop-at-failure")
    assert "committed_in" in run("resume", tmp_path, "--run-time", "2025-04-01")
    assert "catalog rows" in run("check", tmp_path, "--constraints")


def test_update_query_and_model_commands_on_adopted_store(run, awkward_dir, tmp_path):
    store = tmp_path / "store"
    run("adopt", store, awkward_dir)
    assert "quarantined" in run(
        "update", store, f"{awkward_dir}/observation_feed.parquet"
    )
    assert "Upserted" in run("features", store, "--full-refresh")
    assert "/stored_features/" in run("compact", store)
    assert "dgs2" in run("pivot", store, "DGS10", "DGS2")

    statement = (
        "SELECT username, (SELECT count(*) FROM monthly_wide) FROM user_usage_summary"
    )
    assert "Ada" in run("sql", store, statement, "--usage-dir", awkward_dir)
    run("export", store, tmp_path / "export")
    assert list((tmp_path / "export").rglob("*.csv"))

    run("var", store, tmp_path / "var", "--max-lag", 3, "--horizon", 2, "--backtest")
    assert {path.name for path in (tmp_path / "var").iterdir()} >= {
        "coefficients",
        "forecast",
    }


def test_load_lookup_and_audit(run, awkward_dir, tmp_path):
    run("adopt", tmp_path, awkward_dir)
    assert "refused" in run("load", tmp_path, f"{awkward_dir}/observation_feed.parquet")
    output = run("lookup", tmp_path, "DGS2", "--start", "2000-01-01")
    assert "DGS2" in output and "DGS10" not in output
    run("usage", tmp_path, awkward_dir)
    assert "Ada" in run(
        "sql", tmp_path, "SELECT username FROM account_audit WHERE total_calls > 0"
    )


@pytest.mark.parametrize(
    ("job", "table", "result"),
    [
        ("feed", "observation_feed", "feed_quarantine"),
        ("activity", "connection_log", "activity_spells"),
    ],
)
def test_stream_processes_available_data_and_stops(
    run, awkward_dir, tmp_path, job, table, result
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path / "inbox")
    run("stream", tmp_path / "store", job, tmp_path / "inbox")
    assert "true" in run(
        "sql", tmp_path / "store", f"SELECT count(*) > 0 FROM {result}"
    )


def test_fetch_bootstrap_and_query_single_panel(run, tmp_path, monkeypatch):
    def fake_get(url, timeout):
        series_id = dict(parse_qsl(urlsplit(url).query))["series_id"]
        observations = [{"date": "2024-01-31", "value": str(len(series_id))}]
        return 200, json.dumps(
            {"seriess": [{"id": series_id}], "observations": observations}
        )

    monkeypatch.setattr(cli, "HttpService", partial(HttpService, get=fake_get))
    fetch_args = ["fetch", tmp_path / "landing", "--url", "https://statistics.invalid"]
    monkeypatch.delenv(cli.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="API key"):
        run(*fetch_args)

    # Dummy API key used only in this test.
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up-0123")
    assert "made-up-0123" not in run(*fetch_args)
    run("bootstrap", tmp_path / "store", tmp_path / "landing")
    statement = "SELECT concat(dgs10, '/', spread_10y_2y) FROM monthly_features_view"
    assert "5.0/1.0" in run("sql", tmp_path / "store", statement)


def test_named_query_prints_and_writes_results(run, awkward_dir, tmp_path):
    assert "n_rows" in run("query", "orphan_series", awkward_dir, "--output", tmp_path)
    assert list(tmp_path.rglob("*.parquet"))


def test_missing_store_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        run("check", tmp_path / "absent")
