"""Tests for the HTTP service and database import. No external connections are opened."""

import json
from datetime import date
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

import pytest

from macroloom.plans.sync import sync_series
from macroloom.schemas import RAW_OBSERVATIONS, SYNC_REQUESTS
from macroloom.settings import DateRange
from macroloom.sources import service
from macroloom.sources.service import FetchSettings, HttpService, fetch_series
from tests.helpers import NOW, timestamp_at, parse_date, collect_rows

# Dummy API key used only in these tests.
API_KEY = "made-up-0123"


@pytest.mark.parametrize(
    "key", [None, "", "  ", "your_api_key_here", "<key>", "CHANGEME"]
)
def test_rejects_missing_or_placeholder_api_key(key):
    with pytest.raises(ValueError, match="API key"):
        FetchSettings(key)


@pytest.mark.parametrize("n_fetchers", [1, 3])
def test_each_series_is_fetched_once_and_can_be_synced(
    spark, store, folder, tmp_path, n_fetchers
):
    def fake_get(url, timeout):
        (tmp_path / f"{uuid4()}.call").write_text(f"{url} {timeout}")
        series_id = dict(parse_qsl(urlsplit(url).query))["series_id"]
        body = {
            "seriess": [{"id": series_id}],
            "observations": [{"date": "2024-01-01", "value": "2"}],
        }
        return {"GONE": (404, "not here"), "SLOW": (None, None)}.get(
            series_id, (200, json.dumps(body))
        )

    requests = [(1, 5, "A&B"), (2, 5, "GONE"), (3, 5, "A&B"), (4, 6, "SLOW")]
    requests = spark.createDataFrame(requests, SYNC_REQUESTS.ddl)
    settings = FetchSettings(API_KEY, DateRange(end=date(2025, 3, 31)))
    http_service = HttpService(
        "https://statistics.invalid/{panel_id}/", n_fetchers, get=fake_get
    )
    responses_df = fetch_series(requests, http_service, settings, folder / "landing")

    outcomes_df = responses_df.selectExpr(
        "series_id", "outcome", "http_status", "isnull(payload)"
    )
    assert set(collect_rows(outcomes_df)) == {
        ("A&B", "ok", 200, False),
        ("GONE", "http_error", 404, True),
        ("SLOW", "no_answer", None, True),
    }
    sync_series(store, requests, responses_df, settings.dates, NOW)
    assert collect_rows(store.observations.read(), "series_id", "obs_value") == [
        ("A&B", 2.0)
    ]

    calls = [path.read_text() for path in tmp_path.glob("*.call")]
    assert len(calls) == 6
    assert (
        f"https://statistics.invalid/5/series/observations?series_id=A%26B&api_key={API_KEY}"
        "&file_type=json&observation_start=1945-01-01&observation_end=2025-03-31 30"
    ) in calls
    assert API_KEY not in f"{settings} {http_service} {collect_rows(responses_df)}"


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            HTTPError("https://statistics.invalid", 429, "Slow down", {}, None),
            (429, None),
        ),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, answer):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(service, "urlopen", failing_urlopen)
    assert service.http_get("https://statistics.invalid", 30) == answer


@pytest.fixture(scope="module")
def database(spark):
    """Seed an in-memory Derby database in the Spark JVM and return its JDBC URL and rows."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    values = [None, 0.0, 0.1 + 0.2, -1.7e308, 2.5e-300]
    series_ids = ["A", "a ", "物価", "😀", ""]
    rows = [
        (
            obs_id,
            1,
            series_ids[n % 5],
            parse_date("1945-01-01"),
            values[n % 5],
            timestamp_at(n + 0.000001),
        )
        for n, obs_id in enumerate([-(2**62), *range(-5, 20), 2**62])
    ]
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    writer = spark.createDataFrame(rows, RAW_OBSERVATIONS.ddl).write
    writer.option("createTableColumnTypes", "series_id VARCHAR(64)").jdbc(
        url, "long_table"
    )
    return url, rows
