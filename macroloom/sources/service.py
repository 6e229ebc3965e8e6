"""Fetch from the statistics API in parallel and write the raw responses to a landing folder."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from macroloom.functions.sql import literal
from macroloom.operators.ordering import first_row_per_group
from macroloom.operators.payloads import NEWEST_FIRST
from macroloom.schemas import API_RESPONSES, SERIES_KEY
from macroloom.settings import METADATA_ENDPOINT, OBSERVATIONS_ENDPOINT, DateRange
from macroloom.sources.files import publish_parquet
from macroloom.sources.folders import Folder

_REQUEST_KEY = [*SERIES_KEY, "endpoint"]

# Common API key placeholders in sample configuration files.
_PLACEHOLDER_API_KEY_PATTERN = re.compile(
    r"your[\W_].*|.*[\W_]here|<.*>|change.?me|placeholder", re.IGNORECASE
)


@dataclass(frozen=True)
class FetchSettings:
    """API request settings. The API key never appears in results, query plans or messages."""

    api_key: str | None = field(repr=False)
    dates: DateRange = field(default_factory=DateRange)
    timeout_seconds: float = 30

    def __post_init__(self) -> None:
        api_key = (self.api_key or "").strip()
        if not api_key or _PLACEHOLDER_API_KEY_PATTERN.fullmatch(api_key):
            raise ValueError("the API key is missing or still a placeholder")


class ApiClient(Protocol):
    """Interface for executing API calls, given as rows of panel, series and endpoint."""

    def answer(self, calls: DataFrame, settings: FetchSettings) -> DataFrame:
        """Return one ``API_RESPONSES`` row per call, with a null status if it got no response."""


@dataclass(frozen=True)
class RecordedApiClient:
    """Offline client that replays the latest recorded response for each call."""

    responses: DataFrame

    def answer(self, calls: DataFrame, settings: FetchSettings) -> DataFrame:
        latest_responses = first_row_per_group(
            self.responses, _REQUEST_KEY, NEWEST_FIRST
        )
        return calls.join(latest_responses, _REQUEST_KEY, "left").select(
            *API_RESPONSES.columns
        )


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """GET a URL and return the status and body. Errors are suppressed, as they may leak the URL."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the live API. ``base_url`` may contain ``{panel_id}`` for per-panel URLs.

    ``n_fetchers`` tasks run in parallel, each sleeping ``pause_seconds`` after every request.
    Together, these settings limit the request rate. Retries and pagination are not supported.
    """

    base_url: str
    n_fetchers: int = 4
    pause_seconds: float = 0
    get: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def __post_init__(self) -> None:
        if not self.base_url.startswith(("https://", "http://")):
            raise ValueError(f"not an HTTP address: {self.base_url}")

    def answer(self, calls: DataFrame, settings: FetchSettings) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, request in enumerate(batch.to_pylist()):
                    status, body = self.get(
                        self._url(settings, **request), settings.timeout_seconds
                    )
                    yield (
                        batch.slice(index, 1)
                        .append_column("fetched_at", pa.array([datetime.now(UTC)]))
                        .append_column("http_status", pa.array([status], pa.int32()))
                        .append_column("payload", pa.array([body], pa.string()))
                    )
                    time.sleep(self.pause_seconds)

        output_schema = """panel_id bigint, series_id string, endpoint string,
            fetched_at timestamp, http_status int, payload string"""
        return (
            calls.select(*_REQUEST_KEY)
            .repartition(self.n_fetchers, *SERIES_KEY)
            .sortWithinPartitions(*_REQUEST_KEY)
            .mapInArrow(fetch_partition, output_schema)
            .selectExpr(
                "xxhash64(panel_id, series_id, endpoint, fetched_at) AS response_id",
                "*",
            )
        )

    def _url(
        self, settings: FetchSettings, panel_id: int, series_id: str, endpoint: str
    ) -> str:
        params = {
            "series_id": series_id,
            "api_key": settings.api_key,
            "file_type": "json",
        }
        if endpoint == OBSERVATIONS_ENDPOINT:
            params["observation_start"] = settings.dates.start.isoformat()
            params["observation_end"] = settings.dates.end.isoformat()
        base_url = self.base_url.format(panel_id=panel_id).rstrip("/")
        return f"{base_url}/{endpoint}?{urlencode(params)}"


def fetch_series(
    requests: DataFrame,
    client: ApiClient,
    settings: FetchSettings,
    landing_folder: Folder,
) -> DataFrame:
    """Call both endpoints once per requested series, and return the landed responses.

    Responses are written first, because lazy evaluation would call the API again on every action.
    ``outcome`` is 'ok', 'http_error' or 'no_answer', and only 'ok' responses keep their payload.
    """
    endpoints_sql = (
        f"array({literal(METADATA_ENDPOINT)}, {literal(OBSERVATIONS_ENDPOINT)})"
    )
    requested_series = requests.select(*SERIES_KEY).distinct()
    responses = client.answer(
        requested_series.selectExpr("*", f"explode({endpoints_sql}) AS endpoint"),
        settings,
    )
    classified_responses = responses.selectExpr(
        "* EXCEPT (payload)",
        """CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                ELSE 'ok' END AS outcome""",
        "IF(outcome = 'ok', payload, NULL) AS payload",
    )
    return publish_parquet(classified_responses, landing_folder)
