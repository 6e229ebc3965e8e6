"""Explicit schemas for the stored tables and inputs. Schemas are never inferred.

A *panel* is one economy: a set of series that share a calendar.
"""

from dataclasses import dataclass

from macroloom.settings import DEFAULT_SERIES

SERIES_KEY = ["panel_id", "series_id"]
OBSERVATION_KEY = ["panel_id", "series_id", "obs_date"]
MONTH_KEY = ["panel_id", "month_start"]

NUMERIC_FEATURES = [
    "inflation_yoy",
    "core_inflation_yoy",
    "spread_10y_2y",
    "spread_10y_3m",
    "real_10y_rate",
    "real_fedfunds_rate",
    "industrial_production_yoy",
]
FEATURES = [*NUMERIC_FEATURES, "recession_regime"]
FEATURE_DECIMAL = "decimal(38,18)"

# Maximum length of each catalog string column, in code points.
MAX_COLUMN_LENGTHS = {
    "series_id": 64,
    "title": 512,
    "frequency": 128,
    "units": 128,
    "source_name": 128,
}


@dataclass(frozen=True)
class Table:
    """A table's name and its columns with their SQL types."""

    name: str
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table with a primary key, constraints and upsert rules."""

    key: list[str]
    #: Non-nullable columns in addition to the key.
    required: tuple[str, ...] = ()
    #: String columns limited by `MAX_COLUMN_LENGTHS`.
    length_limited: tuple[str, ...] = ()
    #: Columns set on first insert and never updated.
    insert_only: tuple[str, ...] = ()
    #: On a key conflict, keep the row that sorts highest by these columns, then the latest write.
    precedence: tuple[str, ...] = ()
    #: Surrogate key column, populated automatically with a unique number.
    surrogate_id: str | None = None
    #: Clustering expressions over the key. Matching rows are co-located, so groups must be bounded.
    clustered_by: tuple[str, ...] = ()
    #: Sort order within each file, defaulting to the key. Filters on these allow data skipping.
    sorted_by: tuple[str, ...] = ()
    #: Parent table, which must contain every foreign key value in this table.
    references: "KeyedTable | None" = None


CATALOG = KeyedTable(
    "series_catalog",
    {
        "catalog_id": "bigint",
        "panel_id": "bigint",
        "series_id": "string",
        "title": "string",
        "frequency": "string",
        "units": "string",
        "source_name": "string",
        "created_at": "timestamp",
    },
    key=SERIES_KEY,
    required=("catalog_id", "title", "source_name", "created_at"),
    length_limited=tuple(MAX_COLUMN_LENGTHS),
    insert_only=("catalog_id", "created_at"),
    surrogate_id="catalog_id",
)

# The observation schema used by external systems.
RAW_OBSERVATIONS = Table(
    "observations",
    {
        "obs_id": "bigint",
        "panel_id": "bigint",
        "series_id": "string",
        "obs_date": "date",
        "obs_value": "double",
        "created_at": "timestamp",
    },
)

# fetched_at and delivery_id identify the source response or feed row, so that late-arriving data
# never overwrites a newer value. Both are null for rows loaded from other sources.
OBSERVATIONS = KeyedTable(
    RAW_OBSERVATIONS.name,
    {**RAW_OBSERVATIONS.columns, "fetched_at": "timestamp", "delivery_id": "bigint"},
    key=OBSERVATION_KEY,
    required=("obs_id", "created_at"),
    length_limited=("series_id",),
    insert_only=("obs_id", "created_at"),
    precedence=("fetched_at", "delivery_id"),
    surrogate_id="obs_id",
    # A panel's default series share a file, so the monthly pivot aggregates before the shuffle.
    clustered_by=("panel_id", f"IF(series_id IN {DEFAULT_SERIES}, 0, hash(series_id))"),
    sorted_by=("year(obs_date)", "series_id", "panel_id", "obs_date"),
    references=CATALOG,
)

STORED_FEATURES = KeyedTable(
    "stored_features",
    {
        "panel_id": "bigint",
        "month_start": "date",
        **dict.fromkeys(NUMERIC_FEATURES, FEATURE_DECIMAL),
        "recession_regime": "int",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=MONTH_KEY,
    required=("created_at", "updated_at"),
    insert_only=("created_at",),
    clustered_by=("panel_id",),
)

MAIN_TABLES = (CATALOG, OBSERVATIONS, STORED_FEATURES)

SYNC_REQUESTS = Table(
    "sync_requests",
    {"request_id": "bigint", "panel_id": "bigint", "series_id": "string"},
)

API_RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "panel_id": "bigint",
        "series_id": "string",
        "endpoint": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "payload": "string",
    },
)

OBSERVATION_FEED = Table(
    "observation_feed",
    {
        "feed_id": "bigint",
        "batch_id": "bigint",
        "panel_id": "bigint",
        "series_id": "string",
        "date_text": "string",
        "value_text": "string",
        "fetched_at": "timestamp",
        "landed_at": "timestamp",
    },
)

STATEMENT_STATS = Table(
    "statement_stats",
    {
        "userid": "bigint",
        "dbid": "bigint",
        "calls": "bigint",
        "rows_returned": "bigint",
        "total_exec_time": "double",
        "mean_exec_time": "double",
        "shared_blks_hit": "bigint",
        "shared_blks_read": "bigint",
        "temp_blks_written": "bigint",
        "query_text": "string",
    },
)

DB_ROLES = Table("db_roles", {"role_oid": "bigint", "rolname": "string"})

DB_DATABASES = Table("db_databases", {"db_oid": "bigint", "datname": "string"})

CONNECTION_LOG = Table(
    "connection_log",
    {"line_id": "bigint", "server_name": "string", "log_line": "string"},
)
