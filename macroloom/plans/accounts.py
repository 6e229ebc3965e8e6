"""Load the database administration tables into a store and publish live views over them."""

from pyspark.sql import DataFrame

from macroloom.operators import usage
from macroloom.operators.connections import extract_log_events
from macroloom.plans.views import publish_live_view
from macroloom.schemas import (
    CONNECTION_LOG,
    DB_DATABASES,
    DB_ROLES,
    STATEMENT_STATS,
    KeyedTable,
)
from macroloom.settings import RESEARCH_DATABASE
from macroloom.sources.store import Store

_CONNECTION_LOG_TABLE = KeyedTable(
    CONNECTION_LOG.name, CONNECTION_LOG.columns, key=["line_id"]
)


def load_accounts(store: Store, roles: DataFrame, databases: DataFrame) -> None:
    """Overwrite the roles and databases tables."""
    store.replaced_table(DB_ROLES).replace(roles)
    store.replaced_table(DB_DATABASES).replace(databases)


def load_usage(store: Store, stats: DataFrame, log_lines: DataFrame) -> None:
    """Overwrite the statement statistics with a new snapshot and upsert the connection log lines."""
    store.replaced_table(STATEMENT_STATS).replace(stats)
    store.table(_CONNECTION_LOG_TABLE).upsert(log_lines.distinct())


def publish_account_views(store: Store, database: str = RESEARCH_DATABASE) -> None:
    """Publish ``user_query_usage``, ``user_usage_summary`` and ``account_audit`` over a store.

    They follow every later load into the store's folder, with no action by their readers.
    """
    tables = [
        store.replaced_table(spec) for spec in (STATEMENT_STATS, DB_ROLES, DB_DATABASES)
    ]

    def build_query_usage(*dfs: DataFrame) -> DataFrame:
        return usage.build_user_query_usage(
            usage.enrich_statement_stats(*dfs, database)
        )

    def build_summary(*dfs: DataFrame) -> DataFrame:
        return usage.summarize_user_usage(usage.enrich_statement_stats(*dfs, database))

    def build_audit(
        stats: DataFrame, roles: DataFrame, databases: DataFrame, log_lines: DataFrame
    ) -> DataFrame:
        return usage.build_account_audit(
            roles, build_summary(stats, roles, databases), extract_log_events(log_lines)
        )

    publish_live_view("user_query_usage", build_query_usage, *tables)
    publish_live_view("user_usage_summary", build_summary, *tables)
    publish_live_view(
        "account_audit", build_audit, *tables, store.table(_CONNECTION_LOG_TABLE)
    )
