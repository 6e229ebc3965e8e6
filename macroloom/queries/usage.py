"""Admin reports on SQL statement usage and database connections."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators import connections, usage
from macroloom.plans import accounts
from macroloom.plans.intake import parse_connection_log
from macroloom.plans.views import publish_view
from macroloom.queries.inputs import read_statements, create_working_store
from macroloom.schemas import CONNECTION_LOG, DB_DATABASES, DB_ROLES, STATEMENT_STATS
from macroloom.sources.files import read_table
from macroloom.sources.store import Store


def user_query_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``user_query_usage`` view: research database statements with usernames."""
    return publish_view(
        usage.build_user_query_usage(read_statements(spark, data_dir)),
        "user_query_usage",
    )


def user_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``user_usage_summary`` view: totals per user, highest usage first."""
    summary = usage.summarize_user_usage(read_statements(spark, data_dir))
    return publish_view(summary, "user_usage_summary")


def costliest_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all statements by total execution time, descending."""
    return usage.rank_queries_by_total_time(read_statements(spark, data_dir))


def relation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage metrics for each table and view referenced by the statements."""
    return usage.compute_relation_usage(read_statements(spark, data_dir))


def approx_heavy_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently called statement patterns across all users and databases."""
    return usage.find_frequent_statements(read_table(spark, data_dir, STATEMENT_STATS))


def connection_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the server log into typed events and quarantine malformed lines."""
    log_lines = read_table(spark, data_dir, CONNECTION_LOG)
    return parse_connection_log(create_working_store(spark, None), log_lines)


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connection sessions with their user, application and duration."""
    return connections.build_sessions(
        connections.extract_log_events(read_table(spark, data_dir, CONNECTION_LOG))
    )


def account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's load, errors and concurrent sessions.

    The result is read from a view published before the usage data is loaded.
    """
    roles, databases, stats, log_lines = (
        read_table(spark, data_dir, table)
        for table in (DB_ROLES, DB_DATABASES, STATEMENT_STATS, CONNECTION_LOG)
    )
    reader = create_working_store(spark, None)
    accounts.load_accounts(reader, roles, databases)
    accounts.publish_account_views(reader)
    accounts.load_usage(Store(reader.folder), stats, log_lines)
    return spark.table("account_audit")
