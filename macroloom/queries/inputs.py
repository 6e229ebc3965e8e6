"""Shared run parameters and data directory readers for the queries."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators.feed import classify_feed
from macroloom.operators.usage import enrich_statement_stats
from macroloom.schemas import (
    CATALOG,
    DB_DATABASES,
    DB_ROLES,
    MAIN_TABLES,
    OBSERVATION_FEED,
    OBSERVATIONS,
    STATEMENT_STATS,
    KeyedTable,
)
from macroloom.settings import RESEARCH_DATABASE, DateRange
from macroloom.sources.files import read_table
from macroloom.sources.scratch import create_scratch_folder
from macroloom.sources.store import Store

# The standard run covers data through Q1 2025. Fixed parameters keep results reproducible.
RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)
RUN_DATES = DateRange(end=date(2025, 3, 31))


def create_working_store(
    spark: SparkSession,
    data_dir: str | None,
    tables: Sequence[KeyedTable] = MAIN_TABLES,
    compact_after: int = 1,
) -> Store:
    """Create a store seeded with ``tables`` from ``data_dir``, or empty if no path is given."""
    store = Store(create_scratch_folder(spark, "store"), compact_after)
    if data_dir:
        store.adopt(data_dir, tables)
    return store


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATION_FEED)


def read_classified_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_feed(
        read_feed(spark, data_dir), read_catalog(spark, data_dir), RUN_DATES
    )


def read_statements(
    spark: SparkSession, data_dir: str, database: str = RESEARCH_DATABASE
) -> DataFrame:
    stats, roles, databases = (
        read_table(spark, data_dir, table)
        for table in (STATEMENT_STATS, DB_ROLES, DB_DATABASES)
    )
    return enrich_statement_stats(stats, roles, databases, database)
