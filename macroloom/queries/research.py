"""Research queries: monthly alignment, extracts, and store coverage and quality reports."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from macroloom.operators import alignment, constraints, coverage, extracts
from macroloom.plans.intake import merge_feed
from macroloom.plans.views import publish_research_views, publish_tables, publish_view
from macroloom.queries.inputs import (
    RUN_DATES,
    RUN_TIME,
    read_catalog,
    read_feed,
    read_observations,
    create_working_store,
)
from macroloom.schemas import STORED_FEATURES, SYNC_REQUESTS
from macroloom.settings import RESEARCH_SERIES, DateRange
from macroloom.sources.files import read_table
from macroloom.sources.store import Store

# Covers the last stored month and the final quarter of the standard run.
RECENT_DATES = DateRange(date(2024, 12, 1), RUN_DATES.end)


def monthly_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``monthly_long`` view: one row per series and month in its panel's calendar."""
    return publish_view(
        alignment.monthly_long(read_observations(spark, data_dir)), "monthly_long"
    )


def monthly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``monthly_wide`` view: the monthly panel with a column per configured series."""
    return publish_view(
        alignment.monthly_wide(read_observations(spark, data_dir)), "monthly_wide"
    )


def monthly_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end values per series, flagging trailing nulls that mask an earlier value."""
    return alignment.get_month_end_values(read_observations(spark, data_dir))


def carry_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly long table, forward-filling quarterly and annual series."""
    observations = read_observations(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return alignment.forward_fill_by_frequency(observations, catalog)


def long_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full long table, sorted and numbered by panel, date and series."""
    return extracts.build_long_extract(read_observations(spark, data_dir))


def research_date_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the six research series into columns by raw observation date."""
    return extracts.date_pivot(read_observations(spark, data_dir))


def research_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows per panel from the research series pivot."""
    return extracts.preview_latest_dates(research_date_pivot(spark, data_dir))


def observations_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich observations with the series title, frequency, units and source."""
    return extracts.with_metadata(
        read_observations(spark, data_dir), read_catalog(spark, data_dir)
    )


def series_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog series' latest finite value and lag behind its panel's last date."""
    return coverage.get_latest_values(
        read_catalog(spark, data_dir), read_observations(spark, data_dir)
    )


def store_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post-sync coverage: table row counts, and each series' row count and date range."""
    observations = read_observations(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return coverage.build_coverage_report(catalog, observations)


def store_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report not-null, length, unique-key and foreign-key violations in the three main tables."""
    return constraints.build_constraint_report(
        read_catalog(spark, data_dir),
        read_observations(spark, data_dir),
        read_table(spark, data_dir, STORED_FEATURES),
    )


def approx_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series ID: row count, and approximate panel count, date count and median."""
    return coverage.profile_store(read_observations(spark, data_dir))


def shared_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four typical lookups on views published before a separate writer merges the feed."""
    reader = create_working_store(spark, data_dir)
    publish_tables(reader)
    publish_research_views(reader)
    merge_feed(Store(reader.folder), read_feed(spark, data_dir), RUN_DATES, RUN_TIME)

    observations = spark.table("observations")
    requests = read_table(spark, data_dir, SYNC_REQUESTS)
    monthly = spark.table("monthly_long").withColumnRenamed("month_start", "obs_date")
    lookups = {
        "series": extracts.lookup_observations(observations, RESEARCH_SERIES),
        "dates": extracts.lookup_observations(observations, dates=RECENT_DATES),
        "requested": extracts.filter_requested_series(observations, requests),
        "monthly": extracts.lookup_observations(monthly, ["GDPC1"]),
    }
    labelled = (
        df.selectExpr(f"'{name}' AS read_name", "*") for name, df in lookups.items()
    )
    return reduce(lambda acc, df: acc.union(df), labelled)
