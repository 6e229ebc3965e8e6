"""Parsing and validation of the feed: raw text rows to be loaded into the observations table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.parsing import parse_date, parse_number
from macroloom.functions.sql import literal, named_columns
from macroloom.operators.catalog import with_catalog_flag
from macroloom.operators.ordering import first_row_per_group
from macroloom.schemas import MAX_COLUMN_LENGTHS, OBSERVATION_KEY, SERIES_KEY
from macroloom.settings import DateRange

IS_ACCEPTED = "verdict = 'accepted'"


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep one row per ``feed_id``. Rows sharing an id are identical, so a hash aggregate suffices."""
    return feed.distinct()


def parse_feed(feed: DataFrame, dates: DateRange) -> DataFrame:
    """Parse ``obs_date`` and ``obs_value``, and add a ``verdict`` from row-level validation.

    An unparseable value becomes null and never causes the row to be rejected.
    """
    return feed.selectExpr(
        "*",
        f"{parse_date('date_text')} AS obs_date",
        f"{parse_number('value_text')} AS obs_value",
        f"""CASE WHEN series_id IS NULL OR date_text IS NULL THEN 'missing_field'
                 WHEN length(series_id) > {MAX_COLUMN_LENGTHS["series_id"]} THEN 'id_too_long'
                 WHEN obs_date IS NULL THEN 'bad_date'
                 WHEN obs_date < {literal(dates.start)} OR obs_date > {literal(dates.end)}
                      THEN 'out_of_range'
                 ELSE 'accepted' END AS verdict""",
    )


def check_catalogued(
    parsed_feed: DataFrame, catalog: DataFrame, salt_by: str
) -> DataFrame:
    """Set the verdict to 'unknown_series' for otherwise accepted rows with no catalog entry."""
    verdict = F.expr(f"IF({IS_ACCEPTED} AND NOT catalogued, 'unknown_series', verdict)")
    flagged = with_catalog_flag(parsed_feed, catalog, salt_by)
    return flagged.withColumn("verdict", verdict).drop("catalogued")


def classify_feed(
    feed: DataFrame, catalog: DataFrame, dates: DateRange, keep_copies: bool = False
) -> DataFrame:
    """Deduplicate, parse and validate the feed, assigning each row its final verdict.

    Callers that deduplicate downstream can set ``keep_copies`` to avoid a shuffle of the feed.
    """
    df = feed if keep_copies else deduplicate_feed(feed)
    return check_catalogued(parse_feed(df, dates), catalog, "feed_id")


def get_latest_records(df: DataFrame, id_col: str) -> DataFrame:
    """Return the last fetched row per observation key, breaking ties by highest ``id_col``."""
    candidates = df.selectExpr(
        *OBSERVATION_KEY, "obs_value", "fetched_at", f"{id_col} AS delivery_id"
    )
    return first_row_per_group(
        candidates, OBSERVATION_KEY, "fetched_at DESC, delivery_id DESC"
    )


def get_latest_accepted_rows(classified_feed: DataFrame) -> DataFrame:
    """Return the latest accepted row per observation key, which is what a merge would store."""
    return get_latest_records(classified_feed.filter(IS_ACCEPTED), "feed_id")


def validate_batches(classified_feed: DataFrame) -> DataFrame:
    """Report each batch's violation counts and whether it can be committed in full."""
    key_counts = classified_feed.groupBy(
        "batch_id", "verdict", *OBSERVATION_KEY
    ).count()
    is_malformed = "verdict IN ('missing_field', 'id_too_long', 'bad_date')"
    return (
        key_counts.groupBy("batch_id")
        .agg(
            *named_columns(
                n_rows="sum(count)",
                n_column_faults=f"sum(IF({is_malformed}, count, 0))",
                n_orphans="sum(IF(verdict = 'unknown_series', count, 0))",
                n_repeated_keys=f"count_if({IS_ACCEPTED} AND count > 1)",
            )
        )
        .selectExpr("*", "n_column_faults + n_orphans + n_repeated_keys = 0 AS passed")
    )


def orphan_series(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the series that appear in the feed but have no catalog entry."""
    return (
        with_catalog_flag(
            feed.filter("series_id IS NOT NULL"), catalog, spread_by="feed_id"
        )
        .filter("NOT catalogued")
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                n_rows="count(DISTINCT feed_id)",
                first_fetched_at="min(fetched_at)",
                last_fetched_at="max(fetched_at)",
            )
        )
    )


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Return the keys that are duplicated within a batch, compared as raw text."""
    key_cols = ["batch_id", *SERIES_KEY, "date_text"]
    non_null_feed = feed.filter("series_id IS NOT NULL AND date_text IS NOT NULL")
    return (
        deduplicate_feed(non_null_feed.select("feed_id", *key_cols, "value_text"))
        .groupBy(*key_cols)
        .agg(
            *named_columns(
                n_rows="count(*)",
                first_feed_id="min(feed_id)",
                last_feed_id="max(feed_id)",
                conflicting="min(struct(value_text)) != max(struct(value_text))",
            )
        )
        .filter("n_rows > 1")
    )
