"""User activity and query cost reports for the research database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.numeric import hundredths, rounded_decimal_mean
from macroloom.functions.sql import literal, named_columns
from macroloom.operators.connections import compute_session_concurrency, build_sessions
from macroloom.operators.ordering import with_descending_rank
from macroloom.operators.skew import lookup_join
from macroloom.settings import RESEARCH_DATABASE

QUERY_SAMPLE_LENGTH = 500

# Captures the relation name after FROM, JOIN or INTO.
_RELATION_PATTERN = r"(?i)(?<!\w)(?:from|join|into)\s+([\w.]+)"


def enrich_statement_stats(
    stats: DataFrame,
    roles: DataFrame,
    databases: DataFrame,
    database: str = RESEARCH_DATABASE,
) -> DataFrame:
    """Return one database's statement statistics for known users, with names and rounded times."""
    target_db = databases.filter(f"datname = {literal(database)}")
    salt_columns = "calls, rows_returned, total_exec_time"
    return (
        stats.transform(
            lookup_join,
            target_db.withColumnRenamed("db_oid", "dbid"),
            ["dbid"],
            salt_columns,
        )
        .transform(
            lookup_join,
            roles.withColumnRenamed("role_oid", "userid"),
            ["userid"],
            salt_columns,
        )
        .selectExpr(
            "rolname AS username",
            "datname AS database_name",
            "calls",
            "rows_returned",
            f"{hundredths('total_exec_time')} AS total_exec_ms",
            f"{hundredths('mean_exec_time')} AS mean_exec_ms",
            "shared_blks_hit",
            "shared_blks_read",
            "temp_blks_written",
            "query_text",
        )
    )


def build_user_query_usage(statements: DataFrame) -> DataFrame:
    """Return the enriched statements with their query text truncated for display."""
    return statements.selectExpr(
        "* EXCEPT (query_text)",
        f"left(query_text, {QUERY_SAMPLE_LENGTH}) AS query_sample",
    )


def summarize_user_usage(statements: DataFrame) -> DataFrame:
    """Aggregate usage per user and rank by total execution time, descending.

    The mean execution time is not weighted by calls.
    """
    totals = statements.groupBy("username").agg(
        *named_columns(
            query_patterns="count(*)",
            total_calls="sum(calls)",
            total_rows_returned="sum(rows_returned)",
            total_exec_ms="sum(total_exec_ms)",
            avg_mean_exec_ms=rounded_decimal_mean("mean_exec_ms"),
            shared_blocks_read="sum(shared_blks_read)",
            temp_blocks_written="sum(temp_blks_written)",
        )
    )
    return with_descending_rank(totals, "total_exec_ms", "cost_rank")


def build_account_audit(
    roles: DataFrame, summary: DataFrame, events: DataFrame
) -> DataFrame:
    """Report usage, errors and sessions per account. Overlapping sessions suggest a shared login."""
    activity = events.groupBy("username").agg(
        *named_columns(
            n_errors="count_if(event_type = 'error')",
            n_sessions="count_if(event_type = 'connect')",
            last_connect_at="max(logged_at) FILTER (WHERE event_type = 'connect')",
        )
    )
    return (
        roles.selectExpr("role_oid", "rolname AS username")
        .join(
            summary.select("username", "total_calls", "cost_rank"), "username", "left"
        )
        .join(activity, "username", "left")
        .join(compute_session_concurrency(build_sessions(events)), "username", "left")
        .fillna(
            0, ["n_errors", "n_sessions", "peak_sessions", "connected_ms", "overlap_ms"]
        )
        .selectExpr("role_oid", "* EXCEPT (role_oid)")
    )


def rank_queries_by_total_time(statements: DataFrame) -> DataFrame:
    """Rank all statements by total execution time, descending."""
    report = build_user_query_usage(statements).select(
        "username",
        "calls",
        "rows_returned",
        "total_exec_ms",
        "mean_exec_ms",
        "query_sample",
    )
    return with_descending_rank(report, "total_exec_ms", "cost_rank")


def compute_relation_usage(statements: DataFrame) -> DataFrame:
    """Aggregate usage per table or view. A statement counts once per relation it references."""
    references = f"regexp_extract_all(query_text, r'{_RELATION_PATTERN}', 1)"
    relations = f"array_distinct(transform({references}, name -> lower(name)))"
    return (
        statements.selectExpr("*", f"explode({relations}) AS relation_name")
        .groupBy("relation_name")
        .agg(
            *named_columns(
                n_statements="count(*)",
                n_users="count(DISTINCT username)",
                total_calls="sum(calls)",
                total_exec_ms="sum(total_exec_ms)",
            )
        )
    )


def find_frequent_statements(stats: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find the query texts that account for at least ``min_share`` of all calls.

    Query texts can be long, so the first pass aggregates by 64-bit fingerprint to avoid shuffling
    them. The second pass aggregates only the heavy hitters by full text, which also resolves any
    hash collisions.
    """
    if not 1e-6 <= min_share <= 1:
        raise ValueError("min_share must lie between 1e-6 and 1")
    fingerprinted = stats.filter("query_text IS NOT NULL AND calls > 0").selectExpr(
        "query_text", "calls", "xxhash64(query_text) AS fingerprint"
    )
    call_counts = fingerprinted.groupBy("fingerprint").agg(
        *named_columns(weight="sum(double(calls))")
    )
    threshold = call_counts.agg(F.expr(f"sum(weight) * {min_share}")).scalar()
    # At most 1 / min_share fingerprints can reach the threshold, which bounds the broadcast size.
    heavy_hitters = F.broadcast(call_counts.filter(F.col("weight") >= threshold))
    return (
        fingerprinted.join(heavy_hitters, "fingerprint", "left_semi")
        .groupBy("query_text")
        .agg(*named_columns(approx_calls="sum(calls)"))
        .filter(F.col("approx_calls") >= threshold)
    )
