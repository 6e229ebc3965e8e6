"""Joins, aggregations and window operations that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import comma_join, named_columns, quoted
from macroloom.sources.scratch import checkpoint_df

# Each group uses one salt per shuffle partition, and at least this many. Only salts that have rows
# are materialized, so a high count adds no overhead for small groups.
_MIN_SALTS = 256

# Broadcast threshold in rows: tens of megabytes of IDs and names.
_BROADCAST_ROWS = 250_000

# Hash bucket count. It is prime so that evenly spaced IDs fill all buckets, which then take up
# tens of megabytes.
_SLOTS = 1_048_573


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], spread_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``key`` but salted across tasks.

    Each aggregate is ``name=(function, expression)``, where function is ``min``, ``max`` or ``sum``.
    ``spread_by`` names one or more columns with high cardinality within a group.
    """
    salted = _with_salt(rows, spread_by)
    partial_aggs = {
        name: f"{function}({expr})" for name, (function, expr) in aggregates.items()
    }
    final_aggs = {
        name: f"{function}({name}) OVER (PARTITION BY {comma_join(key)})"
        for name, (function, _) in aggregates.items()
    }
    summary = (
        salted.groupBy(*key, "_salt")
        .agg(*named_columns(**partial_aggs))
        .select(*key, "_salt", *named_columns(**final_aggs))
    )
    return salted.join(summary, [*key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key, replicating each row for every salt its key uses."""
    salted = _with_salt(rows, spread_by)
    replicated_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Deduplicate and join a narrow lookup table (IDs and names) of any size.

    The table is counted eagerly to choose a broadcast join if it is small, or else a salted join.
    """
    if lookup.count() <= _BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup.distinct()), list(key), how)
    return salted_join(rows, lookup.distinct(), key, spread_by, how)


def with_exists_flag(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str, name: str
) -> DataFrame:
    """Add a boolean column ``name``, true if the row's key is in ``lookup``. Nulls never match.

    For a large lookup table, an anti join first finds the distinct keys of ``rows`` that it lacks.
    If there are few, they are broadcast, which still avoids shuffling ``rows``.
    """
    keys = lookup.select(*key)
    is_present = "_listed IS NOT NULL"
    if keys.count() > _BROADCAST_ROWS:
        keys = checkpoint_df(
            rows.select(*key).distinct().join(keys, list(key), "left_anti")
        )
        is_present = " AND ".join(
            ["_listed IS NULL", *(f"{column} IS NOT NULL" for column in key)]
        )
    joined = lookup_join(
        rows, keys.selectExpr("*", "true AS _listed"), key, spread_by, "left"
    )
    return joined.selectExpr(*map(quoted, rows.columns), f"{is_present} AS {name}")


def prefilter_by_key(
    rows: DataFrame, wanted: DataFrame, key: str, since: str | None = None
) -> DataFrame:
    """Drop most rows whose integer ``key`` is not in ``wanted``, without shuffling ``rows``.

    If ``since`` names a column in both, rows earlier than its value in ``wanted`` are dropped too.
    Keys are hashed into a fixed number of buckets to bound the broadcast size. This allows false
    positives but no false negatives, so the caller must apply an exact filter to the reduced data.
    """
    bucket = f"pmod({key}, {_SLOTS})"
    buckets = wanted.groupBy(*named_columns(_slot=bucket)).agg(
        *named_columns(_since=f"min({since or 0})")
    )
    join_condition = f"{bucket} = _slot" + (f" AND {since} >= _since" if since else "")
    return rows.join(F.broadcast(buckets), F.expr(join_condition), "left_semi")


def prefilter_by_bitmap(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Like `prefilter_by_key`, for larger key sets: each bucket is a bitmap of 64 consecutive keys."""
    bucket = f"pmod(shiftright({key}, 6), {_SLOTS})"
    bitmask = f"shiftleft(1L, int(({key}) & 63))"
    bitmaps = wanted.groupBy(*named_columns(_slot=bucket)).agg(
        *named_columns(_bits=f"bit_or({bitmask})")
    )
    join_condition = f"{bucket} = _slot AND (_bits & {bitmask}) != 0"
    return rows.join(F.broadcast(bitmaps), F.expr(join_condition), "left_semi")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the number of observations.

    Spark estimates table sizes from file sizes. Series compress to a few bytes per row, so it would
    otherwise treat millions of rows as small enough to broadcast.
    """
    return rows.hint("merge")


def with_neighbours(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slot: str,
    carried: Sequence[str],
) -> DataFrame:
    """Add ``row_number``, ``lag`` and ``lead`` per key as ``place``, ``previous`` and ``next``.

    ``previous`` and ``next`` are structs of the ``order`` and ``carried`` columns. ``slot`` is a
    bucketing expression that must be non-decreasing in ``order``. Each bucket of a key is sorted
    independently, and the cross-bucket window sees only one summary row per bucket. ``key`` must
    not be null, and ``order`` must have no ties.
    """
    # Wrap the bucket in a struct to make the join on it null-safe.
    bucketed = rows.selectExpr(
        "*",
        f"struct({slot}) AS _slot",
        f"struct({comma_join([*order, *carried])}) AS _row",
    )
    key_window = f"OVER (PARTITION BY {comma_join(key)} ORDER BY _slot)"
    bucket_window = (
        f"OVER (PARTITION BY {comma_join(key)}, _slot ORDER BY {comma_join(order)})"
    )
    boundaries = (
        bucketed.groupBy(*key, "_slot")
        .agg(*named_columns(n_rows="count(*)", head="min(_row)", tail="max(_row)"))
        .selectExpr(
            *key,
            "_slot",
            f"sum(n_rows) {key_window} - n_rows AS _n_before",
            f"lag(tail) {key_window} AS _before",
            f"lead(head) {key_window} AS _after",
        )
    )
    return bucketed.join(never_broadcast(boundaries), [*key, "_slot"]).selectExpr(
        *rows.columns,
        f"_n_before + row_number() {bucket_window} AS place",
        f"coalesce(lag(_row) {bucket_window}, _before) AS previous",
        f"coalesce(lead(_row) {bucket_window}, _after) AS next",
    )


def with_next_row(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slots: Sequence[str],
    carried: Sequence[str],
) -> DataFrame:
    """Add only the ``next`` column of `with_neighbours`, using hierarchical buckets.

    ``slots`` lists bucketing expressions from finest to coarsest. Only the first and last row of
    each bucket advance to the next level, so even a hot key whose rows share a timestamp is never
    processed in a single task.
    """
    row_struct = f"struct({comma_join([*order, *carried])})"
    result = rows.selectExpr(
        "*", f"IF(false, {row_struct}, NULL) AS next", "true AS _is_border"
    )
    for bucket in [*slots, "0"]:
        partition_by = f"{comma_join(key)}, IF(_is_border, {bucket}, NULL), IF(_is_border, NULL, hash({row_struct}))"
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {comma_join(order)})"
        is_interior = f"lag(true, 1, false) {window} AND lead(true, 1, false) {window}"
        result = result.selectExpr(
            *rows.columns,
            f"coalesce(next, lead({row_struct}) {window}) AS next",
            f"_is_border AND NOT ({is_interior}) AS _is_border",
        )
    return result.drop("_is_border")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    n_salts = max(
        _MIN_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.selectExpr("*", f"pmod(xxhash64({spread_by}), {n_salts}) AS _salt")
