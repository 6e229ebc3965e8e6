"""Global row numbers and ranks that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import comma_join, named_columns
from macroloom.operators.skew import salted_join
from macroloom.sources.scratch import checkpoint_df

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
PARTITION_ROW_INDEX = f"(monotonically_increasing_id() & {(1 << 33) - 1})"

# Ranks are computed in log-scale buckets about 6% wide, up to the maximum decimal value.
_BUCKETS_PER_LOG_UNIT = 16
_MAX_RANGE_BUCKET = 88 * _BUCKETS_PER_LOG_UNIT


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1.

    The sort runs eagerly and is checkpointed, so its sampled range partition boundaries cannot
    change afterwards. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint_df(df.orderBy(*order_by))
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = (
        f"array({comma_join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return sorted_df.selectExpr(
        "*", f"{offset_sql} + {PARTITION_ROW_INDEX} AS {output_col}"
    )


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Sort and rank the rows by ``value_col`` descending, nulls first. Ties share a rank.

    Evaluation is lazy, so a view over the result stays current. Distinct values are counted and
    ranked within narrow buckets, then offset by the total row count of all higher buckets.
    """
    log_magnitude = f"least(log1p(abs(double({value_col}))) * {_BUCKETS_PER_LOG_UNIT}, {_MAX_RANGE_BUCKET})"
    bucket = f"int(coalesce(floor(sign({value_col}) * {log_magnitude}), {_MAX_RANGE_BUCKET}))"
    # Wrap the value in a struct to make the join key null-safe.
    keyed_df = df.selectExpr("*", f"struct({value_col}) AS _tier")
    value_counts = df.groupBy(value_col).agg(
        *named_columns(_n="count(*)", _range=bucket)
    )
    bucket_offsets = (
        value_counts.groupBy(F.col("_range").alias("own"))
        .agg(*named_columns(total="sum(_n)"))
        .selectExpr("*", f"explode(sequence(-{_MAX_RANGE_BUCKET}, own)) AS _range")
        .groupBy("_range")
        .agg(*named_columns(_n_above="sum(IF(own > _range, total, 0))"))
    )
    offset_in_bucket = (
        f"sum(_n) OVER (PARTITION BY _range ORDER BY {value_col} DESC NULLS FIRST) - _n"
    )
    ranks = value_counts.join(bucket_offsets, "_range").selectExpr(
        f"struct({value_col}) AS _tier",
        f"1 + _n_above + {offset_in_bucket} AS {output_col}",
    )
    all_cols_sql = comma_join(df.columns)
    ranked_df = salted_join(keyed_df, ranks, ["_tier"], all_cols_sql).select(
        *df.columns, output_col
    )
    return ranked_df.orderBy(output_col, F.expr(f"hash({all_cols_sql})"))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark keeps only ``n`` rows per group and partition before the shuffle, so skewed keys are safe.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {comma_join(group_cols)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number} AS {output_col}").filter(
        f"{output_col} <= {n}"
    )


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")
