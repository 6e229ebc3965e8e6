"""Upsert logic. An incoming null overwrites the stored value; keys not in the batch are unchanged.

Stored and incoming rows are both treated as *versions* of their key. Each version has the number of
the batch that wrote it and a hash of its clustering columns, which the store uses to co-locate
related keys in one bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import comma_join, named_columns
from macroloom.operators.constraints import UNIQUE_KEY_CONSTRAINT, raise_violation_sql
from macroloom.operators.ordering import PARTITION_ROW_INDEX
from macroloom.schemas import KeyedTable

BATCH_NO, CLUSTER = "_batch_no", "_cluster"


def get_version_schema(table: KeyedTable) -> str:
    return f"{table.ddl}, {BATCH_NO} int, {CLUSTER} int"


def to_versioned_rows(df: DataFrame, table: KeyedTable, batch_no: int) -> DataFrame:
    return df.selectExpr(*table.columns, f"{batch_no} AS {BATCH_NO}")


def cluster_hash(table: KeyedTable) -> Column:
    return F.expr(f"hash({comma_join(table.clustered_by or table.key)})")


def repartition_by_cluster(
    df: DataFrame, table: KeyedTable, n_buckets: int
) -> DataFrame:
    """Repartition by cluster hash. The hash column is added afterwards to keep it out of the shuffle."""
    return df.repartition(n_buckets, cluster_hash(table)).withColumn(
        CLUSTER, cluster_hash(table)
    )


def merge_versions(
    versions: DataFrame, table: KeyedTable, incoming: int | None = None
) -> DataFrame:
    """Merge to one version per key, using the table's precedence and insert-only rules.

    Duplicate keys in the ``incoming`` batch raise an error. Input that is already partitioned by
    cluster is not shuffled, and filters on key columns are pushed down to the scan.
    """
    window_spec = (
        f"PARTITION BY {comma_join([CLUSTER, *table.key])}"
        f" ORDER BY {comma_join([*table.precedence, BATCH_NO])}"
    )
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    columns = {name: name for name in versions.columns}
    columns |= {
        name: f"min_by({name}, {BATCH_NO}) {unbounded_window}"
        for name in table.insert_only
    }
    is_latest = f"lead({BATCH_NO}) OVER ({window_spec}) IS NULL"
    if incoming is not None:
        is_duplicate = f"count_if({BATCH_NO} = {incoming}) {unbounded_window} > 1"
        is_latest = f"IF({is_duplicate}, {raise_violation_sql(table, UNIQUE_KEY_CONSTRAINT)}, {is_latest})"
    return (
        versions.select(*named_columns(**columns, _wins=is_latest))
        .filter("_wins")
        .drop("_wins")
    )


def with_surrogate_ids(
    merged: DataFrame, table: KeyedTable, last_id: Column, n_partitions: int
) -> DataFrame:
    """Assign unique, non-consecutive surrogate ids above ``last_id`` to rows that have none.

    Ids follow the output order of `merge_versions`, so they need no sort and are stable on retry.
    """
    offset = F.expr(
        f"{PARTITION_ROW_INDEX} * {n_partitions} + spark_partition_id() + 1"
    )
    return merged.withColumn(
        table.surrogate_id, F.coalesce(table.surrogate_id, last_id + offset)
    )
