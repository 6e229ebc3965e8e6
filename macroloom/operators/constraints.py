"""Database-style constraint checks, which Parquet cannot enforce on its own."""

import math
from functools import reduce

from pyspark.sql import DataFrame

from macroloom.functions.sql import comma_join, literal, named_columns
from macroloom.operators.skew import with_exists_flag
from macroloom.schemas import (
    CATALOG,
    MAX_COLUMN_LENGTHS,
    OBSERVATIONS,
    STORED_FEATURES,
    KeyedTable,
)

UNIQUE_KEY_CONSTRAINT = "key_unique"
FOREIGN_KEY_CONSTRAINT = "series_catalogued"

# Target keys per task. A hash table of this size takes a few hundred megabytes.
_TASK_KEYS = 2_000_000


def raise_violation_sql(table: KeyedTable, constraint: str) -> str:
    """Return a SQL expression that raises an error naming the violated constraint."""
    return f"raise_error('a row of {table.name} breaks {constraint}')"


def enforce_schema(df: DataFrame, table: KeyedTable) -> DataFrame:
    """Select the table's columns and cast them to their declared types.

    Invalid rows raise an error when evaluated. The surrogate id is set to null, because only the
    table may assign it.
    """
    columns = {}
    for column, sql_type in table.columns.items():
        column_sql = f"CAST({column} AS {sql_type})"
        for name, is_violated in _build_column_checks(table, column).items():
            column_sql = (
                f"IF({is_violated}, {raise_violation_sql(table, name)}, {column_sql})"
            )
        columns[column] = (
            f"CAST(NULL AS {sql_type})" if column == table.surrogate_id else column_sql
        )
    return df.select(*named_columns(**columns))


def count_with_foreign_key_check(
    df: DataFrame, table: KeyedTable, parent_df: DataFrame | None
) -> int:
    """Count the rows, raising an error if a foreign key has no match in ``parent_df``."""
    if parent_df is None:
        return df.count()
    foreign_key = table.references.key
    tagged_keys = df.selectExpr(*foreign_key, "true AS is_row").union(
        parent_df.selectExpr(*foreign_key, "false")
    )
    count_sql = f"IF(every(is_row), {raise_violation_sql(table, FOREIGN_KEY_CONSTRAINT)}, count_if(is_row))"
    key_counts = tagged_keys.groupBy(*foreign_key).agg(*named_columns(n_rows=count_sql))
    return key_counts.selectExpr("coalesce(sum(n_rows), 0)").first()[0]


def find_batch_violations(
    df: DataFrame, table: KeyedTable, parent_df: DataFrame | None, batch_col: str
) -> DataFrame:
    """Return each invalid batch, with the names of its violated constraints in ``constraints``.

    A row that fails a column check is not also reported as a foreign or unique key violation.
    """
    input_cols = [column for column in table.columns if column != table.surrogate_id]
    checks = {
        name: sql
        for column in input_cols
        for name, sql in _build_column_checks(table, column).items()
    }
    if parent_df is not None:
        foreign_key = table.references.key
        df = with_exists_flag(
            df, parent_df, foreign_key, comma_join([batch_col, *table.key]), "_known"
        )
        checks[FOREIGN_KEY_CONSTRAINT] = (
            f"NOT _known AND ({' OR '.join(checks.values())}) IS NOT TRUE"
        )
    key_violations = df.groupBy(batch_col, *table.key).agg(
        *named_columns(
            **{name: f"count_if({sql}) > 0" for name, sql in checks.items()},
            _n="count(*)",
        )
    )
    violated_names = comma_join(
        f"IF(any({name}), '{name}', NULL)" for name in [*checks, UNIQUE_KEY_CONSTRAINT]
    )
    return (
        key_violations.selectExpr(
            "*", f"_n > 1 AND NOT ({' OR '.join(checks)}) AS {UNIQUE_KEY_CONSTRAINT}"
        )
        .groupBy(batch_col)
        .agg(*named_columns(constraints=f"array_compact(array({violated_names}))"))
        .filter("size(constraints) > 0")
    )


def build_constraint_report(
    catalog: DataFrame, observations: DataFrame, features: DataFrame
) -> DataFrame:
    """Count the violations of each constraint on the three main tables.

    The store already enforces these constraints. Use this to validate externally produced tables.
    """
    orphan_counts = (
        observations.groupBy(*CATALOG.key)
        .agg(*named_columns(**{FOREIGN_KEY_CONSTRAINT: "count(*)"}))
        .join(catalog, CATALOG.key, "left_anti")
    )
    return (
        count_table_violations(catalog, CATALOG)
        .union(count_table_violations(observations, OBSERVATIONS))
        .union(count_table_violations(features, STORED_FEATURES))
        .union(_sum_violations(orphan_counts, OBSERVATIONS, [FOREIGN_KEY_CONSTRAINT]))
    )


def count_table_violations(df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the violation count for each not-null, length and unique constraint of a table.

    The input is counted eagerly to size the partitions so that each task's keys fit in memory.
    """
    violation_flags = {
        name: f"int({is_violated})"
        for column in table.columns
        for name, is_violated in _build_column_checks(table, column).items()
    }
    reports = [
        _sum_violations(
            df.select(*named_columns(**violation_flags)), table, list(violation_flags)
        )
    ]
    keys_by_constraint = {UNIQUE_KEY_CONSTRAINT: df.select(*table.key)}
    if id_col := table.surrogate_id:
        keys_by_constraint[f"{id_col}_unique"] = df.select(id_col).dropna()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(df.count() / _TASK_KEYS))
    for name, keys in keys_by_constraint.items():
        # Repartition first: map-side aggregation cannot reduce unique keys and would only spill.
        grouped = keys.repartition(n_partitions, *keys.columns).groupBy(*keys.columns)
        reports.append(
            _sum_violations(
                grouped.agg(*named_columns(**{name: "count(*) - 1"})), table, [name]
            )
        )
    return reduce(lambda acc, report: acc.union(report), reports)


def _sum_violations(
    counts: DataFrame, table: KeyedTable, constraints: list[str]
) -> DataFrame:
    return (
        counts.agg(
            *named_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in constraints}
            )
        )
        .selectExpr(f"{literal(table.name)} AS table_name", "*")
        .unpivot("table_name", constraints, "constraint_name", "n_violations")
    )


def _build_column_checks(table: KeyedTable, column: str) -> dict[str, str]:
    """Map each of a column's constraint names to a SQL predicate that is true on violation."""
    checks = {}
    if column in (*table.key, *table.required):
        checks[f"{column}_not_null"] = f"{column} IS NULL"
    if column in table.length_limited:
        checks[f"{column}_length"] = f"length({column}) > {MAX_COLUMN_LENGTHS[column]}"
    return checks
