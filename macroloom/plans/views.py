"""Session-scoped temporary views for ad hoc SQL. Republishing a view replaces it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from macroloom.operators.alignment import monthly_long, monthly_wide
from macroloom.operators.features import join_stored_features
from macroloom.operators.usage import build_user_query_usage, summarize_user_usage
from macroloom.schemas import MAIN_TABLES, KeyedTable
from macroloom.sources.store import OverwriteTable, Store, StoredTable
from macroloom.sources.watching import unwatch, watch


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view as a DataFrame."""
    unwatch((df.sparkSession, name))
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_live_view(
    name: str,
    build_view: Callable[..., DataFrame],
    *tables: StoredTable | OverwriteTable
) -> None:
    """Publish ``build_view`` applied to the tables as a view that reflects any writer's commits.

    A DataFrame is bound to the files it was created from, so the view is recreated on each commit.
    """
    _refresh_view_on_commit(
        name, lambda: build_view(*(table.read() for table in tables)), *tables
    )


def publish_research_views(store: Store) -> None:
    """Publish ``monthly_long``, ``monthly_wide`` and ``monthly_features_view`` over a store.

    The views follow every later upsert into the store's folder, with no action by their readers.
    """

    def build_monthly_long_view() -> DataFrame:
        observations_df, keys = store.observations.read_clustered()
        return monthly_long(observations_df, keys=keys)

    _refresh_view_on_commit("monthly_long", build_monthly_long_view, store.observations)
    publish_live_view("monthly_wide", monthly_wide, store.observations)
    publish_live_view(
        "monthly_features_view",
        lambda observations_df, features_df: join_stored_features(
            monthly_wide(observations_df), features_df
        ),
        store.observations,
        store.features,
    )


def publish_tables(store: Store, tables: Sequence[KeyedTable] = MAIN_TABLES) -> None:
    """Publish each stored table as a view of the same name that refreshes after later upserts."""
    for spec in tables:
        publish_live_view(spec.name, lambda df: df, store.table(spec))


def publish_usage_views(statements_df: DataFrame) -> None:
    """Publish ``user_query_usage`` and ``user_usage_summary`` over attributed statements.

    Neither holds any rows, so both are as current as the tables behind ``statements``.
    """
    publish_view(build_user_query_usage(statements_df), "user_query_usage")
    publish_view(summarize_user_usage(statements_df), "user_usage_summary")


def _refresh_view_on_commit(
    name: str,
    build_view: Callable[[], DataFrame],
    *tables: StoredTable | OverwriteTable
) -> None:
    def refresh_view() -> None:
        build_view().createOrReplaceTempView(name)

    watch(
        (tables[0].folder.spark, name), [table.folder for table in tables], refresh_view
    )
