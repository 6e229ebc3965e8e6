"""Series catalog lookups.

The store keeps one entry per series, but an external catalog may contain duplicates. Joining
through these functions never causes row fan-out.
"""

from pyspark.sql import DataFrame

from macroloom.operators.ordering import first_row_per_group
from macroloom.operators.skew import with_exists_flag
from macroloom.schemas import SERIES_KEY


def get_latest_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog, keeping the most recently added entry for each series."""
    return first_row_per_group(catalog, SERIES_KEY, "catalog_id DESC")


def with_catalog_flag(df: DataFrame, catalog: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``catalogued`` flag, true if the row's series key has an exact match in the catalog."""
    return with_exists_flag(df, catalog, SERIES_KEY, spread_by, "catalogued")
