"""Common activity factor per panel: the first principal component of its series' changes.

A panel can have any number of series, but its number of months is bounded. Narrow panels are
decomposed directly with SVD. Wide panels are split into blocks of series, and Spark sums the blocks'
month-by-month cross-product (Gram) matrices. The leading eigenvector of that sum is the same factor.
"""

import numpy as np
from pyspark.sql import DataFrame

from macroloom.functions.dates import month_index, month_start
from macroloom.functions.numeric import ZERO_VARIANCE_TOLERANCE
from macroloom.functions.sql import named_columns
from macroloom.operators.packed import map_rows, collect_sorted_arrays
from macroloom.operators.series import compute_series_changes
from macroloom.operators.skew import with_group_aggregates
from macroloom.schemas import SERIES_KEY
from macroloom.sources.scratch import checkpoint_df

_PANEL_COLUMNS = ["panel_id", "n_series", "total_squares"]
_COMPONENT_SCHEMA = "month array<int>, factor array<double>, explained double"

# Magnitudes within this relative tolerance count as tied when choosing the factor's sign.
_TIE_TOLERANCE = 1e-12


def extract_common_factor(
    monthly_df: DataFrame,
    min_changes: int = 24,
    min_series: int = 3,
    block_series: int = 2000,
) -> DataFrame:
    """Return each panel's unit-norm factor by month, along with its explained variance ratio.

    Changes are standardized per series, and missing values are imputed as 0. The sign is chosen so
    that the largest-magnitude entry is positive. Each task holds at most roughly ``block_series``
    series of any one panel.
    """
    series_df = checkpoint_df(_standardize_changes(monthly_df, min_changes))
    series_df = with_group_aggregates(
        series_df,
        ["panel_id"],
        spread_by="series_id",
        n_series=("sum", "1"),
        total_squares=("sum", "size(score) - 1"),
    ).filter(f"n_series >= {min_series}")

    block_key = named_columns(
        block=f"pmod(xxhash64(series_id), ceil(n_series / {block_series}))"
    )
    blocks_df = (
        series_df.groupBy(*_PANEL_COLUMNS, *block_key)
        .agg(
            *named_columns(
                members="sort_array(collect_list(struct(series_id, month, score)))"
            )
        )
        .selectExpr(
            *_PANEL_COLUMNS,
            "transform(members, m -> size(m.score)) AS sizes",
            "flatten(members.month) AS months",
            "flatten(members.score) AS scores",
        )
    )
    input_cols = ["sizes", "months", "scores"]
    narrow_blocks_df = blocks_df.filter(f"n_series <= {block_series}")
    components_df = map_rows(
        narrow_blocks_df, _component_from_block, input_cols, _COMPONENT_SCHEMA
    )
    if not series_df.filter(f"n_series > {block_series}").isEmpty():
        wide_components_df = _compute_wide_components(
            blocks_df.filter(f"n_series > {block_series}"), input_cols
        )
        components_df = components_df.unionByName(wide_components_df)

    return components_df.selectExpr(
        *_PANEL_COLUMNS, "explained", "inline(arrays_zip(month, factor))"
    ).selectExpr(
        "panel_id",
        f"{month_start('month')} AS month_start",
        "factor",
        "n_series",
        "explained / total_squares AS variance_share",
    )


def _standardize_changes(monthly_df: DataFrame, min_changes: int) -> DataFrame:
    point_expr = (
        f"struct({month_index('month_start')} AS month, first_difference AS change)"
    )
    return (
        compute_series_changes(monthly_df)
        .filter("first_difference IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                points=f"collect_list({point_expr})",
                mean="avg(first_difference)",
                deviation="stddev(first_difference)",
            )
        )
        .filter(
            f"size(points) >= {min_changes} AND deviation > {ZERO_VARIANCE_TOLERANCE}"
        )
        .selectExpr(
            *SERIES_KEY,
            "points.month AS month",
            "transform(points.change, change -> (change - mean) / deviation) AS score",
        )
    )


def _compute_wide_components(blocks_df: DataFrame, input_cols: list[str]) -> DataFrame:
    output_schema = "month_a array<int>, month_b array<int>, product array<double>"
    cross_products_df = (
        map_rows(blocks_df, _compute_cross_products, input_cols, output_schema)
        .selectExpr(*_PANEL_COLUMNS, "inline(arrays_zip(month_a, month_b, product))")
        .groupBy(*_PANEL_COLUMNS, "month_a", "month_b")
        .agg(*named_columns(product="sum(product)"))
    )
    matrices_df = collect_sorted_arrays(
        cross_products_df,
        _PANEL_COLUMNS,
        month_a="month_a",
        month_b="month_b",
        product="product",
    )
    return map_rows(
        matrices_df,
        _component_from_cross_products,
        ["month_a", "month_b", "product"],
        _COMPONENT_SCHEMA,
    )


def _build_score_matrix(
    sizes: np.ndarray, months: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct months and its series-by-month matrix of z-scores."""
    unique_months, column_indices = np.unique(months, return_inverse=True)
    matrix = np.zeros((len(sizes), len(unique_months)))
    matrix[np.repeat(np.arange(len(sizes)), sizes), column_indices] = np.nan_to_num(
        scores
    )
    return unique_months, matrix


def _component_from_block(
    sizes: np.ndarray, months: np.ndarray, scores: np.ndarray
) -> dict:
    unique_months, matrix = _build_score_matrix(sizes, months, scores)
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    return _build_component(unique_months, right_vectors[0], singular_values[0] ** 2)


def _compute_cross_products(
    sizes: np.ndarray, months: np.ndarray, scores: np.ndarray
) -> dict:
    unique_months, matrix = _build_score_matrix(sizes, months, scores)
    i, j = np.tril_indices(len(unique_months))
    return {
        "month_a": unique_months[i],
        "month_b": unique_months[j],
        "product": (matrix.T @ matrix)[i, j],
    }


def _component_from_cross_products(
    month_a: np.ndarray, month_b: np.ndarray, product: np.ndarray
) -> dict:
    unique_months = np.unique(month_a)
    lower_triangle = np.zeros((len(unique_months), len(unique_months)))
    lower_triangle[
        unique_months.searchsorted(month_a), unique_months.searchsorted(month_b)
    ] = product
    eigenvalues, eigenvectors = np.linalg.eigh(lower_triangle, UPLO="L")
    return _build_component(unique_months, eigenvectors[:, -1], eigenvalues[-1])


def _build_component(
    unique_months: np.ndarray, eigenvector: np.ndarray, eigenvalue: float
) -> dict:
    magnitudes = np.abs(eigenvector)
    max_index = np.argmax(magnitudes >= magnitudes.max() * (1 - _TIE_TOLERANCE))
    factor = eigenvector * np.sign(eigenvector[max_index])
    return {"month": unique_months, "factor": factor, "explained": eigenvalue}
