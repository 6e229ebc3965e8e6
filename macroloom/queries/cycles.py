"""Per-panel business-cycle analysis, and cross-panel models and comparisons."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.models import breaks, clusters, nowcast, outlook, peers
from macroloom.models.experiments import FitResult
from macroloom.models.factor import extract_common_factor
from macroloom.models.switching import fit_growth_regimes
from macroloom.operators import cycles
from macroloom.operators.alignment import monthly_long
from macroloom.operators.series import compute_output_growth, compute_yield_changes
from macroloom.queries.features import macro_features
from macroloom.queries.inputs import read_observations
from macroloom.sources.scratch import create_scratch_folder


def recession_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel's recessions with their duration and the rise in unemployment."""
    return cycles.find_recession_episodes(read_observations(spark, data_dir))


def regime_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-panel feature statistics for recessions and expansions."""
    return cycles.compute_regime_feature_stats(macro_features(spark, data_dir))


def yield_curve_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yield curve inversion episodes and the months from each to the next recession."""
    return cycles.find_yield_curve_inversions(macro_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly quantiles of each feature across panels, for fan charts."""
    return cycles.compute_feature_quantiles(macro_features(spark, data_dir))


def recession_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of being in recession twelve months ahead and save the model."""
    return _save_and_get_rows(
        outlook.recession_probability(macro_features(spark, data_dir))
    )


def inflation_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast inflation twelve months ahead on held-out data and save the model."""
    return _save_and_get_rows(
        outlook.inflation_forecast(macro_features(spark, data_dir))
    )


def gdp_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast quarterly output growth after each month of the quarter and save the experiment."""
    return _save_and_get_rows(nowcast.gdp_nowcast(read_observations(spark, data_dir)))


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable segments between structural breaks in each panel's features."""
    return breaks.detect_structural_breaks(macro_features(spark, data_dir))


def regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all panels' months into four regimes and save the scaling parameters and centroids."""
    return _save_and_get_rows(
        clusters.fit_regime_clusters(macro_features(spark, data_dir))
    )


def regime_switching_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's low-growth probability without using the recession flag."""
    return fit_growth_regimes(compute_output_growth(read_observations(spark, data_dir)))


def panel_common_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one monthly common activity factor from all series in each panel."""
    return extract_common_factor(monthly_long(read_observations(spark, data_dir)))


def comoving_panel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of panels connected by strongly correlated output growth."""
    return peers.find_comoving_groups(
        compute_output_growth(read_observations(spark, data_dir))
    )


def approx_similar_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of panels with highly similar ten-year yield changes."""
    return peers.find_similar_pairs(
        compute_yield_changes(read_observations(spark, data_dir))
    )


def _save_and_get_rows(fit_result: FitResult) -> DataFrame:
    fit_result.experiment.save(
        create_scratch_folder(fit_result.rows.sparkSession, "experiment")
    )
    return fit_result.rows
