"""Per-series transformations, statistical tests and baseline models."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.models import smoothing
from macroloom.operators import diagnostics, outliers, rolling, series
from macroloom.operators.alignment import forward_fill_by_frequency, monthly_long
from macroloom.plans.modelling import run_forecast_experiments
from macroloom.queries.inputs import read_catalog, read_observations
from macroloom.sources.scratch import create_scratch_folder


def series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' year-over-year percent change, first difference and log difference."""
    return series.compute_series_changes(_read_monthly_long(spark, data_dir))


def resample_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to calendar quarters with mean, min, max and last value."""
    return series.resample_quarterly(read_observations(spark, data_dir))


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-year mean, standard deviation, min and max at each observation."""
    return rolling.compute_rolling_statistics(read_observations(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a series is missing values expected at its frequency."""
    observations = read_observations(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return series.find_series_gaps(forward_fill_by_frequency(observations, catalog))


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ADF unit-root test on each series, in levels and in first differences."""
    return diagnostics.run_adf_test(_read_monthly_long(spark, data_dir))


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series' monthly changes for up to twelve lags."""
    return diagnostics.compute_autocorrelation(_read_monthly_long(spark, data_dir))


def leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each panel's top five leading indicators of output growth by lagged correlation."""
    return diagnostics.find_leading_indicators(read_observations(spark, data_dir))


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hodrick-Prescott trend of each monthly series."""
    return smoothing.hodrick_prescott_filter(_read_monthly_long(spark, data_dir))


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a baseline forecast for each series using exponential smoothing."""
    return smoothing.exponential_smoothing(_read_monthly_long(spark, data_dir))


def forecast_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a tracked five-model experiment and return errors and the selected model per series."""
    experiment_dir = create_scratch_folder(spark, "experiment")
    return run_forecast_experiments(read_observations(spark, data_dir), experiment_dir)


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations more than five robust standard deviations from the rolling median."""
    return outliers.detect_series_outliers(read_observations(spark, data_dir))


def _read_monthly_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_long(read_observations(spark, data_dir))
