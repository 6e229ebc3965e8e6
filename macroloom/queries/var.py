"""Queries for the default VAR model: six variables from 1985, up to 12 lags, five-step horizon."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.models.var import cointegration, data, dynamics, reports
from macroloom.models.var.estimation import fit_pooled
from macroloom.models.var.resampling import bootstrap_bands
from macroloom.plans.modelling import fit_models, run_backtest, run_var_study
from macroloom.queries.inputs import read_observations
from macroloom.sources.scratch import create_scratch_folder

SETTINGS = data.VarSettings()


def var_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six differenced series for months with no missing values."""
    return _read_var_input(spark, data_dir).drop("levels")


def var_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses and the design matrix of an intercept and twelve lags."""
    return data.build_lag_matrix(_read_var_input(spark, data_dir), SETTINGS)


def var_select_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel's AIC for lag orders 0 to 12, flagging the minimum."""
    return reports.get_lag_order_scores(_fit_var_models(spark, data_dir))


def var_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel's coefficients with standard errors, t-statistics and p-values."""
    return reports.coefficients(_fit_var_models(spark, data_dir), SETTINGS)


def var_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel's fit status, lag order, likelihood and information criteria."""
    return reports.fit_stats(
        _fit_var_models(spark, data_dir), read_observations(spark, data_dir), SETTINGS
    )


def var_residual_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's residual covariance and correlation matrices."""
    return reports.residual_correlation(_fit_var_models(spark, data_dir), SETTINGS)


def var_residual_whiteness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each model's residuals for autocorrelation."""
    return reports.check_residual_whiteness(_fit_var_models(spark, data_dir), SETTINGS)


def var_granger_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Granger causality tests for each panel."""
    return reports.granger_causality(_fit_var_models(spark, data_dir), SETTINGS)


def var_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full modelling job, save the fitted models and return the five-step forecast."""
    folder = create_scratch_folder(spark, "var")
    return run_var_study(read_observations(spark, data_dir), SETTINGS, folder).forecast


def var_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts with standard errors and 95% prediction intervals."""
    return dynamics.forecast_intervals(_fit_var_models(spark, data_dir), SETTINGS)


def var_forecast_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast levels of rates, prices, unemployment and output by date."""
    return dynamics.forecast_levels(_fit_var_models(spark, data_dir), SETTINGS)


def var_impulse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impulse responses and the forecast error variance decomposition over two years."""
    return dynamics.compute_impulse_responses(
        _fit_var_models(spark, data_dir), SETTINGS
    )


def var_bootstrap_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impulse responses with 90% confidence bands from 200 residual bootstrap samples."""
    return bootstrap_bands(_fit_var_models(spark, data_dir), SETTINGS)


def var_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model is stable, so that its forecasts don't diverge."""
    return dynamics.check_stability(_fit_var_models(spark, data_dir), SETTINGS)


def var_pooled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled VAR(12) across all panels, so that short panels can share a model."""
    return fit_pooled(
        data.pack_panel_histories(_read_var_input(spark, data_dir), SETTINGS), SETTINGS
    )


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each panel's one-step out-of-sample errors with a mean forecast baseline."""
    folder = create_scratch_folder(spark, "backtest")
    return run_backtest(read_observations(spark, data_dir), SETTINGS, folder)


def cointegration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cointegration rank of each panel's six series in levels."""
    return cointegration.estimate_cointegration_rank(
        _read_var_input(spark, data_dir), SETTINGS
    )


def _read_var_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return data.build_var_input(read_observations(spark, data_dir), SETTINGS)


def _fit_var_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_models(read_observations(spark, data_dir), SETTINGS)
