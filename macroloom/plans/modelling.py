"""Modelling jobs: per-panel VAR fitting and reporting, and out-of-sample model evaluation."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from macroloom.functions.dates import month_start
from macroloom.models import autoregression
from macroloom.models.experiments import Experiment
from macroloom.models.var import dynamics, reports
from macroloom.models.var.data import VarSettings, pack_panel_histories, build_var_input
from macroloom.models.var.estimation import fit_panels
from macroloom.models.var.resampling import FIRST_FORECAST_ORIGIN, backtest
from macroloom.operators.alignment import monthly_long
from macroloom.sources.files import publish_parquet, write_parquet
from macroloom.sources.folders import VersionedFolder, Folder
from macroloom.sources.scratch import cached

_PREPROCESSING_DESCRIPTION = (
    "month-end values in differences or log differences, complete months only"
)


@dataclass(frozen=True)
class VarStudy:
    """The result tables of one modelling run. All are derived from the same fitted models."""

    fit_stats: DataFrame
    coefficients: DataFrame
    residual_correlation: DataFrame
    forecast: DataFrame


def fit_models(observations_df: DataFrame, settings: VarSettings) -> DataFrame:
    """Fit a VAR to each panel's long-format observations and return one model row per panel."""
    return fit_panels(
        pack_panel_histories(build_var_input(observations_df, settings), settings),
        settings,
    )


def run_var_study(
    observations_df: DataFrame, settings: VarSettings, folder: Folder
) -> VarStudy:
    """Fit every panel once, save the models in ``folder``, and derive the summary and forecast."""
    models_df = publish_parquet(fit_models(observations_df, settings), folder)
    return VarStudy(
        fit_stats=reports.fit_stats(models_df, observations_df, settings),
        coefficients=reports.coefficients(models_df, settings),
        residual_correlation=reports.residual_correlation(models_df, settings),
        forecast=dynamics.forecast(models_df, settings),
    )


def run_backtest(
    observations_df: DataFrame,
    settings: VarSettings,
    folder: Folder,
    first_origin: int = FIRST_FORECAST_ORIGIN,
) -> DataFrame:
    """Backtest every panel and save the forecast errors and experiment metadata in ``folder``."""
    histories_df = pack_panel_histories(
        build_var_input(observations_df, settings), settings
    )
    with VersionedFolder(folder).publish("experiment") as version:
        errors_df = backtest(histories_df, settings, first_origin)
        errors_df = write_parquet(errors_df, version.folder / "errors")
        first_month, last_month, n_panels, relative_rmse = errors_df.selectExpr(
            "min(first_month)",
            "max(last_month)",
            f"count(*) DIV {settings.width}",
            "avg(try_divide(rmse, baseline_rmse))",
        ).first()
        Experiment(
            name="var_backtest",
            first_month=first_month,
            last_month=last_month,
            inputs=[variable.series_id for variable in settings.variables],
            preprocessing=_PREPROCESSING_DESCRIPTION,
            split=f"expanding window from each panel's first {first_origin} rows, one step ahead",
            settings={**asdict(settings), "criterion": "aic"},
            metrics={"n_panels": n_panels, "mean_rmse_over_baseline": relative_rmse},
        ).write(version.folder)
    return errors_df.drop("first_month", "last_month")


def run_forecast_experiments(observations_df: DataFrame, folder: Folder) -> DataFrame:
    """Compare the candidate models on every series and return their scores.

    The scores, the selected models and their test predictions are saved in ``folder``, along with
    experiment metadata that records their paths.
    """
    with (
        cached(
            autoregression.compare_models(monthly_long(observations_df))
        ) as comparisons_df,
        VersionedFolder(folder).publish("experiment") as version,
    ):
        results = {
            "scores": autoregression.model_scores(comparisons_df),
            "models": autoregression.selected_models(comparisons_df),
            "predictions": autoregression.held_out_predictions(comparisons_df),
        }
        saved_results = {
            name: write_parquet(df, version.folder / name)
            for name, df in results.items()
        }
        first_month, last_month, *selection_counts = comparisons_df.selectExpr(
            month_start("min(first_example)"),
            month_start("max(array_max(test_months))"),
            *(
                f"count_if(selected = {model_index})"
                for model_index in range(len(autoregression.MODEL_PARAM_COUNTS))
            ),
        ).first()
        Experiment(
            name="forecast_experiments",
            first_month=first_month,
            last_month=last_month,
            inputs=["every series in the table of models"],
            preprocessing="first differences of month-end values, with twelve complete lags",
            split="in month order: training, then a fifth for validation and a fifth for testing",
            settings={
                "regressors": autoregression.MODEL_PARAM_COUNTS,
                "examples": autoregression.MIN_EXAMPLES,
            },
            metrics={
                "n_selected": dict(
                    zip(
                        autoregression.MODEL_PARAM_COUNTS, selection_counts, strict=True
                    )
                )
            },
            model={name: (version.folder / name).path for name in saved_results},
        ).write(version.folder)
    return saved_results["scores"]
