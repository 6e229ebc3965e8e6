"""Twelve-month recession probability and inflation forecasts, trained on all panels.

Spark aggregates the sums of products each fit needs, so only those are collected to the driver.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row

from macroloom.functions.sql import comma_join, literal, named_columns
from macroloom.models.experiments import Experiment, FitResult
from macroloom.operators.alignment import PANEL_WINDOW
from macroloom.schemas import MONTH_KEY
from macroloom.sources.scratch import checkpoint_df

HORIZON_MONTHS = 12
TRAINING_END = date(2019, 1, 1)

RECESSION_INPUTS = ["spread_10y_3m", "real_fedfunds_rate", "industrial_production_yoy"]
INFLATION_INPUTS = ["inflation_yoy", "core_inflation_yoy", *RECESSION_INPUTS]

_PROBABILITY_EXPR = "(1 / (1 + exp(-score)))"
_LOG_LOSS_EXPR = "(greatest(score, 0) + log1p(exp(-abs(score))) - label * score)"

_MAX_NEWTON_STEPS = 100
# Newton's method converges quadratically, so after a step this small only rounding error remains.
_CONVERGENCE_TOLERANCE = 1e-6


def recession_probability(
    features: DataFrame, training_end: date = TRAINING_END, penalty: float = 1.0
) -> FitResult:
    """Fit a ridge logistic regression of the regime twelve months ahead and score every row.

    Probabilities are null unless the training set contains both classes.
    """
    examples = _build_examples(
        features, RECESSION_INPUTS, "recession_regime", "label"
    ).selectExpr(
        "*",
        f"label IS NOT NULL AND month_start < {literal(training_end)} AS is_training",
    )
    examples = checkpoint_df(examples)
    weights = _fit_logistic(examples.filter("is_training"), RECESSION_INPUTS, penalty)
    scored = examples.selectExpr(
        "*", f"{linear_score(weights, RECESSION_INPUTS)} AS score"
    )

    summary = _summarize_metrics(
        scored,
        n_training="count_if(is_training)",
        n_held_out="count_if(label IS NOT NULL AND NOT is_training)",
        held_out_log_loss=f"avg({_LOG_LOSS_EXPR}) FILTER (WHERE NOT is_training)",
    )
    experiment = Experiment(
        name="recession_probability",
        first_month=summary.first_month,
        last_month=summary.last_month,
        inputs=RECESSION_INPUTS,
        preprocessing="complete monthly feature rows, unscaled",
        split=f"trained on labelled months before {training_end}, later ones held out",
        settings={"horizon_months": HORIZON_MONTHS, "ridge_penalty": penalty},
        metrics=summary.metrics.asDict(),
        model={"kind": "logistic", "weights": weights},
    )
    predictions = scored.selectExpr(
        *MONTH_KEY, "label", "is_training", f"{_PROBABILITY_EXPR} AS probability"
    )
    return FitResult(predictions, experiment)


def inflation_forecast(
    features: DataFrame, training_end: date = TRAINING_END
) -> FitResult:
    """Fit a least-squares forecast of inflation twelve months ahead and score the holdout set.

    The holdout period starts a year after ``training_end``, once the last training label is known.
    """
    examples = _build_examples(features, INFLATION_INPUTS, "inflation_yoy", "actual")
    examples = checkpoint_df(examples.filter("actual IS NOT NULL"))
    train_filter = f"month_start < {literal(training_end)}"
    holdout_filter = (
        f"month_start >= add_months({literal(training_end)}, {HORIZON_MONTHS})"
    )
    weights = _fit_linear(examples.filter(train_filter), INFLATION_INPUTS, "actual")
    scored = examples.selectExpr(
        "*", f"{linear_score(weights, INFLATION_INPUTS)} AS predicted"
    )

    summary = _summarize_metrics(
        scored,
        n_training=f"count_if({train_filter})",
        n_held_out=f"count_if({holdout_filter})",
        held_out_mae=f"avg(abs(actual - predicted)) FILTER (WHERE {holdout_filter})",
        no_change_mae=f"avg(abs(actual - inflation_yoy)) FILTER (WHERE {holdout_filter})",
    )
    experiment = Experiment(
        name="inflation_forecast",
        first_month=summary.first_month,
        last_month=summary.last_month,
        inputs=INFLATION_INPUTS,
        preprocessing="complete monthly feature rows with a known outcome, unscaled",
        split=f"trained on months before {training_end}, held out from a year after that",
        settings={"horizon_months": HORIZON_MONTHS},
        metrics=summary.metrics.asDict(),
        model={"kind": "linear", "weights": weights},
    )
    return FitResult(
        scored.filter(holdout_filter).select(*MONTH_KEY, "actual", "predicted"),
        experiment,
    )


def linear_score(weights: Sequence[float] | None, feature_cols: Sequence[str]) -> str:
    """Return SQL for a saved model's score: the intercept (first weight) plus weighted features."""
    if weights is None:
        return "double(NULL)"
    terms = zip(weights, ["1", *feature_cols], strict=True)
    return " + ".join(f"double('{weight}') * {term}" for weight, term in terms)


def _build_examples(
    features: DataFrame, feature_cols: list[str], outcome_col: str, label_col: str
) -> DataFrame:
    label_expr = f"lead({outcome_col}, {HORIZON_MONTHS}) {PANEL_WINDOW} AS {label_col}"
    return features.selectExpr(*MONTH_KEY, *feature_cols, label_expr).dropna(
        subset=feature_cols
    )


def _summarize_metrics(df: DataFrame, **metrics: str) -> Row:
    struct_fields = comma_join(f"{expr} AS {name}" for name, expr in metrics.items())
    date_range = named_columns(
        first_month="min(month_start)", last_month="max(month_start)"
    )
    return df.agg(
        *date_range, *named_columns(metrics=f"struct({struct_fields})")
    ).first()


def _fit_linear(
    train_df: DataFrame, feature_cols: list[str], label_col: str
) -> list[float] | None:
    columns = [*feature_cols, label_col]
    moments = train_df.selectExpr(
        "count(*) AS n_rows",
        f"array({comma_join(f'avg({a})' for a in columns)}) AS means",
        f"array({comma_join(f'covar_pop({a}, {b})' for a in feature_cols for b in columns)}) AS covariances",
    ).first()
    if not moments.n_rows:
        return None
    means = np.array(moments.means)
    covariances = np.reshape(moments.covariances, (len(feature_cols), -1))
    scale = np.sqrt(covariances.diagonal())
    scale[scale == 0] = 1
    correlations = covariances[:, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlations, covariances[:, -1] / scale, rcond=1e-12)[0]
        / scale
    )
    return [float(means[-1] - means[:-1] @ slopes), *slopes.tolist()]


def _fit_logistic(
    train_df: DataFrame, feature_cols: list[str], penalty: float
) -> list[float] | None:
    """Fit by Newton's method, with one aggregation per step. Halve any step that increases the loss."""
    positive_rate = train_df.selectExpr("avg(label)").first()[0]
    if positive_rate in (None, 0, 1):
        return None
    terms = ["1", *feature_cols]
    agg_exprs = named_columns(
        loss=f"sum({_LOG_LOSS_EXPR})",
        gradient=f"array({comma_join(f'sum((p - label) * {a})' for a in terms)})",
        hessian=f"array({comma_join(f'sum(p * (1 - p) * {a} * {b})' for a in terms for b in terms)})",
    )
    ridge = np.array([0.0] + [penalty] * len(feature_cols))
    weights = np.array(
        [np.log(positive_rate / (1 - positive_rate))] + [0.0] * len(feature_cols)
    )
    step, best_loss = np.zeros_like(weights), np.inf

    for _ in range(_MAX_NEWTON_STEPS):
        score = linear_score(weights.tolist(), feature_cols)
        stats = (
            train_df.selectExpr("*", f"{score} AS score", f"{_PROBABILITY_EXPR} AS p")
            .agg(*agg_exprs)
            .first()
        )
        loss = stats.loss + ridge @ np.square(weights) / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            weights += step
            continue
        hessian = np.reshape(stats.hessian, (len(terms), -1)) + np.diag(ridge)
        step = np.linalg.solve(hessian, stats.gradient + ridge * weights)
        best_loss = loss
        weights -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights.tolist()
    raise ArithmeticError(
        f"the logistic fit didn't converge in {_MAX_NEWTON_STEPS} steps"
    )
