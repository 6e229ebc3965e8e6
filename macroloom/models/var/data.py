"""Variable definitions, settings and input preparation for the VAR models."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from macroloom.functions.numeric import log_change
from macroloom.functions.sql import comma_join, literal, named_columns, quoted
from macroloom.operators.alignment import PANEL_WINDOW, monthly_wide
from macroloom.operators.extracts import filter_series
from macroloom.operators.packed import repartition_for_compute
from macroloom.schemas import MONTH_KEY
from macroloom.settings import FORWARD_FILL_MONTHS


@dataclass(frozen=True)
class Variable:
    """A series' month-over-month change, in its own units or in log points if ``logged``."""

    name: str
    series_id: str
    logged: bool = False

    @property
    def level(self) -> str:
        """The series' quoted column name in the wide monthly table."""
        return quoted(self.series_id.lower())


# Rates use first differences. Price and output indices use log differences.
DEFAULT_VARIABLES = (
    Variable("d_dgs10", "DGS10"),
    Variable("d_dgs2", "DGS2"),
    Variable("d_fedfunds", "FEDFUNDS"),
    Variable("inflation", "CPIAUCSL", logged=True),
    Variable("d_unrate", "UNRATE"),
    Variable("indpro_growth", "INDPRO", logged=True),
)


@dataclass(frozen=True)
class VarSettings:
    """VAR configuration: start month, maximum lag order, forecast horizon and variables."""

    start_month: date = date(1985, 1, 1)
    max_lag: int = 12
    horizon: int = 5
    variables: tuple[Variable, ...] = DEFAULT_VARIABLES

    def __post_init__(self) -> None:
        if self.max_lag < 1 or self.horizon < 1 or not self.variables:
            raise ValueError(
                "a model needs at least one variable, one lag and one forecast step"
            )

    @property
    def names(self) -> list[str]:
        return [variable.name for variable in self.variables]

    @property
    def width(self) -> int:
        return len(self.variables)

    @property
    def min_rows(self) -> int:
        """The minimum number of input rows for a full-rank residual covariance at ``max_lag``."""
        return (self.max_lag + 1) * (self.width + 1)

    def name_at(self, index: str) -> str:
        """Return SQL that looks up a variable's name by its zero-based index."""
        return f"array({comma_join(map(literal, self.names))})[int({index})]"


def build_var_input(observations: DataFrame, settings: VarSettings) -> DataFrame:
    """Return the months in which all variables are non-null, with the series' ``levels`` as an array.

    The start month filter is applied before differencing, so that month itself never appears.
    """
    series_ids = list(
        dict.fromkeys(variable.series_id for variable in settings.variables)
    )
    start = literal(settings.start_month)
    # Forward fill depends on earlier rows and the calendar, so push filters down only without it.
    if FORWARD_FILL_MONTHS.keys().isdisjoint(series_ids):
        observations = filter_series(observations, series_ids).filter(
            f"obs_date >= {start}"
        )

    changes = {}
    for variable in settings.variables:
        level = variable.level
        previous = f"lag({variable.level}) {PANEL_WINDOW}"
        changes[variable.name] = (
            log_change(level, previous) if variable.logged else f"{level} - {previous}"
        )
    levels = f"array({comma_join(variable.level for variable in settings.variables)})"
    return (
        monthly_wide(observations, series_ids)
        .filter(f"month_start >= {start}")
        .select(*MONTH_KEY, *named_columns(**changes, levels=levels))
        .dropna(subset=settings.names)
    )


def build_lag_matrix(inputs: DataFrame, settings: VarSettings) -> DataFrame:
    """Pair each input row with a constant and its lags. Lags are row-based and skip dropped months."""
    lags = comma_join(
        f"lag(responses, {lag}) {PANEL_WINDOW}"
        for lag in range(1, settings.max_lag + 1)
    )
    return (
        inputs.selectExpr(
            *MONTH_KEY, f"array({comma_join(settings.names)}) AS responses"
        )
        .selectExpr("*", f"concat(array(1D), {lags}) AS regressors")
        .filter("regressors IS NOT NULL")
    )


def pack_panel_histories(inputs: DataFrame, settings: VarSettings) -> DataFrame:
    """Aggregate to one row per panel, with its input rows flattened into ``history`` in month order."""
    sorted_rows = f"sort_array(collect_list(struct(month_start, array({comma_join(settings.names)}) AS row)))"
    histories = inputs.groupBy("panel_id").agg(
        *named_columns(
            n_complete="count(*)",
            first_month="min(month_start)",
            last_month="max(month_start)",
            last_levels="max_by(levels, month_start)",
            history=f"flatten({sorted_rows}.row)",
        )
    )
    return repartition_for_compute(histories, "panel_id")
