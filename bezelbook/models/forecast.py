"""Weekly demand forecast for diamond carats."""

from collections.abc import Sequence
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook import codes
from bezelbook.functions import item_code
from bezelbook.functions.dates import utc_day
from bezelbook.functions.numbers import WEIGHT_TOTAL, zero_if_null, sum_or_zero
from bezelbook.operators.columns import ensure_columns
from bezelbook.staging import stage

WEEKS_PER_YEAR = 52

# Candidate kernel bandwidths for seasonal smoothing, in weeks.
_BANDWIDTHS = (1, 2, 3, 4, 6, 9, 13, 26)
# Weight of the zero-growth prior, in weeks. Shrinks the growth estimate for short histories.
_WEEKS_WITHOUT_GROWTH = 13
# Ridge penalty on the seasonal coefficient, as a multiple of the residual variance.
_UNCERTAINTY_FACTOR = 4


def forecast_carats(
    current_lines: DataFrame, origin: date, horizon_weeks: int = 13
) -> DataFrame:
    """Return weekly forecast and actual carats per grade, starting at `origin` (a Monday).

    A grade's level is its mean over the last year. Seasonality and growth are estimated from the
    full history pooled across grades, because a single grade's series is too noisy. The forecast
    uses only data from before `origin`. Lines without a `book_id` count as one book.
    """
    week = F.col("week")
    days_from_origin = F.datediff(utc_day("received_at"), F.lit(origin))
    orders = stage(
        ensure_columns(current_lines, ["book_id"])
        .groupBy(
            "book_id",
            item_code.grade(F.col("item_id")).alias("grade"),
            F.floor(days_from_origin / 7).cast("int").alias("week"),
        )
        .agg(F.sum("dia_wt").alias("carats"))
        .filter(F.col("grade") != codes.UNKNOWN_GRADE)
    )
    past_orders = orders.filter(week < 0)
    last_year_carats = F.when(week >= -WEEKS_PER_YEAR, F.col("carats"))
    level = F.greatest(
        sum_or_zero(last_year_carats).cast("double") / WEEKS_PER_YEAR, F.lit(0.0)
    )
    book_count = F.count_distinct(F.struct("book_id"))
    history = past_orders.groupBy(week).agg(
        sum_or_zero("carats").cast("double"), book_count
    )
    factors = compute_seasonal_factors(history.collect(), horizon_weeks)
    actuals = orders.groupBy("grade", week).agg(
        F.sum("carats").cast(WEIGHT_TOTAL).alias("carats")
    )
    return (
        past_orders.groupBy("grade")
        .agg(level.alias("level"))
        .select("grade", "level", F.posexplode(F.lit(factors)).alias("week", "factor"))
        .join(actuals, ["grade", "week"], "left")
        .select(
            "grade",
            F.date_add(F.lit(origin), week * 7).alias("week_start"),
            zero_if_null("carats").alias("actual_carats"),
            (F.col("level") * F.col("factor")).alias("forecast_carats"),
        )
    )


def compute_seasonal_factors(
    history: Sequence[tuple[int, float, int]], horizon_weeks: int
) -> list[float]:
    """Return each forecast week's expected demand relative to the last year's mean.

    `history` holds (week, carats, book count) for weeks -1, -2 and so on. Seasonality can be
    estimated from either series: carats measure it directly, while book counts are robust to a
    single very large book. The series and bandwidth are selected by leave-one-out error on weekly
    carats. Factors are shrunk towards 1 when those predictions fit poorly, so a sparse or noisy
    history gives a flat forecast.
    """
    series = np.zeros((2, -min((week for week, _, _ in history), default=0)))
    for week, *totals in history:
        series[:, week] = np.maximum(totals, 0)
    if series.shape[1] < WEEKS_PER_YEAR or not series[0, -WEEKS_PER_YEAR:].any():
        return [1.0] * horizon_weeks
    series /= series[:, -WEEKS_PER_YEAR:].mean(axis=1, keepdims=True)
    past_weeks = np.arange(-series.shape[1], 0)
    best_model = min(
        product(series, _BANDWIDTHS),
        key=lambda model: np.abs(
            _estimate_seasonal_mean(past_weeks, *model) - series[0]
        ).sum(),
    )
    predicted = _estimate_seasonal_mean(past_weeks, *best_model) - 1
    observed = series[0] - 1
    seasonal_coef = max(predicted @ observed, 0) / (
        predicted @ predicted + _UNCERTAINTY_FACTOR * np.var(observed - predicted) or 1
    )
    return np.maximum(
        1
        + seasonal_coef
        * (_estimate_seasonal_mean(np.arange(horizon_weeks), *best_model) - 1),
        0,
    ).tolist()


def _estimate_seasonal_mean(
    target_weeks: np.ndarray, values: np.ndarray, bandwidth: int
) -> np.ndarray:
    """Return a growth-adjusted, Gaussian-weighted seasonal mean, leaving out the target week."""
    prior = _WEEKS_WITHOUT_GROWTH * values.mean()
    growth = (values[WEEKS_PER_YEAR:].sum() + prior) / (
        values[:-WEEKS_PER_YEAR].sum() + prior
    )
    lag = target_weeks[:, None] - np.arange(-len(values), 0)
    circular_distance = np.minimum(lag % WEEKS_PER_YEAR, -lag % WEEKS_PER_YEAR)
    weights = np.exp(-0.5 * (circular_distance / bandwidth) ** 2) * (lag != 0)
    return np.average(
        values * growth ** (lag / WEEKS_PER_YEAR), axis=1, weights=weights
    )
