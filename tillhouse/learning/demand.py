"""Demand forecasting and discount response by product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row

from tillhouse.operators.frames import aggregate, filter_not_null
from tillhouse.storage.scratch import materialize

FORECAST_COLUMNS = ("product_category", "sale_date", "quantity")
RESPONSE_COLUMNS = ("product_category", "quantity", "discount_percent")

HORIZON_DAYS = 28
RECENT_DAYS = 84
YEAR_DAYS = 364

# Lookback periods as predicates on `day`, the offset in days from the forecast start date.
_PERIOD_FILTERS = {
    "recent": f"day >= -{RECENT_DAYS}",
    "recent_last_year": f"day BETWEEN -{YEAR_DAYS + RECENT_DAYS} AND -{YEAR_DAYS + 1}",
    "horizon_last_year": f"day BETWEEN -{YEAR_DAYS} AND {HORIZON_DAYS - YEAR_DAYS - 1}",
    "year": f"day >= -{YEAR_DAYS}",
}
_UNITS_BY_PERIOD = {
    name: f"greatest(sum(IF({condition}, units, 0)), 0)"
    for name, condition in _PERIOD_FILTERS.items()
}

# Prior strength: at this many units, a category's own seasonality and the chain-wide seasonality have equal weight.
SEASONALITY_PRIOR_UNITS = 30


def _estimate_daily_levels(history: DataFrame, chain_stats: Row) -> DataFrame:
    """Estimate each category's mean daily units over the forecast horizon.

    Uses smoothed sales from the same weeks last year, scaled by chain-wide year-over-year growth. Categories with
    less than a year and a quarter of history fall back to their recent daily average.
    """
    categories = aggregate(
        history, ["product_category"], known_days="-min(day)", **_UNITS_BY_PERIOD
    )
    level = f"recent / least(greatest(known_days, 7), {RECENT_DAYS})"
    if chain_stats.recent_last_year and chain_stats.year:
        expected_units = f"year * {chain_stats.horizon_last_year / chain_stats.year}D"
        seasonal_factor = f"(horizon_last_year + {SEASONALITY_PRIOR_UNITS}) / ({expected_units} + {SEASONALITY_PRIOR_UNITS})"
        seasonal_level = f"{expected_units} * {seasonal_factor} * {chain_stats.recent / chain_stats.recent_last_year}D / {HORIZON_DAYS}"
        level = f"IF(known_days >= {YEAR_DAYS + RECENT_DAYS} AND recent > 0, {seasonal_level}, {level})"
    return categories.selectExpr("product_category", f"{level} AS level")


def forecast_demand(sales: DataFrame, start_date: date) -> DataFrame:
    """Return actual, baseline and forecast daily units per category for the four weeks from `start_date`.

    The baseline repeats the week before `start_date`. The forecast uses only earlier sales and multiplies a daily
    level by chain-wide weekday factors. A skewness correction then lowers it from the mean to the median of the
    daily total, because the median minimizes absolute error.
    """
    dated_sales = filter_not_null(sales, "product_category", "sale_date").selectExpr(
        "*", f"datediff(sale_date, '{start_date}') AS day"
    )
    daily_sales = materialize(
        aggregate(
            dated_sales.filter(f"day < {HORIZON_DAYS}"),
            ["product_category", "day"],
            units="coalesce(sum(quantity), 0)",
            squares="sum(pow(quantity, 2))",
            cubes="sum(pow(quantity, 3))",
        )
    )
    history = daily_sales.filter("day < 0")

    # Use medians of chain-wide daily values so that one mistyped quantity cannot distort the weekday factors or skew.
    chain_daily = aggregate(
        history,
        ["day"],
        units="sum(units)",
        skew="try_divide(sum(cubes), 6 * sum(squares))",
    )
    weekday_filters = (
        f"{_PERIOD_FILTERS['year']} AND pmod(day, 7) = {n}" for n in range(7)
    )
    weekday_medians = ", ".join(
        f"median(abs(units)) FILTER (WHERE {condition})"
        for condition in weekday_filters
    )
    median_aggregates = {
        "weekdays": f"array({weekday_medians})",
        "skew": "greatest(median(skew), 0)",
    }
    chain_stats = aggregate(
        chain_daily, [], **median_aggregates, **_UNITS_BY_PERIOD
    ).first()
    smoothed_units = [
        (units or 0) + SEASONALITY_PRIOR_UNITS for units in chain_stats.weekdays
    ]
    weekday_factors = ", ".join(
        f"{7 * units / sum(smoothed_units)}D" for units in smoothed_units
    )

    units_by_day = "map_from_entries(collect_list((day, units)))"
    actuals = aggregate(
        daily_sales.filter("day >= -7"), ["product_category"], units_on=units_by_day
    )
    return (
        _estimate_daily_levels(history, chain_stats)
        .join(actuals, "product_category", "left")
        .selectExpr("*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS day")
        .selectExpr(
            "product_category",
            f"DATE '{start_date}' + day AS sale_date",
            "coalesce(units_on[day], 0) AS actual_units",
            "coalesce(units_on[day % 7 - 7], 0) AS baseline_units",
            f"greatest(level * array({weekday_factors})[day % 7] - {chain_stats.skew}D, 0) AS forecast_units",
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline from `forecast_demand`."""
    return forecast.selectExpr(
        "sum(abs(forecast_units - actual_units)) AS forecast_error",
        "sum(abs(baseline_units - actual_units)) AS baseline_error",
    )


def fit_discount_slopes(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of sale line quantity on discount for each category, excluding returns."""
    categories = aggregate(
        sales.filter(
            "product_category IS NOT NULL AND quantity > 0 AND discount_percent BETWEEN 0 AND 100"
        ),
        ["product_category"],
        line_count="count(*)",
        discounts_vary="min(discount_percent) < max(discount_percent)",
        only_quantity="IF(min(quantity) = max(quantity), min(quantity), NULL)",
        **{
            stat: f"regr_{stat}(quantity, discount_percent)"
            for stat in ("slope", "intercept", "r2")
        },
    )
    return categories.selectExpr(
        "product_category",
        "line_count",
        "IF(discounts_vary, nvl2(only_quantity, 0D, slope), NULL) AS slope",
        "IF(discounts_vary, coalesce(only_quantity, intercept), NULL) AS intercept",
        "IF(discounts_vary AND only_quantity IS NULL, r2, NULL) AS r_squared",
    )
