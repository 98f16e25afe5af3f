"""Forecast next year's monthly revenue per category: linear trend, multiplicative seasonality."""

from __future__ import annotations

import statistics

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forecast_revenue(
    monthly_df: DataFrame, years: range, months: int = 12
) -> DataFrame:
    """Return (category, order_month, forecast_revenue) for the first ``months`` after ``years``.

    ``monthly_df`` has (category, order_month, revenue) and is scanned twice. Other years and null
    categories are ignored. A single category is too noisy to estimate seasonality, so trend and
    seasonality are fitted on total revenue. The forecast is then allocated by each category's
    revenue share, with recent years weighted more heavily.
    """
    history_df = (
        monthly_df.dropna(subset="category")
        .withColumns({"year": F.year("order_month"), "month": F.month("order_month")})
        .filter(F.col("year").between(years[0], years[-1]))
    )
    weighted_revenue = F.sum(F.col("revenue") * (F.col("year") - years[0] + 1))
    totals = history_df.agg(
        weighted_revenue.alias("weighted"),
        F.array(*[_sum_revenue_if(F.col("year") == year) for year in years]).alias(
            "by_year"
        ),
        F.array(*[_sum_revenue_if(F.col("month") == m) for m in range(1, 13)]).alias(
            "by_month"
        ),
    ).first()

    overall_forecast = _allocate_to_months(
        _extrapolate_linear_trend(totals.by_year), totals.by_month
    )[:months]
    share = F.try_divide(
        weighted_revenue.cast("double"), F.lit(float(totals.weighted or 0))
    )
    return (
        history_df.groupBy("category")
        .agg(share.alias("share"))
        .select(
            "category",
            "share",
            F.posexplode(F.lit(overall_forecast)).alias("offset", "expected"),
        )
        .select(
            "category",
            F.make_date(F.lit(years[-1] + 1), F.col("offset") + 1, F.lit(1)).alias(
                "order_month"
            ),
            F.greatest(F.col("share") * F.col("expected"), F.lit(0.0)).alias(
                "forecast_revenue"
            ),
        )
    )


def _sum_revenue_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0)).cast(
        "double"
    )


def _extrapolate_linear_trend(yearly_totals: list[float]) -> float:
    """Predict next year's total from a least-squares fit of the yearly totals."""
    if len(yearly_totals) == 1:
        return yearly_totals[0]
    slope, intercept = statistics.linear_regression(
        range(len(yearly_totals)), yearly_totals
    )
    return intercept + slope * len(yearly_totals)


def _allocate_to_months(year_total: float, monthly_totals: list[float]) -> list[float]:
    weights = [max(revenue, 0.0) for revenue in monthly_totals]
    return [max(year_total, 0.0) * weight / (sum(weights) or 1.0) for weight in weights]
