"""Monthly demand per SKU from its sales of the past years and the season of the whole shop.

A SKU's year is forecast as a mix of its last years' units, and a month as the
share of the year that the shop sells then.  How much each past year counts is
learned from the year before the forecast, by weighted least squares whose sums
are taken in one aggregation.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.sales import month_of, units

#: Past years that a forecast looks at.
YEARS = 3


def first_month(lines: DataFrame, back: int = 12) -> dt.date | None:
    """The month that lies ``back`` months before that of the newest order line; None without dated lines."""
    return lines.agg(F.add_months(F.max(month_of("ordered_at")), -back).alias("start")).first()["start"]


def _season(monthly: DataFrame) -> dict[int, float]:
    """Share of each calendar month in the units of the past years; equal shares where nothing was sold."""
    sold = {row["m"]: max(0, row["units"]) for row in monthly.where(F.col("year").between(1, YEARS)).groupBy(F.month("month").alias("m")).agg(F.sum("units").alias("units")).collect()}
    total = sum(sold.values())
    return {m: sold.get(m, 0) / total if total else 1 / 12 for m in range(1, 13)}


def _weights(levels: DataFrame, season: dict[int, float]) -> list[float]:
    """How much a constant and each past year count, from forecasting the last known year by those before it."""
    terms = [F.lit(1.0), *[F.col(f"y{k}").cast("double") for k in range(2, YEARS + 2)]]
    weight = 1 / (1 + F.greatest(F.col("before") - F.col("y1"), F.lit(0)))
    squares = [F.sum(weight * a * b) for a in terms for b in terms]
    products = [F.sum(weight * a * F.col("in_season")) for a in terms]
    sums = levels.where("known").agg(*[c.alias(f"s{k}") for k, c in enumerate(squares + products)]).first()
    values = np.array([float(v or 0) for v in sums])
    size = len(terms)
    matrix = values[: size * size].reshape(size, size) * sum(share**2 for share in season.values())
    return np.linalg.lstsq(matrix, values[size * size :], rcond=None)[0].tolist()


def demand_forecast(lines: DataFrame, start: dt.date) -> DataFrame:
    """Forecast and sold units of every SKU sold before ``start``, for each of the 12 months from then on.

    Only lines dated before ``start`` enter the forecast.  Lines without SKU or
    date are left out; a missing quantity counts 0 and a return is negative.
    """
    first = F.lit(start)
    age = (F.year(first) - F.year("month")) * 12 + F.month(first) - F.month("month")
    dated = lines.where("sku is not null and ordered_at is not null").groupBy("sku", month_of("ordered_at").alias("month")).agg(units().alias("units"))
    monthly = dated.withColumn("year", F.ceil(age / 12).cast("int"))  # 1 is the last year before the start
    past = monthly.where("year >= 1")
    season = _season(past)

    def share(month: Column) -> Column:
        return F.element_at(F.array(*[F.lit(season[m]) for m in range(1, 13)]), F.month(month))

    of_year = [F.coalesce(F.sum(F.when(F.col("year") == k, F.col("units"))), F.lit(0)).alias(f"y{k}") for k in range(1, YEARS + 2)]
    in_season = F.coalesce(F.sum(F.when(F.col("year") == 1, F.col("units") * share(F.col("month")))), F.lit(0.0))
    levels = past.groupBy("sku").agg(*of_year, F.sum("units").alias("before"), in_season.alias("in_season"), F.bool_or(F.col("year") > 1).alias("known"))
    base, *counts = _weights(levels, season)
    year = sum((F.lit(count) * F.col(f"y{k}") for k, count in enumerate(counts, 1)), F.lit(base))
    months = F.explode(F.sequence(first, F.add_months(first, 11), F.expr("INTERVAL '1' MONTH")))
    ahead = levels.select("sku", year.alias("year"), months.alias("month"))
    sold = monthly.where("year < 1").select("sku", "month", F.col("units").alias("sold_units"))
    forecast = ahead.withColumn("forecast_units", F.greatest(F.col("year"), F.lit(0.0)) * share(F.col("month")))
    return forecast.join(sold, ["sku", "month"], "left").select("sku", "month", "forecast_units", F.coalesce("sold_units", F.lit(0)).alias("sold_units"))
