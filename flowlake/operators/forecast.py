"""Hourly traffic forecasts built from aggregates and per-series windows.

Per series: hourly values, zero-filled between the series' first and last
hour; a least-squares line of value on hour index (``regr_slope`` and
``regr_intercept``); with at least 48 points, the mean residual per hour of day
is added as a daily profile; the interval is ± z times the root mean square of
what remains, z being the standard normal quantile at (1 + width) / 2; every
output is floored at 0. A one-point series repeats its value with NULL bounds.

The first hourly aggregate reduces the raw rows; after it everything is a
window over one series' hourly rows, so the work grows with the number of
series and hours of history, not with the flows behind them.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ONE_HOUR = "INTERVAL 1 HOUR"
SEASONAL_MIN_POINTS = 48


def _hours_between(start: Column, end: Column) -> Column:
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("double")


def forecast_series(history: DataFrame, keys: list[str], values: list[str], hours: int = 12,
                    width: float = 0.95, shared_horizon: bool = False) -> DataFrame:
    """Forecast each value column of ``history`` (keys, ds, values) past its last hour.

    The horizon is the series' last hour + ``hours``, or with ``shared_horizon``
    the latest hour of any series + ``hours``. The fit, the hour-of-day profile
    and the spread are window aggregates over each series' hourly rows, so the
    history is read once and nothing is joined; the profile travels to the
    future hours as a map of at most 24 entries.
    """
    z = NormalDist().inv_cdf((1 + width) / 2)
    keys = list(keys)
    series = Window.partitionBy(*keys)
    first, last = F.min("ds").over(series), F.max("ds").over(series)
    # Each hour also stands for the empty ones up to the next.
    until = F.coalesce(F.lead("ds").over(series.orderBy("ds")) - F.expr(ONE_HOUR), F.col("ds"))
    filled = (history.select("*", first.alias("first"), last.alias("last"), until.alias("until"))
              .select("*", F.explode(F.sequence("ds", "until", F.expr(ONE_HOUR))).alias("hour"))
              .select(*keys, F.col("hour").alias("ds"), "last", _hours_between(F.col("first"), F.col("hour")).alias("t"),
                      F.hour("hour").alias("hod"),
                      *[F.when(F.col("hour") == F.col("ds"), F.coalesce(F.col(v).cast("double"), F.lit(0.0)))
                        .otherwise(0.0).alias(v) for v in values]))
    fitted = filled.select(
        "*", F.count(F.lit(1)).over(series).alias("n"),
        *[c for v in values for c in (F.regr_slope(v, "t").over(series).alias(f"b_{v}"),
                                      F.regr_intercept(v, "t").over(series).alias(f"a_{v}"))])
    resid = fitted.select("*", *[(F.col(v) - (F.col(f"a_{v}") + F.col(f"b_{v}") * F.col("t"))).alias(f"r_{v}")
                                 for v in values])
    by_hour = Window.partitionBy(*keys, "hod")
    seasonal = F.col("n") >= SEASONAL_MIN_POINTS
    resid = resid.select("*", *[F.when(seasonal, F.avg(f"r_{v}").over(by_hour)).alias(f"s_{v}") for v in values])
    spread = resid.select(
        "*",
        *[F.sqrt(F.avg(F.pow(F.col(f"r_{v}") - F.coalesce(f"s_{v}", F.lit(0.0)), 2)).over(series)).alias(f"sd_{v}")
          for v in values],
        *[F.map_from_entries(F.collect_set(F.struct("hod", f"s_{v}")).over(series))
          .alias(f"season_{v}") for v in values])
    # One row per series, so a window over all of them stays small.
    latest = F.max("last").over(Window.partitionBy()) if shared_horizon else F.col("last")
    last_rows = spread.where(F.col("ds") == F.col("last")).withColumn("horizon", latest + F.expr(f"INTERVAL {hours} HOURS"))
    future = last_rows.select(
        "*", F.explode(F.sequence(F.col("last") + F.expr(ONE_HOUR), "horizon", F.expr(ONE_HOUR))).alias("future"))
    t_future = F.col("t") + _hours_between(F.col("last"), F.col("future"))
    single = F.col("n") == 1
    columns = []
    for v in values:
        season = F.coalesce(F.element_at(F.col(f"season_{v}"), F.hour("future")), F.lit(0.0))
        point = F.when(single, F.col(v)).otherwise(F.col(f"a_{v}") + F.col(f"b_{v}") * t_future + season)
        sd = F.col(f"sd_{v}")
        columns += [F.greatest(point, F.lit(0.0)).alias(f"{v}_forecast"),
                    F.when(~single, F.greatest(point - z * sd, F.lit(0.0))).alias(f"{v}_lower"),
                    F.when(~single, F.greatest(point + z * sd, F.lit(0.0))).alias(f"{v}_upper")]
    return (future.select(*keys, F.col("future").alias("ds"), *columns)
            .orderBy(*[F.col(k).asc_nulls_first() for k in keys], "ds"))


def hourly_history(flows: DataFrame, keys: list[str]) -> DataFrame:
    """Observed hours per series: flow_count and unrounded total_gb; NULL times left out."""
    return (flows.where(F.col("ingestion_time").isNotNull())
            .groupBy(*keys, F.date_trunc("hour", "ingestion_time").alias("ds"))
            .agg(F.count(F.lit(1)).alias("flow_count"),
                 (F.sum("in_bytes") / 1073741824.0).alias("total_gb")))


def forecast_traffic(flows: DataFrame, hours: int = 12, width: float = 0.95) -> DataFrame:
    """Hourly flow count and gigabytes for ``hours`` hours after the last observed hour."""
    return forecast_series(hourly_history(flows, []), [], ["flow_count", "total_gb"], hours, width)


def forecast_by_protocol(flows: DataFrame, hours: int = 12, width: float = 0.90) -> DataFrame:
    """Hourly flow count per protocol name, all series up to the latest hour + ``hours``."""
    history = hourly_history(flows, ["protocol_name"]).drop("total_gb")
    return forecast_series(history, ["protocol_name"], ["flow_count"], hours, width,
                           shared_horizon=True)
