"""Hourly volume forecasts based on weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stepwell.analytics.series import Series, fill_missing_hours
from stepwell.functions.sqltext import literal


def forecast_weekly_seasonality(
    hourly: Series, train_from: datetime, forecast_from: datetime, last_hour: datetime
) -> DataFrame:
    """Return hourly ``actual`` and ``predicted`` counts, ``forecast_from`` through ``last_hour``.

    The model trains only on hours before ``forecast_from``, and keys with no counts in that period
    are excluded. The mean for each of the week's 168 hours is unbiased but noisy for sparse keys;
    the product of the hour-of-day and weekday profiles has low variance but may miss a real
    pattern. The forecast applies James-Stein shrinkage, moving from the product towards the mean
    by the fraction of their difference that noise does not explain. Every window is partitioned
    by the key, so there is a single shuffle.
    """
    key = hourly.key
    time = hourly.time
    measure = hourly.measure
    is_held_out = f"{time} >= {literal(forecast_from)}"
    features = fill_missing_hours(hourly, train_from, last_hour).rows.selectExpr(
        "*",
        f"if({is_held_out}, NULL, {measure}) AS seen",
        f"hour({time}) AS day_hour",
        f"weekday(CAST({time} AS DATE)) AS week_day",
    )
    key_window = f"OVER (PARTITION BY {key})"
    hour_of_week_window = f"OVER (PARTITION BY {key}, week_day, day_hour)"
    profiles = features.selectExpr(
        "*",
        f"avg(seen) {key_window} AS level",
        f"avg(seen) OVER (PARTITION BY {key}, day_hour) AS hour_mean",
        f"avg(seen) OVER (PARTITION BY {key}, week_day) AS day_mean",
        f"avg(seen) {hour_of_week_window} AS slot_mean",
        f"try_divide(var_samp(seen) {hour_of_week_window}, count(seen) {hour_of_week_window}) AS slot_noise",
    ).where("level > 0")
    smoothed = profiles.selectExpr(
        "*", "coalesce(hour_mean, level) * coalesce(day_mean, level) / level AS smooth"
    )
    mean_squared_diff = f"avg(pow(slot_mean - smooth, 2)) {key_window}"
    noise_ratio = f"try_divide(avg(slot_noise) {key_window}, {mean_squared_diff})"
    weighted = smoothed.selectExpr("*", f"greatest(1 - {noise_ratio}, 0) AS trust")
    return weighted.where(is_held_out).selectExpr(
        key,
        time,
        f"{measure} AS actual",
        "trust * coalesce(slot_mean, smooth) + (1 - trust) * smooth AS predicted",
    )
