"""Short-term forecasts per sensor. Models are trained on all but the last day and applied to the last day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.times import SECONDS_PER_MINUTE
from hallwatch.learning.linear import fit_classifier, fit_regression, get_holdout_start
from hallwatch.operators.series import minute_means
from hallwatch.sources.tables import read_table
from hallwatch.storage import materialize

# Lookback windows, as (max_lag, min_lag) in minutes, that the current level is compared with.
_LOOKBACKS = ((1, 1), (2, 2), (3, 3), (5, 4), (15, 6))
_TREND_FEATURES = (
    "level",
    "outlier_pull",
    "minute_trend",
    *(f"rise_{max_lag}" for max_lag, _ in _LOOKBACKS),
)
_VOLATILITY_FEATURES = ("recent_peak", "recent_spread")
_RECENT_MINUTES = 10
# Air temperature changes slowly. Larger changes are faults or restarts and are clipped so they don't bias the fit.
_MAX_RISE = 1.5
_MAX_CHANGE = 3.0


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(F.zeroifnull(value), F.lit(-limit)), F.lit(limit))


def _build_minute_features(
    readings: DataFrame, min_horizon: int, max_horizon: int
) -> DataFrame:
    """Return `t_now`, features of the current and earlier minutes, and the target `t_ahead` per sensor and minute.

    `t_ahead` is the highest minute mean from `min_horizon` to `max_horizon` minutes later; rows without one are dropped.
    """
    second = F.pmod(F.unix_seconds("event_time"), F.lit(SECONDS_PER_MINUTE))
    minute_stats_df = minute_means(
        readings,
        F.count("*").alias("readings"),
        F.min("temperature").alias("t_min"),
        F.max("temperature").alias("t_max"),
        F.regr_slope("temperature", second / SECONDS_PER_MINUTE).alias("slope"),
    ).withColumn(
        "level",
        F.expr(
            "if(readings > 2, (t_mean * readings - t_min - t_max) / (readings - 2), t_mean)"
        ),
    )

    sensor_window = Window.partitionBy("sensor_id").orderBy("minute")
    level = F.col("level")
    recent_window = sensor_window.rangeBetween(-_RECENT_MINUTES, 0)
    rise_cols = [
        _clip(
            level - F.avg(level).over(sensor_window.rangeBetween(-max_lag, -min_lag)),
            _MAX_RISE,
        ).alias(f"rise_{max_lag}")
        for max_lag, min_lag in _LOOKBACKS
    ]
    return minute_stats_df.select(
        "sensor_id",
        "minute",
        F.col("t_mean").alias("t_now"),
        F.max("t_mean")
        .over(sensor_window.rangeBetween(min_horizon, max_horizon))
        .alias("t_ahead"),
        "level",
        _clip(F.col("t_mean") - level, _MAX_RISE).alias("outlier_pull"),
        _clip(F.col("slope"), _MAX_RISE).alias("minute_trend"),
        *rise_cols,
        F.log1p(F.max("t_mean").over(recent_window) - F.col("t_mean")).alias(
            "recent_peak"
        ),
        F.log1p(F.avg(F.col("t_max") - F.col("t_min")).over(recent_window)).alias(
            "recent_spread"
        ),
    ).filter("t_ahead IS NOT NULL")


def _select_holdout(
    features_df: DataFrame, holdout_start: int, *columns: Column
) -> DataFrame:
    minute_start = F.timestamp_seconds(F.col("minute") * SECONDS_PER_MINUTE).alias(
        "minute_start"
    )
    return features_df.filter(F.col("minute") >= holdout_start).select(
        "sensor_id", minute_start, "t_now", *columns
    )


def forecast(readings: DataFrame, minutes_ahead: int = 5) -> DataFrame:
    """Return each minute's mean for the last day, with the actual and forecast means `minutes_ahead` later."""
    features_df = materialize(
        _build_minute_features(readings, minutes_ahead, minutes_ahead).drop(
            *_VOLATILITY_FEATURES
        )
    )
    holdout_start = get_holdout_start(readings) // SECONDS_PER_MINUTE
    change = _clip(F.col("t_ahead") - F.col("level"), _MAX_CHANGE)
    model = fit_regression(
        features_df.filter(F.col("minute") + minutes_ahead < holdout_start),
        _TREND_FEATURES,
        change,
    )
    predicted = F.col("level") + model.value()
    return _select_holdout(
        features_df,
        holdout_start,
        F.col("t_ahead").alias("t_actual"),
        predicted.alias("t_forecast"),
    )


def heat_risk(
    readings: DataFrame, limit: float = 40, minutes_ahead: int = 10
) -> DataFrame:
    """Return the risk and outcome of reaching `limit` within `minutes_ahead`, for the last day's minutes below it."""
    features_df = materialize(
        _build_minute_features(readings, 1, minutes_ahead).filter(
            F.col("t_now") < limit
        )
    )
    holdout_start = get_holdout_start(readings) // SECONDS_PER_MINUTE
    overheats = F.col("t_ahead") >= limit
    feature_cols = (*_TREND_FEATURES, *_VOLATILITY_FEATURES)
    model = fit_classifier(
        features_df.filter(F.col("minute") + minutes_ahead < holdout_start),
        feature_cols,
        overheats,
    )
    return _select_holdout(
        features_df,
        holdout_start,
        overheats.alias("overheats"),
        model.probability().alias("risk"),
    )


@job
def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sensor's temperature five minutes ahead from its recent trend.

    Returns one row per sensor and minute of the last day, which is held out from training, with the forecast and
    actual values.
    """
    return forecast(read_table(spark, data_dir, "readings"))


@job
def heat_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict overheating early enough to act on it.

    Returns one row per sensor and minute below 40 degrees on the last day, which is held out from training, with
    the `risk` of reaching 40 within ten minutes and the actual outcome.
    """
    return heat_risk(read_table(spark, data_dir, "readings"))
