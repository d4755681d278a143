"""One-week-ahead forecasts of daily plays per genre."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import utc_date
from playledger.learning.training import holdout_start
from playledger.scratch import materialize_with_metrics

DAYS_PER_WEEK = 7
# Half-life of the exponential decay applied to daily plays when estimating a genre's level.
HALF_LIFE_DAYS = 14


def forecast_genre_plays(history: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each genre's actual plays for the last seven days, with a forecast fitted on the earlier dates.

    The forecast is the genre's exponentially smoothed level times a weekday factor. The factors are
    shared by all genres, as most have too few plays to estimate their own weekly seasonality.
    """
    start_date = holdout_start(history, DAYS_PER_WEEK)
    age_days = F.datediff(F.lit(start_date), "play_date")
    weekday_offset = F.pmod(-age_days, F.lit(DAYS_PER_WEEK))
    daily_plays, metrics = materialize_with_metrics(
        history.groupBy("artist_id", utc_date("played_at_utc").alias("play_date"))
        .count()
        .join(genres, "artist_id")
        .groupBy("genre", "play_date")
        .agg(F.sum("count").alias("plays")),
        days=F.max(age_days),
        **{
            f"weekday_{day}": F.sum(
                F.when((age_days > 0) & (weekday_offset == day), F.col("plays"))
            )
            for day in range(DAYS_PER_WEEK)
        },
    )
    lags = range(1, max(metrics["days"] or 1, 1) + 1)
    factors = _weekday_factors(
        [metrics[f"weekday_{day}"] or 0 for day in range(DAYS_PER_WEEK)], lags
    )

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    total_weight = sum(decay**lag * factors[-lag % DAYS_PER_WEEK] for lag in lags)
    levels = daily_plays.groupBy("genre").agg(
        (
            F.sum(F.when(age_days > 0, F.pow(F.lit(decay), age_days) * F.col("plays")))
            / total_weight
        ).alias("level"),
        F.array(
            *(
                F.sum(F.when(age_days == -day, F.col("plays")).otherwise(0))
                for day in range(DAYS_PER_WEEK)
            )
        ).alias("actual"),
    )
    daily_forecasts = [
        F.struct(
            F.lit(start_date + timedelta(days=day)).alias("play_date"),
            F.col("actual")[day].alias("actual_plays"),
            (F.col("level") * factors[day]).alias("forecast_plays"),
        )
        for day in range(DAYS_PER_WEEK)
    ]
    return levels.filter(F.col("level").isNotNull()).select(
        "genre", F.inline(F.array(*daily_forecasts))
    )


def _weekday_factors(weekday_plays: list[int], lags: range) -> list[float]:
    """Return each weekday's mean plays divided by the overall mean, shrunk towards 1 by one pseudo-observation."""
    daily_mean = max(sum(weekday_plays), 1) / len(lags)
    date_counts = [
        sum(-lag % DAYS_PER_WEEK == day for lag in lags) for day in range(DAYS_PER_WEEK)
    ]
    return [
        (weekday_plays[day] / daily_mean + 1) / (date_counts[day] + 1)
        for day in range(DAYS_PER_WEEK)
    ]
