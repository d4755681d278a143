"""Listener churn (lapse) prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import utc_date
from playledger.learning.training import HOLDOUT_DAYS, fit_logistic_probability
from playledger.scratch import materialize, materialize_with_metrics

TRAINING_CUTOFFS = 12

_FEATURES = ("silence", "recent_activity", "regularity", "experience")


def _listener_features_at_cutoffs(
    listener_days: DataFrame, cutoffs: list[int], horizon: int
) -> DataFrame:
    """Compute pre-cutoff activity features and the days until the next play, per listener and cutoff.

    Cutoffs are days since the Unix epoch. Each includes only the listeners who were active before it.
    """
    days_before_cutoff = F.col("cutoff") - F.unix_date("day")
    activity = (
        listener_days.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("listener_id", "cutoff")
        .agg(
            F.min(F.when(days_before_cutoff > 0, days_before_cutoff)).alias(
                "days_silent"
            ),
            F.max(days_before_cutoff).alias("days_known"),
            F.count_if(days_before_cutoff > 0).alias("active_days"),
            F.count_if(days_before_cutoff.between(1, horizon)).alias("recent_days"),
            F.min(F.when(days_before_cutoff <= 0, -days_before_cutoff)).alias(
                "days_until_return"
            ),
        )
    )
    return activity.filter(F.col("active_days") > 0).withColumns(
        {
            "silence": F.log("days_silent"),
            "recent_activity": F.log1p("recent_days"),
            "regularity": F.col("active_days") / F.col("days_known"),
            "experience": F.log("active_days"),
        }
    )


def _lapse_label(days: int) -> Column:
    return F.coalesce(F.col("days_until_return") >= days, F.lit(True)).alias("lapsed")


def predict_listener_lapse(
    history: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    num_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Return each listener's predicted `probability` of no plays in the holdout period, with the actual outcome.

    The model trains on up to `num_cutoffs` earlier cutoffs, evenly spaced over the history, whose labels were
    known before the holdout period began. A short history uses a shorter label horizon. If the training data has
    no lapses, the probability falls back to a heuristic that increases with the days of inactivity.
    """
    listener_days, date_range = materialize_with_metrics(
        history.select(
            "listener_id", utc_date("played_at_utc").alias("day")
        ).distinct(),
        first=F.expr("coalesce(unix_date(min(day)), 0)"),
        last=F.expr("coalesce(unix_date(max(day)), 0)"),
    )
    holdout_cutoff = date_range["last"] - holdout_days + 1
    horizon = max(min(holdout_days, (holdout_cutoff - date_range["first"]) // 2), 1)
    cutoff_span = max(holdout_cutoff - horizon - date_range["first"], 0)
    train_cutoffs = {
        holdout_cutoff - horizon - cutoff_span * i // num_cutoffs
        for i in range(num_cutoffs)
    }
    features = materialize(
        _listener_features_at_cutoffs(
            listener_days, [holdout_cutoff, *sorted(train_cutoffs)], horizon
        )
    )

    train_df = features.filter(F.col("cutoff") < holdout_cutoff).select(
        "*", _lapse_label(horizon)
    )
    fallback = F.col("days_silent") / (F.col("days_silent") + holdout_days)
    probability = fit_logistic_probability(train_df, _FEATURES, "lapsed", fallback)
    holdout_df = features.filter(F.col("cutoff") == holdout_cutoff)
    return holdout_df.select(
        "listener_id",
        "days_silent",
        _lapse_label(holdout_days),
        probability.alias("probability"),
    )
