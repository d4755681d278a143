"""Predict the probability that a play is skipped, using only what is known when it starts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.learning.training import (
    HOLDOUT_DAYS,
    fit_logistic_probability,
    holdout_start,
    played_before,
)
from playledger.model.tables import PLAY_KEY
from playledger.operators.joins import join_summary
from playledger.operators.sessions import with_skipped
from playledger.scratch import materialize, materialize_with_metrics

# Categorical columns that are target-encoded with their historical skip rate.
FACTORS = ("listener_id", "track_id", "artist_id", "context_type")
# Smooth each rate with this many pseudo-plays at the overall rate, to regularize rare and unseen values.
PRIOR_PLAYS = 10
# Training plays are encoded out of fold. Holdout plays form one extra fold, encoded from all the training folds.
FOLDS = 5


def _with_out_of_fold_log_odds(
    plays: DataFrame, counts: DataFrame, prior_rate: float
) -> DataFrame:
    """Add `<factor>_odds` for each factor: the smoothed, out-of-fold log odds of a skip."""
    skip_count, play_count = (
        F.coalesce(F.get(name, F.col("fold")), F.lit(0)) for name in ("skips", "judged")
    )
    rate = (skip_count + PRIOR_PLAYS * prior_rate) / (play_count + PRIOR_PLAYS)
    for factor in FACTORS:
        factor_counts = counts.filter(F.col(factor).isNotNull()).select(
            factor, "judged", "skips"
        )
        plays = join_summary(plays, factor_counts, factor, "left")
        plays = plays.withColumn(f"{factor}_odds", F.log(rate / (1 - rate))).drop(
            "judged", "skips"
        )
    return plays


def predict_skips(history: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return each labeled holdout play with its outcome and a skip `probability` learned from earlier dates.

    A logistic regression combines the factors' skip rates. It is cross-fitted on all training plays regardless of
    time order: each play is encoded with rates from the other folds to prevent target leakage.
    """
    is_training = played_before(holdout_start(history, holdout_days))
    skipped = F.col("skipped")
    fold = (
        F.when(is_training, F.pmod(F.hash(*PLAY_KEY), F.lit(FOLDS)))
        .otherwise(FOLDS)
        .alias("fold")
    )
    labeled_plays, metrics = materialize_with_metrics(
        with_skipped(history)
        .filter(skipped.isNotNull())
        .select("played_at_utc", *FACTORS, "skipped", fold),
        plays=F.count_if(is_training),
        skips=F.count_if(is_training & skipped),
    )

    def count_out_of_fold(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") != fold_id))
                for fold_id in range(FOLDS + 1)
            )
        )

    prior_rate = (metrics["skips"] + 1) / (metrics["plays"] + 2)
    counts = materialize(
        labeled_plays.filter(is_training)
        .groupingSets([[factor] for factor in FACTORS], *FACTORS)
        .agg(
            count_out_of_fold(F.lit(True)).alias("judged"),
            count_out_of_fold(skipped).alias("skips"),
        )
    )
    train_df = _with_out_of_fold_log_odds(
        labeled_plays.filter(is_training), counts, prior_rate
    )
    probability = fit_logistic_probability(
        train_df, [f"{factor}_odds" for factor in FACTORS], "skipped", F.lit(prior_rate)
    )
    holdout_df = _with_out_of_fold_log_odds(
        labeled_plays.filter(~is_training), counts, prior_rate
    )
    return holdout_df.select(*PLAY_KEY, "skipped", probability.alias("probability"))
