"""Shared training utilities: a time-based holdout split, and logistic regression scored without a UDF."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import utc_date
from playledger.scratch import materialize_with_metrics

HOLDOUT_DAYS = 14


def holdout_start(history: DataFrame, days: int = HOLDOUT_DAYS) -> date:
    """Return the first of the history's last `days` UTC dates, or an arbitrary date if the history is empty."""
    (last_date,) = history.agg(utc_date(F.max("played_at_utc"))).first()
    return (last_date or date(1970, 1, 1)) - timedelta(days=days - 1)


def played_before(day: date) -> Column:
    """Return a filter for plays that started before a UTC date, in a form that supports predicate pushdown."""
    return F.col("played_at_utc") < F.lit(f"{day.isoformat()}T00:00:00Z").cast(
        "timestamp"
    )


def fit_logistic_probability(
    train_df: DataFrame, features: Sequence[str], label_col: str, fallback: Column
) -> Column:
    """Fit a logistic regression and return the probability of `label_col` as an expression over the features.

    Return `fallback` instead if the training data does not contain both classes.
    """
    train_df, metrics = materialize_with_metrics(
        train_df.select(*features, F.col(label_col).cast("double").alias("label")),
        total=F.count("*"),
        positive=F.count_if(F.col("label") == 1),
    )
    if metrics["positive"] in (0, metrics["total"]):
        return fallback
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(assembled)
    log_odds = model.intercept + sum(
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-log_odds))
