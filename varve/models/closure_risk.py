"""Predict the probability that a key's current version is closed within a given horizon.

Each key is assumed to change at its own rate. The probability of at least one change within a
fixed horizon is then 1 - exp(-rate * horizon), which is a binomial model with a complementary
log-log link. The log rate is modelled from the key's version count, the time since it was first
seen, the age of its current version, and its group's change rate.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.values import zero_if_null
from varve.operators.joins import splittable_join
from varve.sources.scratch import materialize
from varve.spec import STANDARD, HistorySpec

_KEY_FEATURES = ["_log_versions", "_log_days_known", "_log_age"]
_FEATURES = [*_KEY_FEATURES, "_log_group_rate"]

# Log features are floored to multiples of 0.25, so keys fall into a few thousand bins per group.
# The model is fitted on the per-bin counts, regardless of the number of keys.
_BINS_PER_LOG_UNIT = 4

# L2 penalty on the coefficients, relative to the total (not mean) loss over all outcomes.
_PRIOR_WEIGHT = 1.0


def predict_closure_risk(
    history: DataFrame,
    as_of_date: date,
    horizon_days: int,
    group_col: str,
    spec: HistorySpec = STANDARD,
    training_periods: int = 3,
) -> DataFrame:
    """Predict the `risk` of each key valid on `as_of_date`, training on periods ended by then.

    To avoid leakage, rows that start after `as_of_date` are ignored and later end dates are
    treated as open. Sequence numbers and end months would also leak future closures, so they
    aren't read. Unless the training data has both outcomes, no model is fitted and all keys get
    the same risk.
    """
    cutoffs = [
        as_of_date - timedelta(days=horizon_days * lag)
        for lag in range(training_periods + 1)
    ]
    features_df = materialize(
        _build_features_at_cutoffs(history, cutoffs, horizon_days, group_col, spec)
    ).rows
    is_past = F.col("_cutoff") < F.lit(as_of_date)
    bins = materialize(
        _cells(features_df, group_col),
        outcomes=zero_if_null(F.sum(F.when(is_past, F.col("_keys")))),
        closures=zero_if_null(F.sum(F.when(is_past, F.col("_closures")))),
    )
    num_outcomes = bins.figures["outcomes"]
    num_closures = bins.figures["closures"]

    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        bins.rows
    )
    if num_closures in (0, num_outcomes):
        scored = examples.withColumn(
            "risk", F.lit((num_closures + 1) / (num_outcomes + 2))
        )
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial", link="cloglog", weightCol="_keys", predictionCol="risk"
        )
        train_df = examples.filter(is_past).withColumn(
            "label", F.col("_closures") / F.col("_keys")
        )
        model = (
            estimator.setRegParam(_PRIOR_WEIGHT / num_outcomes)
            .setTol(1e-3)
            .fit(train_df)
        )
        scored = model.transform(examples)

    join_keys = [group_col, *_KEY_FEATURES]
    bin_risks = scored.filter(~is_past).select(*join_keys, "risk")
    key_risks = splittable_join(
        features_df.filter(~is_past),
        bin_risks,
        join_keys,
        "inner",
        null_safe=True,
        lookup_rows=bins.count,
    )
    return key_risks.select(*spec.keys, "risk")


def _build_features_at_cutoffs(
    history: DataFrame,
    cutoffs: list[date],
    horizon_days: int,
    group_col: str,
    spec: HistorySpec,
) -> DataFrame:
    """Build point-in-time features and a closure label for each key valid at each cutoff."""
    start = F.col(spec.valid_from)
    as_of_date = F.lit(max(cutoffs))
    end = F.when(F.col(spec.valid_to) > as_of_date, F.lit(spec.open_end)).otherwise(
        F.col(spec.valid_to)
    )

    def aggregate_as_of(cutoff: Column) -> Column:
        has_started = start <= cutoff
        closes_in_horizon = (end <= F.date_add(cutoff, horizon_days)).alias("_closes")
        valid_row = F.when(
            has_started & (end > cutoff), F.struct(start, closes_in_horizon, group_col)
        )
        return F.struct(
            cutoff.alias("_cutoff"),
            F.count_if(has_started).alias("_versions"),
            (F.datediff(cutoff, F.min(start)) + 1).alias("_days_known"),
            F.max(valid_row).alias("_valid"),
        )

    features_df = (
        history.filter(spec.has_key & (start <= as_of_date))
        .groupBy(*spec.keys)
        .agg(
            F.array(*[aggregate_as_of(F.lit(cutoff)) for cutoff in cutoffs]).alias(
                "_known"
            )
        )
        .select(*spec.keys, F.inline("_known"))
        .filter(F.col("_valid").isNotNull())
        .select(*spec.keys, "_cutoff", "_versions", "_days_known", "_valid.*")
        # Cap at one version per day: the rest are duplicates or corrections that skew group rates.
        .withColumn("_versions", F.least("_versions", "_days_known"))
    )
    raw_features = [
        "_versions",
        F.col("_days_known") + horizon_days,
        F.datediff("_cutoff", start) + 1,
    ]
    return features_df.withColumns(
        dict(zip(_KEY_FEATURES, map(_binned_log, raw_features)))
    )


def _binned_log(value: Column | str) -> Column:
    return F.floor(F.log(value) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT


def _cells(features_df: DataFrame, group_col: str) -> DataFrame:
    group_window = Window.partitionBy("_cutoff", group_col)
    rate = (F.sum("_changes").over(group_window) + 1) / F.sum("_days_known").over(
        group_window
    )
    return (
        features_df.groupBy("_cutoff", group_col, *_KEY_FEATURES)
        .agg(
            F.count("*").alias("_keys"),
            F.count_if("_closes").alias("_closures"),
            F.sum(F.col("_versions") - 1).alias("_changes"),
            F.sum("_days_known").alias("_days_known"),
        )
        .withColumn("_log_group_rate", F.log(rate))
    )
