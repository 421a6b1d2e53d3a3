"""Building model inputs by joining each month's labels or requests to the previous month's features."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, array, col, inline, lit, struct

from axlecast.domain import FEATURES, HORIZONS, SEED, TARGETS, Horizon, Period
from axlecast.functions.checks import is_binary, is_month_start
from axlecast.operators.joins import join_dimension
from axlecast.operators.sampling import stratified_split
from axlecast.plans import cleaning
from axlecast.plans.cleaning import WAGON_MONTH_KEYS


def join_previous_month(
    df: DataFrame, monthly: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its wagon's ``monthly`` row for the previous month, adding that month as ``feature_month``."""
    shifted = monthly.withColumnRenamed("month", "feature_month").withColumn(
        "month", add_months("feature_month", 1)
    )
    return join_dimension(df, shifted, WAGON_MONTH_KEYS, how)


def training_table(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Inner-join labels to their features, keeping duplicates and invalid targets."""
    return join_previous_month(labels, features).select(
        "seq",
        "wagnum",
        col("month").alias("label_month"),
        *TARGETS,
        "feature_month",
        *FEATURES,
    )


def scoring_table(
    requests: DataFrame, features: DataFrame, prediction_month: date
) -> DataFrame:
    """Left-join requests to their features; requests for another month or an unknown wagon get null features."""
    latest_features = features.where(
        col("month") == add_months(lit(prediction_month), -1)
    )
    return join_previous_month(requests, latest_features, "left").select(
        "seq", *WAGON_MONTH_KEYS, "feature_month", *FEATURES
    )


def explode_horizons(
    build_columns: Callable[[Horizon], Mapping[str, Column]],
    horizons: Sequence[Horizon] = HORIZONS,
) -> Column:
    """Return a generator expression that emits one row per horizon, with its name and the given columns."""

    def to_struct(horizon: Horizon) -> Column:
        fields = (value.alias(name) for name, value in build_columns(horizon).items())
        return struct(lit(horizon.name).alias("horizon"), *fields)

    return inline(array(*map(to_struct, horizons)))


def unpivot_labels_by_horizon(
    df: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Unpivot the targets into ``horizon`` and ``label`` columns, keeping only labels that are 0 or 1."""
    labels = explode_horizons(lambda horizon: {"label": col(horizon.target)}, horizons)
    return df.select("*", labels).where(is_binary("label"))


def feature_array() -> Column:
    return array(*(col(name).cast("double") for name in FEATURES)).alias("features")


def feature_matrix(
    training: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Convert the training table to one example per row and horizon, with a label and a feature array."""
    labelled = unpivot_labels_by_horizon(training, horizons)
    return labelled.select(
        "horizon", "seq", "wagnum", "label_month", "label", feature_array()
    )


def example_labels(labels: DataFrame, readings: DataFrame, period: Period) -> DataFrame:
    """Return ``horizon``, ``seq`` and ``label`` for the rows of ``feature_matrix``, without computing features."""
    has_feature_month = (
        is_month_start("month")
        & (col("month") > period.start)
        & (col("month") <= period.next_month)
    )
    fleet_labels = join_dimension(
        labels.where(has_feature_month),
        cleaning.distinct_wagons(readings),
        ["wagnum"],
        "left_semi",
    )
    return unpivot_labels_by_horizon(fleet_labels).select("horizon", "seq", "label")


def split_examples(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``subset`` and ``fold``: 80% train in five folds, 16% valid and 4% test, stratified by label."""
    return stratified_split(
        examples, group="horizon", label="label", row_id="seq", seed=seed
    )
