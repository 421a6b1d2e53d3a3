"""Data quality reports on issues that distort the features: duplicates, gaps, leakage, resets and missing wagons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    last_day,
    lit,
    max_by,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from axlecast.domain import FEATURES, TEN_DAY_HORIZON, Period
from axlecast.functions.checks import (
    first_matching_condition,
    is_month_start,
    truncate_to_month,
)
from axlecast.functions.decisions import to_flag
from axlecast.functions.mileage import counter_decrease
from axlecast.operators.joins import join_dimension, union_all
from axlecast.operators.ranking import to_label_counts, average_precision
from axlecast.plans import cleaning, panel
from axlecast.plans.cleaning import WAGON_MONTH_KEYS
from axlecast.plans.examples import (
    feature_array,
    unpivot_labels_by_horizon,
    join_previous_month,
)
from axlecast.plans.features import count_rows_per_day
from axlecast.plans.month_ends import month_end_mileage
from axlecast.sources.schemas import FleetData

_LAST_DAY_OF_SHORT_HORIZON = 10


def panel_fanout(fleet: FleetData, period: Period) -> DataFrame:
    """Return the wagon-days that have more than one row in the daily panel, with the counts behind the fan-out."""
    readings = cleaning.filter_valid_readings(fleet.readings, period)
    daily_counts = count_rows_per_day(
        readings, cleaning.movement_reports(fleet.movements, period), fleet.cargo
    )
    return daily_counts.where(col("panel_rows") > 1).join(
        cleaning.distinct_wagons(fleet.readings), "wagnum"
    )


def unmatched_wagons(
    fleet: FleetData, labels: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the wagons missing from the readings or the attributes, with their row count in each source."""
    sources = {
        "reading_rows": fleet.readings,
        "param_rows": fleet.params,
        "planned_rows": fleet.planned_repairs,
        "running_rows": fleet.running_repairs,
        "movement_rows": fleet.movements,
        "label_rows": labels,
        "request_rows": requests,
    }
    wagon_sources = union_all(
        cleaning.drop_null_wagons(df).select(
            "wagnum", lit(source_index).alias("source")
        )
        for source_index, df in enumerate(sources.values())
    )
    counts = wagon_sources.groupBy("wagnum").agg(
        *(
            count_if(col("source") == source_index).alias(name)
            for source_index, name in enumerate(sources)
        )
    )
    no_readings = col("reading_rows") == 0
    no_params = col("param_rows") == 0
    missing_source = first_matching_condition(
        {"both": no_readings & no_params, "readings": no_readings, "params": no_params}
    )
    return counts.where(no_readings | no_params).select(
        "wagnum", missing_source.alias("lacks"), *sources
    )


def reading_gaps(readings: DataFrame, period: Period) -> DataFrame:
    """Return each run of consecutive days without a non-null reading, with the counter decrease across it."""
    value_before = col("ost_prob")
    value_after = col("next_value")
    return (
        panel.known_reading_intervals(readings, period)
        .select(
            "wagnum",
            date_add("repdate", 1).alias("gap_start"),
            date_sub("next_date", 1).alias("gap_end"),
            (datediff("next_date", "repdate") - 1).alias("gap_days"),
            value_before.alias("value_before"),
            value_after.alias("value_after"),
            when(
                value_before.isNotNull() & value_after.isNotNull(),
                counter_decrease(value_before, value_after),
            ).alias("hidden_distance"),
        )
        .where(col("gap_days") > 0)
    )


def month_end_leakage(readings: DataFrame, period: Period) -> DataFrame:
    """Return the wagon-months whose month-end mileage is backfilled from a later month; a higher value leaks a repair."""
    filled_value = col("after_end.ost_prob")
    past_value = col("before_end.ost_prob")
    return (
        month_end_mileage(readings, period)
        .where(~col("ends_known") & filled_value.isNotNull())
        .select(
            *WAGON_MONTH_KEYS,
            filled_value.alias("filled_value"),
            col("after_end.repdate").alias("source_date"),
            datediff("after_end.repdate", last_day("month")).alias("days_ahead"),
            past_value.alias("past_value"),
            coalesce(filled_value > past_value, lit(False)).alias("shows_reset"),
        )
    )


def mileage_resets(
    readings: DataFrame, planned_repairs: DataFrame, period: Period
) -> DataFrame:
    """Return each increase of a wagon's counter, with its latest planned repair on or before that day.

    Repair days are unioned with the readings and sort before the same day's readings, so a single sort
    finds both the previous value and the latest repair.
    """
    non_null_readings = cleaning.filter_non_null_readings(readings, period)
    repair_days = (
        cleaning.drop_null_wagons(planned_repairs)
        .where(col("rem_month") <= period.end)
        .select("wagnum", col("rem_month").alias("repdate"))
        .distinct()
    )
    lag_columns = {
        "value_before": col("ost_prob"),
        "repair_date": when(col("seq").isNull(), col("repdate")),
    }
    return (
        panel.MILEAGE_COUNTER.timelines(non_null_readings)
        .scan(union_all([non_null_readings, repair_days]), previous=lag_columns)
        .where(col("ost_prob") > col("value_before"))
        .select(
            "seq",
            "wagnum",
            "repdate",
            "ost_prob",
            (col("ost_prob") - col("value_before")).alias("rise"),
            "repair_date",
            datediff("repdate", "repair_date").alias("days_since_repair"),
        )
    )


def label_repair_agreement(labels: DataFrame, planned_repairs: DataFrame) -> DataFrame:
    """Reconcile the supplied labels with the recorded planned repairs, per horizon and month."""
    first_repairs = (
        cleaning.drop_null_wagons(planned_repairs)
        .groupBy("wagnum", truncate_to_month("rem_month").alias("month"))
        .agg(F.min(dayofmonth("rem_month")).alias("first_day"))
    )
    valid_labels = cleaning.drop_null_wagons(labels).where(is_month_start("month"))
    within_horizon = (col("horizon") != TEN_DAY_HORIZON.name) | (
        col("first_day") <= _LAST_DAY_OF_SHORT_HORIZON
    )
    has_repair = col("first_day").isNotNull() & within_horizon
    is_positive = col("label") == 1
    return (
        unpivot_labels_by_horizon(
            join_dimension(valid_labels, first_repairs, WAGON_MONTH_KEYS)
        )
        .groupBy("horizon", "month")
        .agg(
            count_if(is_positive & has_repair).alias("confirmed"),
            count_if(is_positive & ~has_repair).alias("label_only"),
            count_if(~is_positive & has_repair).alias("record_only"),
            count_if(~is_positive & ~has_repair).alias("neither"),
            (count_if(is_positive == has_repair) / count("*")).alias("agreement"),
        )
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Return the wagon-months that are labelled both 0 and 1 for a horizon, with the latest label."""
    return (
        unpivot_labels_by_horizon(
            cleaning.drop_null_wagons(labels).where(is_month_start("month"))
        )
        .groupBy("horizon", *WAGON_MONTH_KEYS)
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
            max_by("label", "seq").alias("last_label"),
        )
        .where((col("positives") > 0) & (col("negatives") > 0))
    )


def leakage_effect(labels: DataFrame, readings: DataFrame, period: Period) -> DataFrame:
    """Compare the average precision of ranking by lowest mileage, ``filled`` versus ``past_only``, per horizon.

    Both rank the same examples: those with a non-null reading before their month. The difference is
    the gain from leakage, which appears in training but not in a real forecast.
    """
    mileage_by_fill = {
        "filled": col("month_ost_prob"),
        "past_only": col("before_end.ost_prob"),
    }
    month_ends = month_end_mileage(readings, period).where(
        col("before_end").isNotNull()
    )
    scores = month_ends.select(
        *WAGON_MONTH_KEYS,
        *((-mileage).alias(name) for name, mileage in mileage_by_fill.items()),
    )
    examples = unpivot_labels_by_horizon(join_previous_month(labels, scores))
    scores_by_fill = examples.unpivot(
        ["horizon", "label"], list(mileage_by_fill), "filling", "urgency"
    )
    return average_precision(
        to_label_counts(scores_by_fill, "urgency"), ["horizon", "filling"]
    )


def feature_drift(features: DataFrame, period: Period) -> DataFrame:
    """Measure each feature's drift between the earlier months (training) and the latest month (scoring).

    ``shift`` is the change of the mean, in standard deviations of the earlier months.
    """
    is_latest = col("month_to_predict") == period.next_month
    value = col("value")
    feature_values = features.select(
        is_latest.alias("is_latest"),
        posexplode(feature_array()).alias("position", "value"),
    )
    is_training = ~col("is_latest")
    is_scoring = col("is_latest")
    summary = feature_values.groupBy("position").agg(
        avg(when(is_training, to_flag(value.isNull()))).alias("earlier_missing_share"),
        avg(when(is_scoring, to_flag(value.isNull()))).alias("latest_missing_share"),
        avg(when(is_training, value)).alias("earlier_mean"),
        avg(when(is_scoring, value)).alias("latest_mean"),
        stddev_pop(when(is_training, value)).alias("earlier_std"),
    )
    shift = try_divide(col("latest_mean") - col("earlier_mean"), "earlier_std")
    feature_name = lit(list(FEATURES))[col("position")]
    return summary.select(
        feature_name.alias("feature"), "*", shift.alias("shift")
    ).drop("position")
