"""Reports on fleet utilization and the relationship between mileage and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from axlecast.domain import TARGETS, Period
from axlecast.functions.checks import is_binary, truncate_to_month
from axlecast.operators.joins import join_null_safe
from axlecast.operators.quantiles import exact_median, with_quantile_bucket
from axlecast.operators.ranking import to_label_counts, compute_ranking_metrics
from axlecast.plans import cleaning, panel
from axlecast.plans.cleaning import WAGON_MONTH_KEYS
from axlecast.plans.examples import unpivot_labels_by_horizon, join_previous_month
from axlecast.scratch import checkpoint

_USAGE_RATE_DAYS = 30
# 2**13 HyperLogLog registers give a standard error of about 1.1% and use 8 KB per group.
_SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def cargo_haulage(
    readings: DataFrame, movements: DataFrame, period: Period
) -> DataFrame:
    """Summarize loaded runs per cargo and month: counts, total and median distance, and the top wagon by distance."""
    group_keys = ["fr_id", "month"]
    loaded_runs = checkpoint(
        panel.runs(readings, period, day_facts=panel.first_loads(movements, period))
        .where(col("isload") == 1)
        .select(
            "fr_id", truncate_to_month("repdate").alias("month"), "wagnum", "distance"
        )
    )
    totals = (
        loaded_runs.groupBy(*group_keys, "wagnum")
        .agg(count("*").alias("runs"), F.sum("distance").alias("distance"))
        .groupBy(*group_keys)
        .agg(
            F.sum("runs").alias("loaded_days"),
            count("*").alias("wagons"),
            F.sum("distance").alias("distance_sum"),
            min_by("wagnum", struct(-col("distance"), "wagnum")).alias("top_wagnum"),
        )
    )
    medians = exact_median(loaded_runs, group_keys, "distance").withColumnRenamed(
        "median", "distance_median"
    )
    return join_null_safe(totals, medians, group_keys, "inner").select(
        *group_keys,
        "loaded_days",
        "wagons",
        "distance_sum",
        "distance_median",
        "top_wagnum",
    )


def fleet_utilization(features: DataFrame) -> DataFrame:
    """Aggregate utilization, age and repair metrics by wagon type, ownership type and month."""
    total_distance = F.sum("distance_sum")
    running_repair_count = F.sum("curr_repair_count")
    return features.groupBy("rod_id", "ownertype", "month").agg(
        count("*").alias("wagons"),
        count_if(col("days_speed_non_zero") == 0).alias("idle_wagons"),
        count_if(col("over_age") == 1).alias("over_age_wagons"),
        total_distance.alias("distance_sum"),
        F.sum("plan_repair_count_month").alias("planned_repairs"),
        running_repair_count.alias("running_repairs"),
        try_divide(F.sum("days_payload"), F.sum("days_speed_non_zero")).alias(
            "loaded_share"
        ),
        try_divide(1e6 * running_repair_count, total_distance).alias(
            "repairs_per_million_km"
        ),
    )


def repair_rate_by_mileage_decile(
    labels: DataFrame, monthly_features: DataFrame
) -> DataFrame:
    """Compute next month's repair rates for each decile of examples, ordered by remaining mileage at month end."""
    mileage = monthly_features.select(*WAGON_MONTH_KEYS, "max_ost_prob")
    examples = join_previous_month(labels.where(is_binary(*TARGETS)), mileage).select(
        "seq", "max_ost_prob", *TARGETS
    )
    return (
        with_quantile_bucket(examples, ["max_ost_prob", "seq"], 10, "decile")
        .groupBy("decile")
        .agg(
            count("*").alias("examples"),
            F.min("max_ost_prob").alias("min_ost_prob"),
            F.max("max_ost_prob").alias("max_ost_prob"),
            avg("target_month").alias("month_rate"),
            avg("target_day").alias("day_rate"),
        )
    )


def mileage_baseline_quality(
    labels: DataFrame, monthly_features: DataFrame
) -> DataFrame:
    """Evaluate, per horizon, a baseline that ranks wagons for repair by lowest fraction of mileage remaining."""
    mileage_ratios = monthly_features.select(*WAGON_MONTH_KEYS, "ost_percent").where(
        col("ost_percent").isNotNull()
    )
    examples = unpivot_labels_by_horizon(
        join_previous_month(labels, mileage_ratios)
    ).withColumn("urgency", -col("ost_percent"))
    metrics = compute_ranking_metrics(to_label_counts(examples, "urgency"), ["horizon"])
    return metrics.withColumn("best_cutoff", 0.0 - col("best_score")).drop("best_score")


def mileage_runout(
    readings: DataFrame, period: Period, lookback_days: int = _USAGE_RATE_DAYS
) -> DataFrame:
    """Return the latest reading, recent usage rate and estimated days of mileage left per wagon with a non-null reading.

    The usage rate is the counter's decrease per day over the reading intervals that end in the period's last
    ``lookback_days``. Intervals where the counter increased are excluded because their distance is unknown.
    """
    wagon_window = Window.partitionBy("wagnum").orderBy("repdate")
    intervals = panel.known_reading_intervals(readings, period).withColumns(
        {
            "run": lag("ost_prob").over(wagon_window) - col("ost_prob"),
            "days": datediff("repdate", lag("repdate").over(wagon_window)),
        }
    )
    is_eligible = (col("run") >= 0) & (
        datediff(lit(period.end), "repdate") < lookback_days
    )
    days_left = when(col("ost_prob") <= 0, 0.0).otherwise(
        try_divide("ost_prob", "km_per_day")
    )
    return (
        intervals.where(col("ost_prob").isNotNull())
        .groupBy("wagnum")
        .agg(
            F.max("repdate").alias("repdate"),
            max_by("ost_prob", "repdate").alias("ost_prob"),
            (
                F.sum(when(is_eligible, col("run")))
                / F.sum(when(is_eligible, col("days")))
            ).alias("km_per_day"),
        )
        .withColumn("days_left", days_left)
    )


def approx_wagons_per_cargo(movements: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct wagons per cargo, by month and across ``all`` months, by merging HyperLogLog sketches."""
    monthly_sketches = (
        cleaning.movement_reports(movements, period)
        .where((col("isload") == 1) & col("fr_id").isNotNull())
        .groupBy("fr_id", truncate_to_month("repdate").alias("month"))
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg("wagnum", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("fr_id", "period")
        .agg(
            F.sum("reports").alias("report_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("wagons_estimate"),
        )
    )


def approx_distance_quantiles(
    readings: DataFrame, params: DataFrame, period: Period
) -> DataFrame:
    """Estimate the p50, p90 and p99 distance on moving days, per wagon type and month."""
    wagon_types = cleaning.latest_params(params).select("wagnum", "rod_id")
    quantiles = percentile_approx(
        "distance", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        panel.runs(readings, period, wagon_facts=wagon_types)
        .groupBy("rod_id", truncate_to_month("repdate").alias("month"))
        .agg(
            count("*").alias("moving_days"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
