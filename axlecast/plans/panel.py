"""Build the wagon-day panel: remaining mileage for every wagon and day, and the distance derived from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    last_day,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from axlecast.domain import Period
from axlecast.functions.mileage import counter_decrease, mileage_limit, mean_daily_speed
from axlecast.operators.counters import DailySeries, DecreasingCounter
from axlecast.operators.joins import (
    SizedDimension,
    estimate_salt_count,
    salted_join,
    union_all,
)
from axlecast.operators.lanes import (
    KeyPartitioning,
    join_copartitioned,
    partition_local_keys,
)
from axlecast.operators.ordered import OrderedGroups
from axlecast.operators.skew import repartition_if_unskewed, estimate_key_distribution
from axlecast.plans import cleaning
from axlecast.plans.cleaning import WAGON_DAY_KEYS
from axlecast.sources.schemas import FleetData

MILEAGE_COUNTER = DecreasingCounter(
    entity="wagnum", day="repdate", order="seq", value="ost_prob", usage="distance"
)

_LOAD_COLUMNS = ("isload", "fr_id")
_REPORTS_PER_CHUNK = 100


def at_least_one(count_col: str) -> Column:
    """Clamp a count to a minimum of 1, since a day with no readings or no reports still has a panel row."""
    return greatest(col(count_col), lit(1))


def is_last_entry_of_month(period: Period) -> Column:
    """Return whether a mileage entry is its wagon's last in the month."""
    return col("closes_day") & (
        col("repdate") == least(last_day("repdate"), lit(period.end))
    )


def mileage_series(
    readings: DataFrame,
    period: Period,
    *,
    wagon_facts: DataFrame | None = None,
    day_facts: DataFrame | None = None,
) -> DailySeries:
    """Build the fleet's gap-filled mileage entries with their ``distance``.

    Entries include the columns of ``wagon_facts`` and ``day_facts``, which must have one row per key.
    """
    wagons = cleaning.distinct_wagons(readings)
    if wagon_facts is not None:
        wagons = wagons.join(wagon_facts, "wagnum", "left")
    return MILEAGE_COUNTER.fill_days(
        cleaning.filter_valid_readings(readings, period), wagons, period, day_facts
    )


def runs(readings: DataFrame, period: Period, **facts: DataFrame) -> DataFrame:
    """Return the mileage entries with a positive distance."""
    return mileage_series(readings, period, **facts).entries.where(col("distance") > 0)


def _mileage_series_with_norm_fallback(
    readings: DataFrame,
    params: DataFrame,
    period: Period,
    day_facts: DataFrame | None = None,
) -> DailySeries:
    """Build ``mileage_series``, falling back to the full mileage norm for wagons with no non-null reading."""
    norms = cleaning.latest_params(params).select(
        "wagnum", mileage_limit(col("norma_km")).alias("norm")
    )
    entries, timelines = mileage_series(
        readings, period, wagon_facts=norms, day_facts=day_facts
    )
    origin = when(col("ost_prob").isNull() & col("norm").isNotNull(), "norm").otherwise(
        col("origin")
    )
    filled_entries = entries.withColumns(
        {"ost_prob": coalesce("ost_prob", "norm"), "origin": origin}
    )
    return DailySeries(filled_entries.drop("norm"), timelines)


def _first_load_aggregates(order_col: str) -> list[Column]:
    return [min_by(name, order_col).alias(name) for name in _LOAD_COLUMNS]


def first_loads(movements: DataFrame, period: Period) -> DataFrame:
    """Return ``isload`` and ``fr_id`` from the first report of each wagon-day."""
    return (
        cleaning.movement_reports(movements, period)
        .groupBy(*WAGON_DAY_KEYS)
        .agg(*_first_load_aggregates("seq"))
    )


def period_reports(movements: DataFrame, period: Period) -> DataFrame:
    """Return the period's deduplicated movement reports, partitioned for downstream steps by wagon and day."""
    reports = cleaning.movement_reports(movements, period)
    return cleaning.deduplicate_reports(
        repartition_if_unskewed(reports, WAGON_DAY_KEYS, small_tasks=False)
    )


def aggregate_daily_events(
    reports: DataFrame, fleet: FleetData, period: Period
) -> DataFrame:
    """Aggregate deduplicated reports and repairs into ``movement_rows``, first load and ``planned_repair`` per wagon-day."""
    events = union_all(
        [
            cleaning.with_movement_row_counts(reports, fleet.cargo),
            _repair_days(fleet, period),
        ]
    )
    return _aggregate_reports_by_day(
        events, F.max("planned_repair").alias("planned_repair")
    )


def _repair_days(fleet: FleetData, period: Period) -> DataFrame:
    return cleaning.planned_repair_days(fleet.planned_repairs, period).withColumn(
        "planned_repair", lit(True)
    )


def _aggregate_reports_by_day(
    reports: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    movement_rows = F.sum("movement_rows").alias("movement_rows")
    return reports.groupBy(*partition_local_keys(reports, WAGON_DAY_KEYS)).agg(
        movement_rows, *_first_load_aggregates("first_seq"), *extra_aggregates
    )


def entries_with_events(fleet: FleetData, period: Period) -> DataFrame:
    """Return the ``mileage_series`` entries enriched with the columns of ``aggregate_daily_events``.

    Readings and reports are each shuffled once, by wagon, and only the readings are sorted. This requires each wagon
    to fit in one task and the cargo table to be broadcastable. Otherwise events are merged into the wagon timelines.
    """
    readings = cleaning.filter_valid_readings(fleet.readings, period)
    wagons = cleaning.distinct_wagons(fleet.readings)
    reports = cleaning.movement_reports(fleet.movements, period)
    timelines = MILEAGE_COUNTER.timelines(readings)
    report_distribution = estimate_key_distribution(reports, ["wagnum"])
    if (
        timelines.cuts
        or report_distribution.cuts
        or not SizedDimension.measure(fleet.cargo).fits_broadcast
    ):
        events = aggregate_daily_events(
            period_reports(fleet.movements, period), fleet, period
        )
        return MILEAGE_COUNTER.fill_days(
            readings, wagons, period, events, timelines
        ).entries

    partitioning = KeyPartitioning.for_rows(
        readings.sparkSession,
        ["wagnum"],
        max(timelines.estimated_rows, report_distribution.rows),
    )
    entries = MILEAGE_COUNTER.fill_days(
        readings, wagons, period, timelines=replace(timelines, lanes=partitioning)
    ).entries
    daily_loads = _aggregate_reports_by_day(
        cleaning.with_movement_row_counts(
            cleaning.deduplicate_reports(partitioning.deal(reports)), fleet.cargo
        )
    )
    for events in (daily_loads, partitioning.deal(_repair_days(fleet, period))):
        entries = join_copartitioned(entries, events, WAGON_DAY_KEYS)
    return entries


def fill_daily_mileage(
    readings: DataFrame, params: DataFrame, period: Period
) -> DataFrame:
    """Return each fleet wagon's gap-filled mileage entries with a row number and the ``origin`` of each value."""
    numbered_entries = _mileage_series_with_norm_fallback(
        readings, params, period
    ).scan(totals={"row_no": lit(1)})
    avg_speed = mean_daily_speed(col("distance")).alias("avg_speed")
    return numbered_entries.select(
        "wagnum", "row_no", "repdate", "ost_prob", "origin", "distance", avg_speed
    )


def daily_panel(fleet: FleetData, period: Period) -> DataFrame:
    """Repeat each mileage entry once per enriched movement report on its day, assigning the distance to the first row.

    Entries already include their day's first report, so only the rare days with multiple reports
    match in the join. To handle skewed days, reports are joined in chunks and entries are
    salted.
    """
    reports = period_reports(fleet.movements, period)
    series = _mileage_series_with_norm_fallback(
        fleet.readings,
        fleet.params,
        period,
        aggregate_daily_events(reports, fleet, period),
    )
    panel_row_count = at_least_one("movement_rows")
    month_end_value = when(is_last_entry_of_month(period), col("ost_prob"))
    entries = series.scan(
        totals={"last_row_no": panel_row_count},
        following={"next_closing": month_end_value},
    )

    joined_df = salted_join(
        entries.withColumn(
            "chunk", explode(sequence(lit(0), _chunk_index(panel_row_count)))
        ),
        _enrich_multi_report_days(reports, fleet, period),
        [*WAGON_DAY_KEYS, "chunk"],
        "left",
        estimate_salt_count(
            cleaning.filter_valid_readings(fleet.readings, period), WAGON_DAY_KEYS
        ),
    )
    report_no = at_least_one("report_no")
    distance = when(report_no == 1, col("distance")).otherwise(0.0)
    load = coalesce("load", struct(*_LOAD_COLUMNS))
    return joined_df.select(
        "wagnum",
        (col("last_row_no") - panel_row_count + report_no).alias("row_no"),
        "repdate",
        "ost_prob",
        distance.alias("distance"),
        mean_daily_speed(distance).alias("avg_speed"),
        coalesce(month_end_value, "next_closing").alias("month_ost_prob"),
        *(load[name].alias(name) for name in _LOAD_COLUMNS),
        coalesce("planned_repair", lit(False)).alias("planned_repair"),
    )


def _enrich_multi_report_days(
    reports: DataFrame, fleet: FleetData, period: Period
) -> DataFrame:
    """Return the cargo-enriched reports of wagon-days that have more than one, numbered in arrival order."""
    raw_reports = cleaning.movement_reports(fleet.movements, period).withColumnRenamed(
        "seq", "first_seq"
    )
    day_groups = OrderedGroups.measure(raw_reports, WAGON_DAY_KEYS, ["first_seq"])
    # Pre-filter because a window is slow over millions of single-row groups, unless a hot key would skew the semi join.
    candidate_reports = (
        reports if day_groups.cuts else _filter_multi_report_days(reports, fleet.cargo)
    )
    enriched_reports = cleaning.join_cargo(candidate_reports, fleet.cargo)
    numbered_reports = day_groups.scan(
        enriched_reports,
        totals={"report_no": lit(1)},
        following={"next_seq": col("first_seq")},
    )
    return numbered_reports.where(
        (col("report_no") > 1) | col("next_seq").isNotNull()
    ).select(
        *WAGON_DAY_KEYS,
        _chunk_index(col("report_no")).alias("chunk"),
        "report_no",
        struct(*_LOAD_COLUMNS).alias("load"),
    )


def _filter_multi_report_days(reports: DataFrame, cargo: DataFrame) -> DataFrame:
    daily_row_counts = (
        cleaning.with_movement_row_counts(reports, cargo)
        .groupBy(*WAGON_DAY_KEYS)
        .agg(F.sum("movement_rows").alias("size"))
    )
    return reports.join(
        daily_row_counts.where(col("size") > 1).hint("shuffle_hash"),
        WAGON_DAY_KEYS,
        "left_semi",
    )


def _chunk_index(report_no: Column) -> Column:
    return floor((report_no - 1) / _REPORTS_PER_CHUNK)


def known_reading_intervals(readings: DataFrame, period: Period) -> DataFrame:
    """Return the last non-null reading of each wagon-day, with the following one's ``next_date`` and ``next_value``.

    Each fleet wagon also gets a sentinel row with a null value on the day before the period. The
    ``next_date`` of a wagon's last row is the day after the period.
    """
    non_null_readings = cleaning.filter_non_null_readings(readings, period)
    sentinel_rows = cleaning.distinct_wagons(readings).withColumn(
        "repdate", lit(period.eve)
    )
    lead_columns = {"next_date": col("repdate"), "next_value": col("ost_prob")}
    return (
        MILEAGE_COUNTER.timelines(non_null_readings)
        .scan(union_all([non_null_readings, sentinel_rows]), following=lead_columns)
        .withColumn("next_date", coalesce("next_date", lit(period.morrow)))
        .where(col("next_date") > col("repdate"))
    )


def fill_mileage_past_only(readings: DataFrame, period: Period) -> DataFrame:
    """Forward-fill each wagon's daily mileage from readings up to that day, avoiding future data leakage."""
    wagon_window = Window.partitionBy("wagnum").orderBy("repdate")
    days_stale = col("days_stale")
    return (
        known_reading_intervals(readings, period)
        .withColumn(
            "distance",
            counter_decrease(lag("ost_prob").over(wagon_window), col("ost_prob")),
        )
        .withColumn(
            "days_stale",
            explode(sequence(lit(0), datediff("next_date", "repdate") - 1)),
        )
        .select(
            "wagnum",
            date_add("repdate", days_stale).alias("repdate"),
            "ost_prob",
            when(col("ost_prob").isNotNull(), days_stale).alias("days_stale"),
            when(days_stale == 0, col("distance")).otherwise(0.0).alias("distance"),
        )
        .where(col("repdate") >= period.start)
    )
