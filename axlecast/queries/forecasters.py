"""Queries that evaluate external forecasters' scores and submitted forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, substring_index

from axlecast.domain import TARGETS
from axlecast.jobs import grading, scoring
from axlecast.operators import confusion, ranking, thresholds
from axlecast.plans import forecasters
from axlecast.plans.forecasters import FORECASTER_KEYS
from axlecast.scratch import create_scratch_dir
from axlecast.sources.csv_files import safe_dir_name
from axlecast.sources.deliveries import BatchStore
from axlecast.sources.replay import replay_as_batches, write_submission_files
from axlecast.sources.schemas import LABELS, PARAMS, SCORES, SUBMISSIONS
from axlecast.sources.snapshot import read_table, read_tables


def _load_label_counts_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasters.count_labels_by_score(
        *read_tables(spark, tables_dir, SCORES, LABELS)
    )


def export_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert logged scores to 0/1 decisions, write them as CSV per forecaster and read them back."""
    return scoring.export_decisions(
        read_table(spark, tables_dir, SCORES), create_scratch_dir(spark)
    )


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact average precision per forecaster and horizon."""
    metrics = ranking.average_precision(
        _load_label_counts_by_score(spark, tables_dir), FORECASTER_KEYS
    )
    return metrics.withColumnRenamed("examples", "pair_count")


def approx_average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each forecaster's average precision from a histogram of bounded size."""
    scores, labels = read_tables(spark, tables_dir, SCORES, LABELS)
    positive_counts = forecasters.count_labels_by_score(
        scores, labels.where(array_contains(array(*TARGETS), 1))
    )
    label_counts = forecasters.count_labels_by_score(scores, labels)
    estimates = ranking.approx_average_precision(
        label_counts, FORECASTER_KEYS, positives=positive_counts
    )
    return estimates.withColumnsRenamed(
        {"examples": "pair_count", "average_precision": "ap_estimate"}
    )


def f1_by_wagon_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at the fixed thresholds per forecaster, horizon and wagon type."""
    return forecasters.metrics_by_wagon_type(
        *read_tables(spark, tables_dir, SCORES, LABELS, PARAMS)
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at 1,000 evenly spaced thresholds per forecaster and horizon."""
    return thresholds.threshold_sweep(
        _load_label_counts_by_score(spark, tables_dir), FORECASTER_KEYS
    )


def best_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all thresholds that maximize F1 per forecaster and horizon, marking the lowest as chosen."""
    return thresholds.best_thresholds(
        threshold_sweep(spark, tables_dir), FORECASTER_KEYS
    ).drop("tp", "fp", "fn")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages, per forecaster and horizon."""
    confusion_counts = forecasters.confusion_counts_at_fixed_thresholds(
        _load_label_counts_by_score(spark, tables_dir), FORECASTER_KEYS
    )
    return confusion.classification_report(confusion_counts, FORECASTER_KEYS)


def score_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank forecasters by the mean minus the spread of their monthly average precision."""
    return forecasters.score_stability(_load_label_counts_by_score(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each forecaster's probability calibration: the observed repair rate in ten equal-width score bins."""
    return forecasters.score_calibration(_load_label_counts_by_score(spark, tables_dir))


def threshold_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest thresholds tuned on earlier months, comparing their F1 in the next month with the best achievable."""
    return thresholds.backtest_thresholds(
        _load_label_counts_by_score(spark, tables_dir), FORECASTER_KEYS, "month"
    )


def grade_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the grading job, returning each submitted file's validation errors and mean F1 over both horizons."""
    ground_truth_path = BatchStore(
        spark, replay_as_batches(spark, tables_dir, [LABELS])
    ).folder(LABELS)
    submissions = read_table(spark, tables_dir, SUBMISSIONS)
    grades = grading.grade_submissions(
        spark,
        ground_truth_path,
        [write_submission_files(submissions)],
        create_scratch_dir(spark),
    )
    grades_by_folder = grades.withColumn(
        "folder", substring_index("file_name", "=", -1)
    ).drop("file_name")
    file_name_lookup = (
        submissions.select("file_name")
        .distinct()
        .withColumn("folder", safe_dir_name("file_name"))
    )
    return grades_by_folder.join(file_name_lookup, "folder").select(*grades.columns)
