"""Jobs that train, evaluate and cross-validate a horizon's model on the stored training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from axlecast.domain import Horizon
from axlecast.functions.decisions import apply_threshold
from axlecast.models import evaluation
from axlecast.models.boosting import BoostingParams
from axlecast.models.early_stopping import CrossValidationFold, fit_with_early_stopping
from axlecast.models.evaluation import filter_subset
from axlecast.models.explain import explain, top_features
from axlecast.models.store import BASE_VERSION, ModelStore, SavedModel
from axlecast.operators.confusion import OUTCOMES, classification_report
from axlecast.operators.ranking import (
    to_label_counts,
    average_precision,
    summarize_folds,
)
from axlecast.plans.examples import feature_matrix, split_examples
from axlecast.scratch import checkpoint, materialize
from axlecast.session import run_concurrently, create_small_dataframe
from axlecast.sources.tables import Table

_METRIC_COLUMNS = (
    *("horizon", "subset", "row_count", "positives", "threshold"),
    *OUTCOMES,
    *("precision", "recall", "f1_score", "average_precision"),
)


def load_examples(spark: SparkSession, table_path: str, horizon: Horizon) -> DataFrame:
    """Load a horizon's examples from the training table and assign each a subset and fold."""
    return materialize(
        split_examples(feature_matrix(Table(spark, table_path).read(), [horizon]))
    )


def fit_and_save(
    examples_df: DataFrame,
    horizon: Horizon,
    models_dir: str,
    settings: BoostingParams = BoostingParams(),
) -> tuple[SavedModel, list[float]]:
    """Fit on training folds 1 to 4 with early stopping on fold 0, and return the model and its fold 0 learning curve.

    The best round is saved as the base version, with the threshold that performs best on the validation set.
    """
    ensemble, curve = fit_with_early_stopping(
        CrossValidationFold.of(examples_df, 0), settings
    )
    scores_df = evaluation.score_held_out(ensemble, examples_df)
    threshold = evaluation.choose_threshold(filter_subset(scores_df, "valid"))
    return (
        ModelStore(examples_df.sparkSession, models_dir).save(
            horizon, BASE_VERSION, ensemble, threshold, scores_df
        ),
        curve,
    )


def get_report_table(
    spark: SparkSession, reports_dir: str, horizon: Horizon, name: str
) -> Table:
    return Table(spark, f"{reports_dir}/{horizon.name}/{name}")


def train_and_evaluate(
    spark: SparkSession,
    table_path: str,
    horizon: Horizon,
    models_dir: str,
    reports_dir: str,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Fit and save a horizon's model, and return the probability and decision for every example.

    Reports are written under ``<reports_dir>/<horizon>``: ``threshold_curve`` for the validation set,
    ``quality`` for the validation and test sets, and ``classification_report``, ``attributions`` and
    ``top_features`` for the test set.
    """
    examples_df = load_examples(spark, table_path, horizon)
    model, _ = fit_and_save(examples_df, horizon, models_dir, settings)
    scores_df = model.held_out_scores(spark)

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return get_report_table(spark, reports_dir, horizon, name).replace(df)

    def write_threshold_curve() -> None:
        write_report(
            "threshold_curve",
            evaluation.threshold_curve(filter_subset(scores_df, "valid")),
        )

    def write_metrics() -> None:
        metrics_df = write_report(
            "quality",
            evaluation.compute_metrics_by_subset(scores_df, model.threshold).select(
                *_METRIC_COLUMNS
            ),
        )
        write_report(
            "classification_report",
            classification_report(filter_subset(metrics_df, "test"), ["horizon"]),
        )

    def write_attributions() -> None:
        explained_df = explain(model, filter_subset(examples_df, "test"))
        attributions_df = write_report(
            "attributions",
            explained_df.select(
                "horizon", "seq", "log_odds", "base_value", "attributions"
            ),
        )
        write_report("top_features", top_features(attributions_df))

    run_concurrently(
        spark,
        lambda task: task(),
        [write_threshold_curve, write_metrics, write_attributions],
    )
    decision_cols = {
        "threshold": lit(model.threshold),
        "decision": apply_threshold(col("probability"), model.threshold),
    }
    return (
        model.trees.score(examples_df)
        .select("horizon", "seq", "label", "subset", "probability")
        .withColumns(decision_cols)
    )


def early_stopping_curve(
    spark: SparkSession,
    table_path: str,
    horizon: Horizon,
    models_dir: str,
    reports_dir: str,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Fit and save a model, and write each round's held-out score to ``<reports_dir>/<horizon>/stopping_curve``."""
    model, curve = fit_and_save(
        load_examples(spark, table_path, horizon), horizon, models_dir, settings
    )
    rows = [
        (horizon.name, round_no, score, round_no == model.trees.rounds)
        for round_no, score in enumerate(curve, start=1)
    ]
    schema = "horizon string, round_no int, valid_ap double, is_best boolean"
    return get_report_table(spark, reports_dir, horizon, "stopping_curve").replace(
        create_small_dataframe(spark, rows, schema)
    )


def evaluate_saved_model(
    spark: SparkSession,
    table_path: str,
    horizon: Horizon,
    models_dir: str,
    reports_dir: str,
    version: str = BASE_VERSION,
) -> DataFrame:
    """Load a model, reselect its threshold and write its metrics to ``<reports_dir>/<horizon>/evaluation``.

    ``reload_difference`` is the maximum absolute difference between the probabilities before saving and
    after reloading, over the examples whose features are unchanged.
    """
    model = ModelStore(spark, models_dir).load(horizon, version)
    model.check_features(Table(spark, table_path).read())
    scores_df = evaluation.score_held_out(
        model.trees, load_examples(spark, table_path, horizon)
    )

    join_keys = ["seq", "features_hash"]
    saved_scores_df = model.held_out_scores(spark).select(
        *join_keys, col("probability").alias("saved_probability")
    )
    differences_df = (
        scores_df.join(saved_scores_df, join_keys, "left")
        .groupBy("subset")
        .agg(
            F.max(F.abs(col("probability") - col("saved_probability"))).alias(
                "reload_difference"
            )
        )
    )
    metrics_df = evaluation.compute_metrics_by_subset(
        scores_df, evaluation.choose_threshold(filter_subset(scores_df, "valid"))
    )
    report_df = metrics_df.join(differences_df, "subset").select(
        *_METRIC_COLUMNS, "reload_difference"
    )
    return get_report_table(spark, reports_dir, horizon, "evaluation").replace(
        report_df
    )


def cross_validate(
    spark: SparkSession,
    table_path: str,
    horizon: Horizon,
    reports_dir: str,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Return every training example's out-of-fold probability, with its fold's score and the tuning objective.

    Each fold model's average precision on its training and held-out rows is written to
    ``<reports_dir>/<horizon>/cross_validation``, along with the mean and spread of both.
    """
    scores_df = evaluation.compute_cross_validation_scores(
        load_examples(spark, table_path, horizon), settings
    )
    scores_df = scores_df.withColumn("held_out", col("fold") == col("held_out_fold"))
    fold_metrics_df = checkpoint(
        average_precision(
            to_label_counts(scores_df, "probability"), ["held_out_fold", "held_out"]
        )
    )
    report_df = get_report_table(
        spark, reports_dir, horizon, "cross_validation"
    ).replace(
        fold_metrics_df.join(summarize_folds(fold_metrics_df, ["held_out"]), "held_out")
    )
    # The report has only two rows per fold, so it is safe to broadcast.
    out_of_fold_df = scores_df.join(
        broadcast(report_df), ["held_out_fold", "held_out"]
    ).where("held_out")
    fold_ap = col("average_precision").alias("fold_ap")
    return out_of_fold_df.select(
        "horizon", "seq", "label", "fold", "probability", fold_ap, "objective"
    )


def monthly_backtest(
    spark: SparkSession,
    table_path: str,
    horizon: Horizon,
    reports_dir: str,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Score each month with a model trained on earlier months and write to ``<reports_dir>/<horizon>/backtest``."""
    scores_df = evaluation.backtest(
        feature_matrix(Table(spark, table_path).read(), [horizon]), settings
    )
    return get_report_table(spark, reports_dir, horizon, "backtest").replace(scores_df)
