"""Queries for dataset splitting and for model training, tuning, evaluation, explanation and scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from axlecast.domain import DEFAULT_PERIOD, HORIZONS, MONTH_HORIZON, Horizon, Period
from axlecast.jobs import (
    comparing,
    end_to_end,
    explaining,
    monthly_run,
    scoring,
    training,
    tuning,
)
from axlecast.jobs.features import get_feature_table, scoring_table, training_table
from axlecast.models import explain
from axlecast.models.evaluation import filter_subset
from axlecast.operators.joins import union_all
from axlecast.operators.sampling import with_class_weights
from axlecast.plans import examples
from axlecast.queries.features import monthly_features, store_training_table
from axlecast.scratch import checkpoint, create_scratch_dir
from axlecast.session import run_concurrently
from axlecast.sources.deliveries import BatchStore
from axlecast.sources.replay import replay_as_batches, as_exports
from axlecast.sources.schemas import FLEET_SOURCES, LABELS, READINGS, REQUESTS
from axlecast.sources.snapshot import read_table, read_tables

_TRIAL_COLUMNS = ("horizon", "trial", "depth", "learning_rate", "feature_share")


def _load_example_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkpoint(
        examples.example_labels(
            *read_tables(spark, tables_dir, LABELS, READINGS), DEFAULT_PERIOD
        )
    )


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each example to a subset and each training example to one of five stratified folds."""
    return examples.split_examples(_load_example_labels(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each horizon's examples into stratified training (80%), validation (16%) and test (4%) sets."""
    return stratified_folds(spark, tables_dir).drop("fold")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a class weight to each example to upweight the minority (repair) class."""
    return with_class_weights(
        _load_example_labels(spark, tables_dir), group="horizon", label="label"
    )


def _run_per_horizon(
    spark: SparkSession, tables_dir: str, job: Callable[[str, Horizon, str], DataFrame]
) -> DataFrame:
    """Run ``job(table_path, horizon, work_dir)`` for both horizons concurrently and union the results."""
    table_path = store_training_table(spark, tables_dir)
    work_dir = create_scratch_dir(spark)
    return union_all(
        run_concurrently(
            spark, lambda horizon: job(table_path, horizon, work_dir), HORIZONS
        )
    )


def _save_model(
    spark: SparkSession, table_path: str, horizon: Horizon, models_dir: str
) -> None:
    training.fit_and_save(
        training.load_examples(spark, table_path, horizon), horizon, models_dir
    )


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate, explain and save one model per horizon, and return each example's score and prediction."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        return training.train_and_evaluate(spark, table_path, horizon, work, work)

    return _run_per_horizon(spark, tables_dir, job)


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save and reload each horizon's model and return its validation and test metrics."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        _save_model(spark, table_path, horizon, work)
        return training.evaluate_saved_model(spark, table_path, horizon, work, work)

    return _run_per_horizon(spark, tables_dir, job)


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return out-of-fold scores for the training examples, with per-fold metrics and the tuning objective."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        return training.cross_validate(spark, table_path, horizon, work)

    return _run_per_horizon(spark, tables_dir, job)


def early_stopping_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return held-out average precision per boosting round until early stopping, and save the best round's model."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        return training.early_stopping_curve(spark, table_path, horizon, work, work)

    return _run_per_horizon(spark, tables_dir, job)


def tune_and_select_model(
    spark: SparkSession, tables_dir: str, trials: int = 3
) -> DataFrame:
    """Run a short tuning job and return each trial's hyperparameters and scores, flagging the saved model."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        return tuning.tune_and_select_model(
            spark, table_path, horizon, work, work, trials
        )

    return _run_per_horizon(spark, tables_dir, job).select(
        *_TRIAL_COLUMNS, "valid_scores", "objective", "pruned", "selected"
    )


def search_with_pruning(
    spark: SparkSession, tables_dir: str, trials: int = 9
) -> DataFrame:
    """Run a short search with pruning and return per-stage scores, plus scores on all folds for unpruned trials."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        return tuning.search_with_pruning(
            spark, table_path, horizon, work, work, trials
        )

    result_columns = (
        "stage_scores",
        "pruned",
        "train_scores",
        "valid_scores",
        "objective",
        "selected",
    )
    return _run_per_horizon(spark, tables_dir, job).select(
        *_TRIAL_COLUMNS, *result_columns
    )


def compare_model_versions(
    spark: SparkSession, tables_dir: str, trials: int = 3
) -> DataFrame:
    """Compare each horizon's base and tuned models on the same held-out examples and select one for scoring."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        trainers = (
            _save_model,
            partial(tuning.tune_and_select_model, study_dir=work, trials=trials),
        )
        run_concurrently(
            spark, lambda trainer: trainer(spark, table_path, horizon, work), trainers
        )
        return comparing.compare_model_versions(spark, table_path, horizon, work, work)

    return _run_per_horizon(spark, tables_dir, job)


def prune_trials(spark: SparkSession, tables_dir: str, trials: int = 9) -> DataFrame:
    """Run a short successive halving search and return each stage's trials, held-out scores and promotions."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        return tuning.prune_trials(spark, table_path, horizon, work, trials)

    return _run_per_horizon(spark, tables_dir, job)


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute each example's repair score to its 28 features."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        _save_model(spark, table_path, horizon, work)
        return explaining.explain_examples(spark, table_path, horizon, work, work)

    return _run_per_horizon(spark, tables_dir, job)


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 15 most important features for each horizon, measured on the test set."""

    def job(table_path: str, horizon: Horizon, work: str) -> DataFrame:
        examples_df = training.load_examples(spark, table_path, horizon)
        model, _ = training.fit_and_save(examples_df, horizon, work)
        return explain.top_features(
            explain.explain(model, filter_subset(examples_df, "test"))
        )

    return _run_per_horizon(spark, tables_dir, job)


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a walk-forward backtest, scoring each month with a model trained only on earlier months."""
    table_path = store_training_table(spark, tables_dir)
    return training.monthly_backtest(
        spark, table_path, MONTH_HORIZON, create_scratch_dir(spark)
    )


def store_features_and_models(
    spark: SparkSession, tables_dir: str, horizons: Sequence[Horizon] = HORIZONS
) -> str:
    """Save the features and models needed to score requests, and return their directory."""
    work_dir = create_scratch_dir(spark)
    features = get_feature_table(spark, work_dir).replace(
        monthly_features(spark, tables_dir)
    )
    _store_models(spark, tables_dir, features, work_dir, horizons)
    return work_dir


def _store_models(
    spark: SparkSession,
    tables_dir: str,
    features: DataFrame,
    work: str,
    horizons: Sequence[Horizon] = HORIZONS,
) -> None:
    table = training_table(spark, work)
    table.replace(
        examples.training_table(read_table(spark, tables_dir, LABELS), features)
    )
    run_concurrently(
        spark, lambda horizon: _save_model(spark, table.path, horizon, work), horizons
    )


def _store_scoring_table(spark: SparkSession, tables_dir: str, work: str) -> str:
    requests = read_table(spark, tables_dir, REQUESTS)
    features = get_feature_table(spark, work).read()
    table = scoring_table(spark, work)
    table.replace(examples.scoring_table(requests, features, DEFAULT_PERIOD.next_month))
    return table.path


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each request's repair probabilities and predictions, and write the predictions as CSV."""
    work_dir = store_features_and_models(spark, tables_dir)
    requests_path = BatchStore(
        spark, replay_as_batches(spark, tables_dir, [REQUESTS])
    ).folder(REQUESTS)
    return scoring.score_requests(
        spark,
        work_dir,
        _store_scoring_table(spark, tables_dir, work_dir),
        requests_path,
        work_dir,
    )


def explain_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three features that most increase each request's one-month score, for repair planners."""
    work_dir = store_features_and_models(spark, tables_dir, [MONTH_HORIZON])
    return explaining.explain_requests(
        spark,
        _store_scoring_table(spark, tables_dir, work_dir),
        MONTH_HORIZON,
        work_dir,
        work_dir,
    )


def forecast_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full pipeline from raw batch directories and return the rows of the forecast file."""
    raw_dir = replay_as_batches(spark, tables_dir, [*FLEET_SOURCES, LABELS, REQUESTS])
    work_dir = create_scratch_dir(spark)
    stage_dirs = (f"{work_dir}/{name}" for name in ("processed", "models", "output"))
    return end_to_end.forecast_end_to_end(spark, raw_dir, *stage_dirs)


def roll_forecast_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly job before and after the exports arrive, and return the forecast log with known outcomes."""
    raw_dir = replay_as_batches(spark, tables_dir, [*FLEET_SOURCES, LABELS])
    work_dir = create_scratch_dir(spark)
    empty_exports_dir = create_scratch_dir(spark)
    models_dir = create_scratch_dir(spark)
    month = DEFAULT_PERIOD.next_month
    features = monthly_run.update_features(
        spark, empty_exports_dir, raw_dir, work_dir, DEFAULT_PERIOD
    )
    _store_models(spark, tables_dir, features, models_dir)
    monthly_run.roll_forecast_forward(
        spark, empty_exports_dir, raw_dir, work_dir, models_dir, month, work_dir
    )
    exports_dir = as_exports(spark, tables_dir)
    next_month = Period(month, month).next_month
    return monthly_run.roll_forecast_forward(
        spark, exports_dir, raw_dir, work_dir, models_dir, next_month, work_dir
    )
