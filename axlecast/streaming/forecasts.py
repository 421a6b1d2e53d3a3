"""Streaming jobs that score forecast requests and evaluate external scores against their labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from axlecast.domain import Horizon
from axlecast.functions.checks import is_binary
from axlecast.functions.decisions import apply_threshold
from axlecast.functions.ratios import classification_metrics
from axlecast.jobs.features import get_feature_table
from axlecast.models.forecast import forecast
from axlecast.models.store import BASE_VERSION, ModelStore
from axlecast.operators.confusion import OUTCOMES
from axlecast.operators.joins import union_all
from axlecast.plans.cleaning import WAGON_MONTH_KEYS
from axlecast.plans.examples import explode_horizons, scoring_table
from axlecast.plans.forecasters import FORECASTER_KEYS
from axlecast.scratch import checkpoint
from axlecast.sources.inbox import FileStreamSource
from axlecast.sources.schemas import LABELS, REQUESTS, SCORES
from axlecast.sources.tables import Table
from axlecast.streaming.sinks import (
    MONTH_PARTITION_COLUMN,
    StreamJob,
    with_month_partition,
    monthly_table,
)


def scored_requests(
    spark: SparkSession,
    requests: FileStreamSource,
    features_dir: str,
    models_dir: str,
    prediction_month: date,
    output_dir: str,
    version: str = BASE_VERSION,
) -> StreamJob:
    """Append each request's probabilities and decisions to ``<output_dir>/scored_requests``.

    The models and ``<features_dir>/monthly_features`` are pinned to their versions at job creation.
    """
    features_df = get_feature_table(spark, features_dir).read()
    models = ModelStore(spark, models_dir).load_all(version)
    table = Table(spark, f"{output_dir}/scored_requests", streamed=True)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        table.append(
            forecast(scoring_table(batch_df, features_df, prediction_month), models),
            tag,
        )

    return StreamJob(requests.stream(spark, REQUESTS), process_batch, table)


def forecast_quality(
    spark: SparkSession,
    scores: FileStreamSource,
    labels: FileStreamSource,
    output_dir: str,
) -> StreamJob:
    """Maintain each forecaster's monthly confusion counts and F1 in ``<output_dir>/forecast_quality``.

    A score-label pair is counted in the micro-batch that delivers the later of the two. Both are stored only as
    positive and negative counts, so a key takes just a few rows no matter how many duplicates it has.
    """
    history_table = monthly_table(spark, f"{output_dir}/scores_and_labels")
    quality_table = Table(spark, f"{output_dir}/forecast_quality", streamed=True)
    group_keys = [*FORECASTER_KEYS, "month"]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        history_table.append(
            with_month_partition(
                _count_predictions_and_labels(batch_df), "month"
            ).withColumn("arrival", lit(tag)),
            tag,
        )
        if quality_table.has(tag):
            return
        affected_keys_df = checkpoint(
            history_table.read_part(tag)
            .select(*WAGON_MONTH_KEYS, MONTH_PARTITION_COLUMN)
            .distinct()
        )
        count_dfs = [
            _confusion_count_deltas(
                history_table.read(matching=affected_keys_df), col("arrival") == tag
            )
        ]
        if quality_table.exists():
            count_dfs.append(quality_table.read())
        totals_df = (
            union_all(count_dfs)
            .groupBy(*group_keys)
            .agg(*(F.sum(outcome).alias(outcome) for outcome in OUTCOMES))
        )
        quality_table.replace(
            totals_df.withColumn("f1_score", classification_metrics()["f1_score"]), tag
        )

    scores_and_labels_df = union_all(
        [scores.stream(spark, SCORES), labels.stream(spark, LABELS)]
    )
    return StreamJob(
        scores_and_labels_df.dropna(subset=WAGON_MONTH_KEYS),
        process_batch,
        quality_table,
    )


def _count_predictions_and_labels(df: DataFrame) -> DataFrame:
    """Count valid positive (``yes``) and negative (``no``) rows per wagon, month, forecaster and horizon.

    Label rows have a null ``model``.
    """

    def get_prediction_or_label(horizon: Horizon) -> dict[str, Column]:
        score = col(horizon.score)
        decision = when(score.between(0, 1), apply_threshold(score, horizon.threshold))
        return {"answer": coalesce(decision, horizon.target)}

    valid_df = df.select(
        *WAGON_MONTH_KEYS, "model", explode_horizons(get_prediction_or_label)
    ).where(is_binary("answer"))
    count_exprs = (
        count_if(col("answer") == value).alias(name)
        for name, value in (("yes", 1), ("no", 0))
    )
    return valid_df.groupBy(*WAGON_MONTH_KEYS, *FORECASTER_KEYS).agg(*count_exprs)


def _confusion_count_deltas(counts_df: DataFrame, is_new: Column) -> DataFrame:
    """Compute the change in each key's confusion counts caused by the rows matching ``is_new``."""

    def sum_counts_where(condition: Column) -> Column:
        return struct(
            *(
                F.sum(when(condition, col(name)).otherwise(0)).alias(name)
                for name in ("yes", "no")
            )
        )

    totals_df = counts_df.groupBy(*WAGON_MONTH_KEYS, *FORECASTER_KEYS).agg(
        struct(
            sum_counts_where(lit(True)).alias("now"),
            sum_counts_where(~is_new).alias("before"),
        ).alias("said")
    )
    labels_df = totals_df.where(isnull("model")).select(
        *WAGON_MONTH_KEYS, "horizon", col("said").alias("was")
    )
    deltas = {
        outcome: expr(
            f"said.now.{predicted} * was.now.{actual} - said.before.{predicted} * was.before.{actual}"
        )
        for outcome, predicted, actual in (
            ("tp", "yes", "yes"),
            ("fp", "yes", "no"),
            ("fn", "no", "yes"),
            ("tn", "no", "no"),
        )
    }
    return (
        totals_df.where(isnotnull("model"))
        .join(labels_df, [*WAGON_MONTH_KEYS, "horizon"])
        .withColumns(deltas)
    )
