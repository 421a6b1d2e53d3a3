"""Production settings shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from axlecast.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from axlecast.llm.sharding import assign_shards
from axlecast.llm.tables import read_table
from axlecast.llm.toxicity.classifier import ToxicityModel, train_toxicity_model

LANGUAGE_MODEL_FOLDS = 7
TOXICITY_FOLDS = 4
HELD_OUT_FOLD = 2

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SHARD_BALANCE = "rows"


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is held out from training for evaluation. A null ``doc_id`` is never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        HELD_OUT_FOLD
    )


def train_default_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels.where(~is_held_out(TOXICITY_FOLDS)))


def plan_default_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def assign_default_shards(
    docs: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    return assign_shards(docs, SHARD_DIMENSIONS, NUM_SHARDS, SHARD_BALANCE, keep=keep)
