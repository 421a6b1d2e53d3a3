"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the directory containing the corpus tables.
All stages but the last preserve their input schema. Handling of nulls, duplicate rows and empty input is
defined by each stage's underlying operator.
"""

from __future__ import annotations

from argparse import ArgumentParser
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from axlecast import files
from axlecast.llm import recipe
from axlecast.llm.decontamination import drop_contaminated
from axlecast.llm.near_dedup.groups import drop_near_duplicates
from axlecast.llm.sharding import write_shards
from axlecast.llm.tables import read_table, get_table_path
from axlecast.scratch import materialize, workspace
from axlecast.session import build_session, create_small_dataframe

INPUTS = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus's labelled documents."""
    return recipe.train_default_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs, percent=80, width=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    # Python workers from earlier stages are still running, so the executors have no spare memory for a sort.
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), sort_postings=False
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target."""
    return recipe.plan_default_mix(docs).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and a position (``slot``) within it."""
    return recipe.assign_default_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def publish(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output, ending with the shards, and return a report of ``stage``, ``rows`` and ``path``.

    Each stage is written atomically, and an interrupted run resumes at the first missing stage. The run directory
    is named after a hash of the input paths, sizes and modification times, so changing an input starts a new run.
    """
    fingerprints = [
        files.fingerprint(spark, get_table_path(tables_dir, name)) for name in INPUTS
    ]
    run_dir = f"{output_dir}/run-{sha256(repr(fingerprints).encode()).hexdigest()[:16]}"
    docs = read_table(spark, tables_dir, "documents")
    report = [("documents", docs.count(), get_table_path(tables_dir, "documents"))]
    for name, stage in STAGES:
        path = f"{run_dir}/{name}"
        if not files.exists(spark, path):
            output_df = stage(spark, docs, tables_dir)
            with files.creating(spark, path) as staging_path:
                if stage is cut_into_shards:
                    write_shards(output_df, staging_path)
                else:
                    output_df.write.parquet(staging_path, compression="zstd")
        docs = spark.read.schema(docs.schema).parquet(path)
        report.append((name, docs.count(), path))
    return create_small_dataframe(spark, report, "stage string, rows long, path string")


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables-dir",
        required=True,
        help=f"holds {', '.join(INPUTS)}, each as <name>.parquet",
    )
    parser.add_argument("--output-dir", required=True)
    options = parser.parse_args()
    publish(build_session(), options.tables_dir, options.output_dir).show(
        truncate=False
    )
