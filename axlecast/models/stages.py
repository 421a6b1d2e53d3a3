"""Label counts for per-round ranking metrics, computed without materializing a row per example and round."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from axlecast.models import binned, blocks

cloudpickle.register_pickle_by_value(blocks)

_RANGE_ROWS = 500_000
_SAMPLES_PER_RANGE = 32


def tallies_by_round(
    trees: Sequence[np.ndarray],
    binned_df: DataFrame,
    first_round: int,
    resolution: float,
) -> DataFrame:
    """Return label counts per ``round_no`` that preserve average precision, using about one row per positive.

    Scores are packed and shuffled by round and score range. Range boundaries are sampled and do not affect the results.
    Each block also reports how many of its scores lie above each range, so the output includes ``tp`` and ``fp``.
    """

    def iter_staged_log_odds(columns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for round_no, margin in enumerate(
            blocks.iter_staged_margins(trees, columns), start=1
        ):
            if round_no >= first_round:
                yield round_no, np.rint(2 * margin * resolution) / resolution

    boundaries_by_round = {}
    if (row_count := binned.row_count(binned_df)) > _RANGE_ROWS:
        quantiles = np.linspace(0, 1, ceil(row_count / _RANGE_ROWS), endpoint=False)[1:]
        boundaries_by_round = {
            round_no: np.unique(np.quantile(scores, quantiles))
            for round_no, scores in iter_staged_log_odds(_sample_examples(binned_df))
        }

    def pack_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = blocks.concat_block_parts(**batch.to_pydict())
            class_masks = {
                "positives": block["labels"] == 1,
                "negatives": block["labels"] == 0,
            }
            for round_no, scores in iter_staged_log_odds(block["columns"]):
                boundaries = boundaries_by_round.get(round_no, [])
                packed_scores = {
                    name: list(blocks.rank_scores_by_range(scores[mask], boundaries))
                    for name, mask in class_masks.items()
                }
                range_ids = np.arange(len(boundaries) + 1)
                yield pa.record_batch(
                    {
                        "round_no": np.full(len(range_ids), round_no),
                        "range": range_ids,
                        **packed_scores,
                    }
                )

    def merge_packed_scores(table):
        columns = blocks.merge_ranks(
            table["positives"].to_pylist(), table["negatives"].to_pylist()
        )
        round_no = np.full(len(columns[0]), table["round_no"][0].as_py())
        return pa.table(
            [round_no, *columns],
            names=["round_no", "score", "positives", "negatives", "tp", "fp"],
        )

    return (
        binned.coalesce_blocks(binned_df)
        .mapInArrow(
            pack_scores,
            "round_no bigint, range bigint, positives binary, negatives binary",
        )
        .groupBy("round_no", "range")
        .applyInArrow(
            merge_packed_scores,
            "round_no bigint, score double, positives bigint, negatives bigint, tp bigint, fp bigint",
        )
    )


def _sample_examples(binned_df: DataFrame) -> np.ndarray:
    """Collect the binned feature columns of a strided sample, sized to give a few examples per score range."""
    stride = ceil(_RANGE_ROWS / _SAMPLES_PER_RANGE)
    blocks_rdd = binned.coalesce_blocks(binned_df).rdd.map(
        lambda row: blocks.concat_block_parts([row.bins], [row.labels])
    )
    return np.hstack(
        blocks_rdd.map(lambda block: block["columns"][:, ::stride]).collect()
    )
