"""Learn a lexicon of toxic words and stems from labelled texts in any language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, col, desc, sqrt, try_divide, when

from axlecast.llm.common.batches import CHUNK_BYTES, iter_chunks, distinct_words
from axlecast.llm.toxicity.features import TokenizedTexts

NUM_FOLDS = 5
MAX_TERMS = 50_000
MAX_TERM_BYTES = 64
# A text adds one count per distinct word containing the term, capped so that no single text can qualify a term.
MAX_EVIDENCE_PER_TEXT = 3
# A term qualifies if its weight closes at least this fraction of the gap between the toxic base rate and 1.
MIN_LIFT = 0.2
CONFIDENCE_Z_SCORE = 2

_EVIDENCE_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
]


def learn_lexicon(
    examples: DataFrame, toxic_rate: float, known_words: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the ``known_words`` plus up to ``MAX_TERMS`` learned terms, and their weights.

    ``examples`` must have ``text``, ``label`` and ``fold`` columns.

    A term's *associated* weight is a lower confidence bound on the toxic fraction of its evidence. Harmless words
    that co-occur with insults also get one, so the *decisive* weight keeps that value only for terms that are the
    top-weighted term of at least one toxic text. Known words always have weight 1.

    Weights are indexed by term, fold and lexicon (associated, decisive). They are computed out of fold to prevent
    label leakage into an example's features. The last index on the fold axis holds the weights fitted on all examples.
    """
    examples = examples.select("text", "label", "fold")
    terms, associated_weights = _find_associated_terms(examples, toxic_rate)
    decisive_weights = np.zeros_like(associated_weights)
    top_terms_df = examples.where(col("label") == 1).mapInArrow(
        partial(_select_top_weighted_terms, terms=terms, weights=associated_weights),
        "term long, fold long",
    )
    top_term_indices = tuple(
        column.to_numpy() for column in top_terms_df.distinct().toArrow().columns
    )
    decisive_weights[top_term_indices] = associated_weights[top_term_indices]

    known_terms = TokenizedTexts(pa.array(known_words, pa.string())).forms
    weights = np.stack([associated_weights, decisive_weights], axis=2)
    return pa.concat_arrays([known_terms, terms]), np.vstack(
        [np.ones((len(known_terms), *weights.shape[1:])), weights]
    )


def _find_associated_terms(
    examples: DataFrame, toxic_rate: float
) -> tuple[pa.Array, np.ndarray]:
    schema = ", ".join(["term string", *(f"{name} int" for name in _EVIDENCE_COLUMNS)])
    counts_df = (
        examples.mapInArrow(_aggregate_term_evidence, schema)
        .groupBy("term")
        .sum(*_EVIDENCE_COLUMNS)
        .toDF("term", *_EVIDENCE_COLUMNS)
    )

    def compute_weight(held_out_fold: int) -> Column:
        clean, toxic = (
            _out_of_fold_evidence(label, held_out_fold) for label in ("clean", "toxic")
        )
        lower_bound = _wilson_lower_bound(toxic, clean)
        is_eligible = (toxic > MAX_EVIDENCE_PER_TEXT) & (
            lower_bound >= toxic_rate + MIN_LIFT * (1 - toxic_rate)
        )
        return when(is_eligible, lower_bound).otherwise(0.0)

    lexicon_table = (
        counts_df.where(
            _out_of_fold_evidence("toxic", NUM_FOLDS) > MAX_EVIDENCE_PER_TEXT
        )
        .select(
            "term", array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights")
        )
        .withColumn("best", array_max("weights"))
        .where(col("best") > 0)
        .orderBy(desc("best"), desc("term"))
        .limit(MAX_TERMS)
        .toArrow()
    )
    weights = (
        pc.list_flatten(lexicon_table["weights"]).to_numpy().reshape(-1, NUM_FOLDS + 1)
    )
    return lexicon_table["term"].cast(pa.string()).combine_chunks(), weights


def _out_of_fold_evidence(label: str, held_out_fold: int) -> Column:
    return sum(
        col(f"{label}_{fold}") for fold in range(NUM_FOLDS) if fold != held_out_fold
    )


def _wilson_lower_bound(successes: Column, failures: Column) -> Column:
    z_squared = CONFIDENCE_Z_SCORE**2
    trials = successes + failures
    margin = CONFIDENCE_Z_SCORE * sqrt(
        try_divide(successes * failures, trials) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def _aggregate_term_evidence(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial evidence counts for each term, by label and fold."""
    for chunk in iter_chunks(batches, "text", 2 * CHUNK_BYTES):
        tokens = TokenizedTexts(chunk["text"])
        column_by_text = (
            chunk["label"].to_numpy() * NUM_FOLDS + chunk["fold"].to_numpy()
        )
        form_codes = distinct_words(tokens.forms)[1]
        canonical_ids = np.unique(form_codes, return_index=True)[1][form_codes]
        form_ids, form_text_ids = np.divmod(
            pd.unique(canonical_ids[tokens.codes] * tokens.texts + tokens.owners),
            tokens.texts,
        )
        for terms in tokens.terms():
            unique_terms, term_codes = distinct_words(terms)
            pair_keys, form_counts = np.unique(
                term_codes[form_ids] * tokens.texts + form_text_ids, return_counts=True
            )
            term_ids, text_ids = np.divmod(pair_keys, tokens.texts)
            flat_indices = column_by_text[text_ids] * len(unique_terms) + term_ids
            evidence = np.minimum(form_counts, MAX_EVIDENCE_PER_TEXT)
            counts = np.bincount(
                flat_indices, evidence, len(unique_terms) * len(_EVIDENCE_COLUMNS)
            ).astype(np.int32)
            batch = pa.record_batch(
                [unique_terms, *np.split(counts, len(_EVIDENCE_COLUMNS))],
                names=["term", *_EVIDENCE_COLUMNS],
            )
            yield batch.filter(
                pc.less_equal(pc.binary_length(unique_terms), MAX_TERM_BYTES)
            )


def _select_top_weighted_terms(
    batches: Iterable[pa.RecordBatch], terms: pa.Array, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each fold, yield the top-weighted term of every text outside that fold. Ties go to the earlier term."""
    for chunk in iter_chunks(batches, "text"):
        tokens = TokenizedTexts(chunk["text"])
        term_ids = tokens.look_up(terms)
        for fold, fold_weights in enumerate(weights.T):
            ascending_order = np.argsort(-fold_weights, kind="stable")[::-1]
            ranks = np.append(np.argsort(ascending_order) + 1, 0)
            max_ranks = tokens.per_text(ranks[term_ids].max(axis=0), np.maximum).astype(
                int
            )
            top_term_ids = ascending_order[
                np.unique(
                    max_ranks[(max_ranks > 0) & (chunk["fold"].to_numpy() != fold)]
                )
                - 1
            ]
            yield pa.record_batch(
                {"term": top_term_ids, "fold": np.full(len(top_term_ids), fold)}
            )
