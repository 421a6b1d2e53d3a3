"""Small test corpora. All text, including the junk and toxic samples, is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from axlecast.session import run_concurrently, create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "packed_row",
        "_range",
        "_metadata",
        "size",
        "digest",
        "Shard",
        "slot",
        "score",
        "predicted",
        "features",
    ),
    *(
        "label",
        "count",
        "node",
        "doc",
        "term",
        "ticket",
        "copies",
        "target",
        "weight",
        "layout",
        "host",
        "payload",
    ),
    "odd.name",
)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "  One\tWORD\n\n or Über\xa0two \x00 \U0001f527 "),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (9005, "this row comes twice over, word for word"),
    (9005, "this row comes twice over, word for word"),
    (9006, "one id"),
    (9006, "but two texts"),
    (9007, "x" * 100_000),
]

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_text(seed: int, num_words: int, alphabet: str = "aeiklmnorst") -> str:
    """Generate text from random words. Short words recur frequently."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples and add the conflicting columns."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA)
    )


def bag(rows: Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows))


def run_named_jobs(
    spark: SparkSession, **jobs: Callable[[], object]
) -> SimpleNamespace:
    """Run small jobs concurrently and return their results by name. Running them serially would leave most cores idle."""
    return SimpleNamespace(
        **dict(zip(jobs, run_concurrently(spark, lambda job: job(), jobs.values())))
    )
