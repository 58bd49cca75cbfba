"""Helpers for building small test corpora, and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, collect_sorted_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "pattern",
    "lot",
    "number",
    "kept",
    "range",
    "sequence",
    "a.b",
)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal and output columns."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_preserves_conflicting_columns(result_df: DataFrame) -> None:
    assert set(collect_sorted_rows(result_df.toArrow(), *CONFLICTING_COLUMNS)) == {
        CONFLICTING_COLUMNS
    }


def collect_sorted_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    """Collect one column's values, sorted by ID."""
    return df.toArrow().sort_by(id_column)[column].to_pylist()


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words with one to three syllables each."""
    syllables = [consonant + vowel for consonant in "bdgklmnprt" for vowel in "aiou"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def read_sample_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def assert_matches_duckdb(
    result_df: DataFrame, sql: str, data_dir: Path, table: str
) -> None:
    """Assert that the result's schema and rows match a DuckDB query over one table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected) != []


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict:
    """Map each ID to the smallest ID in its connected component by checking all pairs."""
    components = {node: {node} for node in ids}
    for a, b in combinations(ids, 2):
        if components[a] is not components[b] and has_edge(a, b):
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@contextmanager
def many_small_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins, and use small Arrow batches.

    This makes small test inputs cross partition and batch boundaries as large inputs do.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
