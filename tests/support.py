"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cityflow.registry import equivalent_sql
from cityflow.sources.catalog import INPUT_TABLES
from cityflow.sources.table import Table, TableSpec


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


# Default values, by data type, for required columns that a test omits.
_REQUIRED_COLUMN_DEFAULTS = {
    "string": "x",
    "bigint": 1,
    "date": date(2026, 1, 1),
    "timestamp": at("2026-01-01"),
    "array<string>": [],
}


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(
        set(row) <= set(arrow_schema.names) for row in records
    ), "unknown column in a test row"
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_arrow_table_from_spec(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table from a spec. Omitted columns are null, or defaulted if required."""
    defaults = {
        name: _REQUIRED_COLUMN_DEFAULTS[spec.columns[name]] for name in spec.required
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in spec.columns.items()
    )
    return create_arrow_table(schema, (defaults | row for row in rows))


def create_df_from_spec(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table_from_spec(spec, rows))


def make_response(batch_id: int, feed: str, body: object, **columns: object) -> dict:
    """Build a successful response row. The body is JSON-encoded unless it is a string or None."""
    return {
        "batch_id": batch_id,
        "feed": feed,
        "ingested_at": at("2026-03-08T06:00"),
        "location_city": "Ashby",
        "location_id": 7,
        "http_status": 200,
        "payload": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_loader_error(**columns: object) -> dict:
    """Build a log entry with the labels that identify a loader error."""
    labels = {"resource_type": "cloud_run_revision", "managed_by": "cloudfunctions"}
    return {"severity": "ERROR", **labels, **columns}


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with nulls last and timestamps in UTC."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in normalized_columns)), key=_sort_key
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that sorted rows match, tolerating floating-point error from summation order."""
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row and not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(spec.name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: Path) -> int:
    """Assert that a query's schema and rows match its equivalent SQL, and return the row count."""
    expected = run_sql(data_dir, equivalent_sql(query_name))
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_partition_files(table: Table) -> dict[str, list[str]]:
    """Return the Parquet file names in each partition directory."""
    partition_dirs = sorted(Path(table.path).glob("*=*"))
    return {
        path.name: sorted(file.name for file in path.glob("*.parquet"))
        for path in partition_dirs
    }


def corrupt_parquet_pages(path: Path) -> None:
    """Corrupt a Parquet file's pages but not its footer, so only scans that skip them succeed."""
    content = path.read_bytes()
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4].ljust(footer_start, b"\xff") + content[footer_start:])


@contextmanager
def fail_writes_to(spec: TableSpec, after_writing: bool = False) -> Iterator[None]:
    """Simulate an interrupted job by raising just before or after each write to a table."""

    def inject_failure(write):
        def write_or_fail(table, *args):
            if table.spec is not spec or after_writing:
                write(table, *args)
            if table.spec is spec:
                raise InterruptedError(f"stopped at {spec.name}")

        return write_or_fail

    write_methods = (
        "append",
        "replace",
        "replace_partitions",
        "replace_files",
        "replace_partition",
    )
    with patch.multiple(
        Table, **{name: inject_failure(getattr(Table, name)) for name in write_methods}
    ):
        yield
