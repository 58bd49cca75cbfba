"""Replay stored tables through a streaming job to backfill its output."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from cityflow.sources.scratch import scratch_scope
from cityflow.sources.table import TableSpec
from cityflow.sources.warehouse import Warehouse

MIN_INCREMENTS = 3
ROWS_PER_INCREMENT = 200_000_000


def split_by_time(
    df: DataFrame, timestamp_column: str, min_batches: int = MIN_INCREMENTS
) -> list[DataFrame]:
    """Split into consecutive time ranges of similar row count; equal timestamps stay together."""
    ts = col(timestamp_column)
    num_batches = max(min_batches, math.ceil(df.count() / ROWS_PER_INCREMENT))
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.select(percentile_approx(unix_micros(ts), fractions)).first()[0] or []
    )
    bounds = [
        timestamp_micros(lit(quantile)) for quantile in sorted(set(quantiles))[:-1]
    ]
    if not bounds:
        return [df]
    inner_ranges = [(ts > start) & (ts <= end) for start, end in pairwise(bounds)]
    return [
        df.filter(predicate)
        for predicate in (ts <= bounds[0], *inner_ranges, ts > bounds[-1])
    ]


def replay(
    start: Callable[..., StreamingQuery],
    source: Warehouse,
    specs: Sequence[TableSpec],
    target: Warehouse,
    min_batches: int = MIN_INCREMENTS,
) -> None:
    """Replay tables in arrival order through a job that has not run in ``target`` before.

    ``start`` takes the target and one stream per table. The job is restarted for each batch and
    resumes from its checkpoint, as it would under a scheduler.
    """
    with scratch_scope(source.spark):
        landing_zone = Warehouse.scratch(source.spark)
        landing_tables = [
            landing_zone.table(replace(spec, partitioning=None)) for spec in specs
        ]
        streams = [table.read_stream() for table in landing_tables]
        batches_by_table = [
            split_by_time(source.read(spec), spec.arrival_time, min_batches)
            for spec in specs
        ]
        for batch_dfs in zip_longest(*batches_by_table):
            for table, batch_df in zip(landing_tables, batch_dfs):
                if batch_df is not None:
                    table.append(batch_df)
            start(target, *streams).awaitTermination()
