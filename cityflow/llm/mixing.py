"""Mix possibly overlapping sources to target weights.

Documents are aggregated by pattern, the set of sources they belong to. A min-cost flow decides how
many words each pattern supplies to each source while minimizing repetition. Each pattern's
documents are then ordered by a seeded hash (the ``lot`` column), and each source is assigned a
contiguous range, wrapping around for each epoch. Only the hash bounds of each range are kept, so
the texts are selected in one more scan and never shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from cityflow.llm.columns import pack_row, unpack_row
from cityflow.llm.quotas import (
    Pattern,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from cityflow.operators.skew import with_exclusive_running_sum
from cityflow.sources.scratch import materialize

Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    Attributes:
        sources: each ``source`` with its ``source_size``, ``target`` and ``routed`` word count.
            ``routed`` falls short only if sources overlap too much to reach all their targets.
    """

    sources: DataFrame
    _drawn: DataFrame

    def documents(self) -> DataFrame:
        """Return every input row once, with the source of each sampled copy in ``drawn_for``."""
        return unpack_row(self._drawn, drawn_for=col("drawn_for"))

    def copies(self) -> DataFrame:
        """Return the mixed corpus: each input row, unchanged, as many times as it was sampled."""
        return unpack_row(self._drawn.select("row", explode("drawn_for")))


def repeating_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that cycles the weights over the sources (code point order, null last)."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    volume: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
    max_patterns: int = 50_000,
) -> MixResult:
    """Sample whole documents so that each source approximates its target share of the mix.

    A range includes the documents whose midpoint it contains, so each boundary is off by at most
    half a document. The result is deterministic regardless of input partitioning. Rows with the
    same id, including null, are sampled together. A null size counts as 0, and a pattern of size 0
    is never sampled. Other columns pass through, and empty input gives an empty mix.

    Args:
        sources: an array of each document's sources. Null is a valid source, and is used for
            documents whose array is null or empty.
        weights: each source's weight, or a function that maps the sorted sources to weights.
            Sources without a weight are excluded.
        volume: the size of the mix, as a multiple of the total input size.
        max_epochs: the maximum number of copies of a document. Each target is capped at this
            multiple of its source's size, and the excess is redistributed by weight.
        max_patterns: the maximum number of patterns allowed, as the flow is solved on the driver.
    """
    null_source = array(lit(None).cast("string"))
    names = sort_array(array_distinct(sources.cast("array<string>")))
    pattern = to_json(when(F.size(names) > 0, names).otherwise(null_source))
    id_hash = xxhash64(lit(seed), id_column)
    rows = pack_row(
        docs, pattern=pattern, lot=id_hash, size=greatest(size.cast("bigint"), lit(0))
    )
    sizes_by_hash = materialize(
        rows.groupBy("pattern", "lot").agg(F.sum("size").alias("size"))
    )

    patterns = (
        sizes_by_hash.groupBy("pattern")
        .sum("size")
        .orderBy("pattern")
        .limit(max_patterns + 1)
    )
    if len(patterns := patterns.collect()) > max_patterns:
        raise ValueError(
            f"The documents have over {max_patterns} combinations of sources."
        )
    pattern_keys = {tuple(json.loads(key)): key for key, _ in patterns}
    pattern_sizes = dict(zip(pattern_keys, (total for _, total in patterns)))
    source_sizes = _sizes_by_source(pattern_sizes)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    caps = {source: max_epochs * total for source, total in source_sizes.items()}
    targets = allocate_capped_shares(
        volume * sum(pattern_sizes.values()), weights, caps
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = solve_min_cost_flow(pattern_sizes, quotas, max_epochs)

    routed = Counter()
    for (_, source), words in flow.items():
        routed[source] += words
    report = [
        (name, source_sizes[name], float(targets[name]), routed[name])
        for name in targets
    ]
    schema = {
        "source": "string",
        "source_size": "int64",
        "target": "double",
        "routed": "int64",
    }
    ranges = [
        (pattern_keys[source_set], *rest)
        for source_set, *rest in _allocate_word_ranges(flow, pattern_sizes)
    ]
    return MixResult(
        _create_small_df(docs.sparkSession, report, schema),
        _assign_sources(rows, sizes_by_hash, ranges),
    )


def _sizes_by_source(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    totals = Counter()
    for pattern, size in pattern_sizes.items():
        totals.update(dict.fromkeys(pattern, size))
    return dict(sorted(totals.items(), key=lambda item: (item[0] is None, item[0])))


def _allocate_word_ranges(
    flow: Counter, pattern_sizes: Mapping[Pattern, int]
) -> Iterator[tuple]:
    """Yield consecutive word ranges for each pattern's flows, split at epoch boundaries."""
    offsets = Counter()
    for (pattern, source), words in flow.items():
        while words:
            start = offsets[pattern] % pattern_sizes[pattern]
            length = min(words, pattern_sizes[pattern] - start)
            yield pattern, source, offsets[pattern], start, start + length
            offsets[pattern] += length
            words -= length


def _assign_sources(
    rows: DataFrame, sizes_by_hash: DataFrame, ranges: list[tuple]
) -> DataFrame:
    """Add the sources whose ranges contain each row's hash.

    Both broadcast tables are bounded by the number of patterns, which the caller has checked.
    """
    schema = {"pattern": "string", "source": "string"}
    schema |= dict.fromkeys(["turn", "start", "end"], "int64")
    ranges = _create_small_df(rows.sparkSession, ranges, schema)
    with_offsets = with_exclusive_running_sum(
        sizes_by_hash, "before", col("size"), ["pattern"], ["lot"]
    )
    midpoint = expr("greatest(before + (size + 1) DIV 2 - 1, 0)")
    matched = with_offsets.join(broadcast(ranges), "pattern")
    matched = matched.filter((col("start") <= midpoint) & (midpoint < col("end")))
    hash_range = struct(
        "turn", "source", F.min("lot").alias("first"), F.max("lot").alias("last")
    )
    hash_ranges = (
        matched.groupBy("pattern", "turn", "source")
        .agg(hash_range.alias("cut"))
        .groupBy("pattern")
    )
    hash_ranges = materialize(
        hash_ranges.agg(sort_array(collect_list("cut")).alias("cuts"))
    )
    matching_ranges = F.filter(
        "cuts", lambda bounds: col("lot").between(bounds["first"], bounds["last"])
    )
    assigned_sources = coalesce(
        matching_ranges["source"], array().cast("array<string>")
    )
    rows = rows.join(broadcast(hash_ranges), "pattern", "left")
    return rows.select("row", assigned_sources.alias("drawn_for"))


def _create_small_df(
    spark: SparkSession, rows: list[tuple], schema: Mapping[str, str]
) -> DataFrame:
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))
