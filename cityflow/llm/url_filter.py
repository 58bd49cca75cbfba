"""Classify URLs against allow and block rules using a sort-merge range join.

With its labels reversed, as in ``com.example.www.``, a host sorts next to its subdomains, so each
rule covers a contiguous key interval. URLs and rules are range-partitioned and sorted together.
A single pass over each partition then maintains a stack of the hosts that cover the current key.
Neither side is broadcast, and a task holds only the rules for one host and its parent domains.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    when,
)

from cityflow.llm.columns import ascii_lower, pack_row, unpack_row
from cityflow.llm.tasks import use_small_batches
from cityflow.operators.relational import union_all
from cityflow.session import shuffle_partitions

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(?::\d*)?\z"
_SAMPLES_PER_RANGE = 30


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    bare_hosts: bool = False,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule wins, with ties going to the longer host and then to ``block``. If no rule
    matches, ``rule`` is null.

    All rows are preserved, including duplicates, and only existing columns with these four names
    are overwritten.

    Args:
        rules: rows with ``host``, ``path`` and ``verdict``. A null or empty host or path is a
            wildcard, and rules with a null verdict are ignored.
        default: the verdict when no rule matches.
        id_column: any column that distinguishes pages with the same URL, used for salting.
        bare_hosts: whether to strip user info, the port and a trailing dot from the host.
            Otherwise they remain part of the host for matching.
    """
    use_small_batches(pages.sparkSession)
    url = coalesce(url_column, lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = ascii_lower(
        regexp_replace(host, _HOST_STRIP_PATTERN, "") if bare_hosts else host
    )
    urls = pack_row(
        pages, host=host, path=path, salt=F.hex(F.hash(url_column, id_column))
    )
    # Salt the key so that a host with many pages can span partitions, avoiding skew.
    urls = urls.withColumn("key", concat(_reverse_host("host"), lit("/"), "salt")).drop(
        "salt"
    )

    rules = rules.select("host", "path", "verdict").dropna(subset="verdict").fillna("")
    rules = rules.withColumn("host", ascii_lower(col("host"))).distinct()
    rules = rules.withColumn(
        "key", when(col("host") != "", _reverse_host("host")).otherwise("")
    )

    merged = _range_partition(urls, rules)
    schema = merged.select("row", "host", "path").schema.add("rule", "string")
    classified = merged.mapInArrow(
        _match_longest_rules, schema.add("verdict", "string")
    )
    result_columns = {name: col(name) for name in ("host", "path", "rule")}
    return unpack_row(
        classified, **result_columns, verdict=coalesce("verdict", lit(default))
    )


def _reverse_host(host_column: str) -> Column:
    return concat(array_join(reverse(split(host_column, r"\.")), "."), lit("."))


def _range_partition(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Range-partition URLs and rules evenly, replicating each rule to every range it overlaps."""
    sample_size = shuffle_partitions(urls.sparkSession) * _SAMPLES_PER_RANGE
    keys = urls.select("key").union(rules.select("key"))
    sample = keys.sample(min(1.0, sample_size / max(1, keys.count())), seed=0)
    sample = sample.orderBy(F.hash("key")).limit(2 * sample_size).collect()
    boundaries = sorted(row.key for row in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    @arrow_udf("int")
    def get_range_id(batch: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in batch.to_pylist()], pa.int32()
        )

    # "/" sorts right after ".", so swapping the trailing dot bounds all keys with that prefix.
    last_range = get_range_id(regexp_replace("key", r"\.\z", "/"))
    last_range = when(col("key") == "", len(boundaries)).otherwise(last_range)
    urls = urls.withColumn("range", get_range_id("key"))
    rules = rules.withColumn(
        "range", explode(sequence(get_range_id("key"), last_range))
    )
    merged = union_all([urls, rules]).repartitionById(len(boundaries) + 1, "range")
    return merged.drop("range").sortWithinPartitions("key")


@dataclass
class _HostRules:
    """The rules for one host, mapping each path prefix to its verdict."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = max(verdict, self.verdicts.get(path, verdict))
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.lengths:
            if (prefix := path[:length]) in self.verdicts:
                yield self.host + prefix, self.verdicts[prefix]


def _match_longest_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan rules and URLs in key order and assign each URL its longest matching rule."""
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
                continue
            matches = (
                match
                for host_rules in reversed(stack)
                for match in host_rules.fitting(path)
            )
            rule, verdict = max(
                matches, key=lambda match: len(match[0]), default=(None, None)
            )
            rules.append(rule)
            verdicts.append(verdict)
        urls = batch.select(["row", "host", "path"]).filter(batch["verdict"].is_null())
        urls = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))
