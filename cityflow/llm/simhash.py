"""Near-duplicate text detection using SimHash fingerprints bucketed by Golay-code keys.

Texts are read once, hashed to 64 bits each, and never shuffled. Fingerprints are deduplicated, and
those that share a key are compared by Hamming distance, so there are no false negatives or false
positives. Each task emits only enough edges to connect its fingerprints, not every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cityflow.llm.columns import pack_row, unpack_row
from cityflow.llm.golay import FuzzyKeys
from cityflow.llm.tasks import use_small_batches
from cityflow.operators.components import connected_components, union_edges
from cityflow.operators.skew import join_lookup
from cityflow.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_ROWS_AT_ONCE = 500_000
_SAMPLES_PER_TILE = 50


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Return the SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A bit is set if it
    is set in the XXH64 of over half of the shingles. A text with fewer than ``shingle_words`` words
    is a single shingle.
    """
    words = (text or "").encode().lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
        shingle_count += len(digests) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count), signed=True)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 50_000,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``.

    Rows match if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are. Null, empty and
    blank texts have fingerprint zero and are matched normally. Long texts are not truncated.
    Duplicate rows are all returned, and other columns are ignored.

    Args:
        tile_rows: keys with more fingerprints than this are split into tiles across several tasks.
    """
    rows = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column, tile_rows
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return rows.select(
        col("id").alias(id_column),
        hex_fingerprint.alias("fingerprint"),
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 50_000,
) -> DataFrame:
    """Keep one unchanged row, with the smallest id, from each ``group_near_duplicates`` group."""
    rows = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column, tile_rows
    )
    is_canonical = expr("id <=> keeper.id AND fingerprint = keeper.fingerprint")
    rows = materialize(rows.select("id", "fingerprint", is_canonical.alias("kept")))
    id_stats = rows.groupBy("id").agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    flagged_ids = materialize(id_stats.filter("rows > 1 OR NOT kept").drop("rows"))
    packed = pack_row(docs, id=col(id_column), text=col(text_column))
    with_flags = join_lookup(packed, flagged_ids, ["id"], ["text"], "left")
    deduplicated = with_flags.filter("kept IS NULL").select("row")
    if not flagged_ids.filter("kept").isEmpty():
        # A non-unique id doesn't identify the rows to keep, so match on the fingerprint too.
        key = struct(
            "id", _compute_fingerprints("text", shingle_words).alias("fingerprint")
        )
        ambiguous = with_flags.filter("kept").select("row", key.alias("key"))
        canonical_keys = rows.filter("kept").select(
            struct("id", "fingerprint").alias("key")
        )
        deduplicated = deduplicated.union(
            ambiguous.dropDuplicates(["key"])
            .join(canonical_keys, "key", "semi")
            .select("row")
        )
    return unpack_row(deduplicated)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints as all matching pairs would."""
    fuzzy_keys = FuzzyKeys(max_distance)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, key_fingerprints = fuzzy_keys.of(batch["fingerprint"].to_numpy())
            yield pa.record_batch({"key": keys, "fingerprint": key_fingerprints})

    def explode_keys(rows: DataFrame) -> DataFrame:
        return rows.select("fingerprint").mapInArrow(
            generate_keys, "key bigint, fingerprint bigint"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_key(batches):
            yield _connect_within_buckets(
                rows["key"].to_numpy(), rows["fingerprint"].to_numpy(), max_distance
            )

    # Sampling only affects how the work is partitioned, not which fingerprints match.
    sample_fraction = min(1.0, _SAMPLES_PER_TILE / tile_rows)
    tile_count = ceil(count("*") / (sample_fraction * tile_rows)).alias("tiles")
    tiles_per_key = (
        explode_keys(fingerprints.sample(sample_fraction, seed=0))
        .groupBy("key")
        .agg(tile_count)
    )
    keyed = _split_skewed_keys(
        explode_keys(fingerprints), materialize(tiles_per_key.filter("tiles > 1"))
    )
    buckets = keyed.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(find_edges, "a bigint, b bigint")


def _compute_fingerprints(text_column: str, shingle_words: int) -> Column:
    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(text_column)


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
    tile_rows: int,
) -> DataFrame:
    """Return each row's ``id`` and ``fingerprint``, and its group's canonical row as ``keeper``."""
    use_small_batches(docs.sparkSession)
    text_hash = _compute_fingerprints(text_column, shingle_words).alias("fingerprint")
    rows = materialize(docs.select(col(id_column).alias("id"), text_hash))
    row_key = struct(col("id").isNull().alias("unnamed"), "id", "fingerprint")
    distinct = rows.groupBy("fingerprint").agg(
        F.min("id").alias("id"), count("*").alias("rows")
    )
    distinct = materialize(distinct)

    components = connected_components(
        find_fingerprint_edges(distinct, max_distance, tile_rows)
    )
    members = distinct.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    members = members.filter("rows > 1 OR group IS NOT NULL")
    members = materialize(members.withColumn("group", coalesce("group", "fingerprint")))
    canonical_keys = materialize(
        members.groupBy("group").agg(F.min(row_key).alias("keeper"))
    )
    canonical_keys = join_lookup(members, canonical_keys, ["group"], ["fingerprint"])
    canonical_keys = materialize(canonical_keys.select("fingerprint", "keeper"))
    rows = join_lookup(rows, canonical_keys, ["fingerprint"], ["id"], "left")
    return rows.withColumn("keeper", coalesce("keeper", row_key))


def _split_skewed_keys(keyed: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Hash each skewed key's fingerprints into tiles and assign a new key to each pair of tiles."""
    if skewed_keys.isEmpty():
        return keyed
    keyed = join_lookup(keyed, skewed_keys, ["key"], ["fingerprint"], "left").fillna(
        {"tiles": 1}
    )
    keyed = keyed.withColumn("tile", pmod(xxhash64("fingerprint"), "tiles"))
    keyed = keyed.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    salted_key = xxhash64("key", least("tile", "other"), greatest("tile", "other"))
    return keyed.filter("tile <> other OR tiles = 1").select(
        salted_key.alias("key"), "fingerprint"
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup key-sorted batches into tables, never splitting a key across two tables."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        keys = batch["key"].to_numpy()
        if buffered_rows >= _ROWS_AT_ONCE and (
            split_index := int(np.searchsorted(keys, keys[-1]))
        ):
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer = []
            buffered_rows = 0
            batch = batch[split_index:]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _connect_within_buckets(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Connect each fingerprint to the smallest in its component within these sorted buckets."""
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    # Sort by bucket size so that the buckets larger than a given offset form a contiguous slice.
    order = np.argsort(bucket_sizes, kind="stable")
    bucket_sizes = bucket_sizes[order]
    bits = fingerprints[order].view(np.uint64)
    nodes, node_indices = np.unique(fingerprints[order], return_inverse=True)
    roots = np.arange(len(nodes))
    for offset in range(1, bucket_sizes[-1]):
        start = np.searchsorted(bucket_sizes, offset, "right")
        distances = np.bitwise_count(bits[start:-offset] ^ bits[start + offset :])
        matches = start + np.flatnonzero(distances <= max_distance)
        roots = union_edges(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})
