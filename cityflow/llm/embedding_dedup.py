"""Near-duplicate detection for embeddings, using sorted random projections.

Each pass hashes every vector to a 64-bit signature, one bit per random hyperplane, and sorts by
signature. Similar vectors tend to sort close together, so each is compared only with a sliding
window of its successors. If more vectors share a prefix than fit in the window, they are all
compared, so recall doesn't depend on the data distribution. The verified pairs from all passes
are grouped into connected components.

The window misses pairs in large duplicate clusters, so the links within each component are then
counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, lit, zeroifnull

from cityflow.llm.link_counts import count_links
from cityflow.llm.long_runs import find_long_run_members, find_run_edges
from cityflow.llm.neighbour_windows import find_window_edges
from cityflow.llm.vectors import deduplicate_vectors
from cityflow.operators.components import connected_components
from cityflow.sources.scratch import materialize


def group_similar_vectors(
    rows: DataFrame,
    threshold: float,
    *,
    label_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    window: int = 512,
    recall: float = 0.999,
    tile_rows: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Cluster similar vectors and return ``n_links``, ``component_id`` and ``kept`` for each id.

    ``component_id`` is the smallest id in the component, and ``kept`` is true only for that id.
    Vectors are linked only if their cosine similarity, in double precision, is at least
    ``threshold``. Null, empty and zero vectors, and those with a null or non-finite element, have
    no links. Shorter vectors are zero-padded. Rows are deduplicated by id, rows with a null id are
    dropped, and other columns are ignored.

    Args:
        label_column: optional blocking key; only vectors with the same non-null label are linked.
        window: the number of successors each vector is compared with in a pass.
        recall: the minimum probability of finding a pair exactly at the threshold. It sets the
            number of passes; more similar pairs have higher recall.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    label = col(label_column).cast("string") if label_column else lit("")
    deduped = materialize(
        deduplicate_vectors(rows, id_column, vector_column, label=label)
    )
    valid = deduped.filter(
        col("label").isNotNull() & exists("vector", lambda x: x != 0)
    )
    max_label_count = valid.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    passes = required_passes(max_label_count, window, threshold, recall)

    edges = find_window_edges(valid, threshold, window, passes, seed)
    components = connected_components(edges).toDF("id", "component")
    if bits := prefix_bits(max_label_count, window):
        run_members = find_long_run_members(
            valid, components, window, passes, bits, seed
        )
        if not (
            edges := materialize(
                find_run_edges(run_members, valid, threshold, tile_rows)
            )
        ).isEmpty():
            components = connected_components(edges.union(components)).toDF(
                "id", "component"
            )
    members = materialize(valid.drop("label").join(components, "id"))
    link_counts = deduped.select("id").join(
        count_links(members, threshold, tile_rows), "id", "left"
    )
    component = coalesce("component", "id")
    return link_counts.select(
        col("id").alias(id_column),
        zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def prefix_bits(num_vectors: int, window: int) -> int:
    """Return how many leading bits a pair must share to guarantee a comparison in a pass."""
    # One bit more than an even split needs, so few runs exceed the window on well-distributed data.
    return math.ceil(math.log2(num_vectors / window)) + 1 if num_vectors > window else 0


def required_passes(
    num_vectors: int, window: int, threshold: float, recall: float
) -> int:
    """Return the number of passes needed to reach the target recall for a pair at the threshold."""
    if num_vectors <= window:
        return 1
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    prefix_match_prob = bit_match_prob ** prefix_bits(num_vectors, window)
    return math.ceil(math.log(1 - recall) / math.log(1 - prefix_match_prob))
