"""Event throttling: emit an event only if the cooldown since the last emitted event has elapsed.

Each decision depends on the previous one, but no series is scanned sequentially. Time buckets are
used to find each timestamp's successor: the first timestamp at least one cooldown later. Pointer
jumping then selects the timestamps along the successor chain. A gap of a full cooldown starts a
new chain, so the number of iterations depends only on the longest continuous burst.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from cityflow.functions.dates import micros
from cityflow.operators.relational import join_null_safe, force_shuffle_join
from cityflow.operators.skew import join_lookup
from cityflow.sources.scratch import materialize

_SLOTS_PER_PERIOD = 60


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    cooldown: timedelta,
) -> DataFrame:
    """Return the emitted events, with ``suppressed_before`` counting those dropped since the last.

    The first event for each key is always emitted. Suppressed events don't extend the cooldown.
    Null is treated as its own key value.
    """
    instants = events.groupBy(*keys, unix_micros(time_col).alias("_at")).agg(
        min_by(struct(*events.columns), tiebreak_col).alias("_event"),
        count("*").alias("_count"),
    )
    chain = materialize(_with_successors(instants, keys, micros(cooldown)))
    while not chain.filter("_is_chosen AND _next IS NOT NULL").isEmpty():
        chain = materialize(_jump_pointers(chain, keys))
    previous_index = lag("_earlier", 1, -1).over(
        Window.partitionBy(*keys).orderBy("_at")
    )
    suppressed_count = (col("_earlier") - previous_index - 1).alias("suppressed_before")
    return chain.filter("_is_chosen").select("_event.*", suppressed_count)


def _with_successors(
    instants: DataFrame, keys: Sequence[str], cooldown_us: int
) -> DataFrame:
    """Add each timestamp's count of preceding events (``_earlier``) and successor (``_next``).

    A timestamp after a full cooldown gap starts with ``_is_chosen`` set and is never a successor.
    Successors are found by interleaving a probe row at the end of each timestamp's cooldown.
    """
    rows = instants.withColumn("_is_probe", explode(lit([False, True])))
    rows = rows.withColumn(
        "_place", F.expr(f"if(_is_probe, _at + {cooldown_us}L, _at)")
    )
    rows = rows.withColumn(
        "_slot", F.expr(f"_place DIV {cooldown_us // _SLOTS_PER_PERIOD + 1}")
    )
    fields = {
        "_instant": "if(_is_probe, NULL, _at)",
        "_count": "if(_is_probe, 0, _count)",
    }
    rows = rows.withColumns({name: F.expr(expr) for name, expr in fields.items()})

    slot_keys = [*keys, "_slot"]
    slots = rows.groupBy(*slot_keys).agg(
        F.min("_instant").alias("_first"),
        F.max("_instant").alias("_last"),
        F.sum("_count").alias("_count"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    slots = slots.select(
        *slot_keys, _neighbor_instants(key_window, "_first", "_last").alias("_beyond")
    )
    slot_window = Window.partitionBy(*slot_keys).orderBy("_place", desc("_is_probe"))
    rows = join_null_safe(rows, force_shuffle_join(slots), slot_keys)
    rows = rows.withColumn(
        "_within", _neighbor_instants(slot_window, "_instant", "_instant")
    )

    previous_ts = coalesce("_within.previous", "_beyond.previous")
    next_ts = coalesce("_within.following", "_beyond.following")
    fields = struct(
        "_event",
        (col("_within.earlier") + col("_beyond.earlier")).alias("_earlier"),
        coalesce(col("_at") - previous_ts >= cooldown_us, lit(True)).alias(
            "_is_chosen"
        ),
    )
    successor = when(col("_is_probe") & (next_ts - previous_ts < cooldown_us), next_ts)
    instants = rows.groupBy(*keys, "_at").agg(
        min_by(fields, "_is_probe").alias("_own"), F.max(successor).alias("_next")
    )
    return instants.select(*keys, "_at", "_next", "_own.*")


def _neighbor_instants(window: WindowSpec, first_col: str, last_col: str) -> Column:
    """Return a struct of a row's previous timestamp, preceding event count and next timestamp."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return struct(
        F.max(last_col).over(preceding).alias("previous"),
        coalesce(F.sum("_count").over(preceding), lit(0)).alias("earlier"),
        F.expr(f"lead({first_col}) IGNORE NULLS").over(window).alias("following"),
    )


def _jump_pointers(chain: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the targets of already selected timestamps, then double each pointer's stride.

    An unselected timestamp with no incoming pointer is unreachable, so it is dropped.
    """
    targets = chain.filter("_next IS NOT NULL").groupBy(
        *keys, col("_next").alias("_at")
    )
    targets = targets.agg(bool_or("_is_chosen").alias("_by_chosen"))
    candidates = join_null_safe(
        chain, force_shuffle_join(targets), [*keys, "_at"], "left"
    )
    candidates = candidates.filter("_is_chosen OR _by_chosen IS NOT NULL")
    next_hops = chain.select(
        *keys, col("_at").alias("_next"), col("_next").alias("_further")
    )
    candidates = join_lookup(candidates, next_hops, [*keys, "_next"], ["_at"], "left")
    updates = {
        "_is_chosen": F.expr("_is_chosen OR _by_chosen"),
        "_next": col("_further"),
    }
    return candidates.withColumns(updates).select(*chain.columns)
