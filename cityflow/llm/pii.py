"""Replace PII and secrets with surrogates, using only Spark SQL.

Texts without entities pass through unchanged. The rest are split at their mentions, each distinct
entity in the corpus is assigned one surrogate, and the texts are reassembled with the surrogates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from cityflow.llm.columns import pack_row, unpack_row
from cityflow.llm.entities import EntityFinder, normalize_mention
from cityflow.llm.person_names import GIVEN_NAMES
from cityflow.llm.surrogates import SurrogateGenerator, match_mention_format
from cityflow.operators.relational import force_shuffle_join, union_all
from cityflow.operators.skew import salted_join
from cityflow.sources.scratch import materialize

_ENTITY_KEYS = ["kind", "entity"]
_ATTEMPTS_PER_RETRY = 16
_RETRIES_AT_SAME_LENGTH = 2


def replace_personal_data(
    docs: DataFrame,
    key: str,
    *,
    text_column: str = "text",
    entities_column: str = "entities",
    given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace names, contact and account numbers, addresses and secrets throughout each text.

    Surrogates preserve an entity's kind, script and format, and a name's gender. Each entity maps
    to one surrogate across the corpus, regardless of case or character grouping. Surrogates are
    unique, and only a given name's surrogate can collide with a real entity in the corpus.

    Texts without entities, including null and empty ones, are unchanged. All rows are kept,
    including duplicates. Only the text and any existing ``entities_column`` are overwritten.

    The scratch tables contain the real entities, and the query plans contain values as sensitive
    as the key. Run this in a ``scratch_scope``, and protect Spark's event log like the key itself.

    Args:
        key: the secret used to derive surrogates. Anyone who has it can test guesses at an entity.
        entities_column: output column listing each mention's ``kind`` and ``surrogate``, in order.
        given_names: the known given names by group. Replacements come from the same group.
    """
    finder = EntityFinder(list(chain(*given_names.values())))
    rows = pack_row(docs, text=col(text_column))
    has_entity = finder.has_entity(col("text"))
    segmented = rows.filter(has_entity).select(
        monotonically_increasing_id().alias("number"),
        col("row").withField(text_column, lit("")).alias("row"),
        finder.cut(col("text")).alias("pieces"),
    )
    segmented = materialize(segmented)

    mentions = segmented.select("number", posexplode("pieces").alias("slot", "piece"))
    mentions = mentions.select("number", "slot", "piece.kind", "piece.mention").dropna()
    mentions = materialize(
        mentions.withColumn("entity", normalize_mention(col("kind"), col("mention")))
    )
    generator = SurrogateGenerator(key, given_names.values())
    surrogates = assign_surrogates(mentions.select(*_ENTITY_KEYS).distinct(), generator)
    mentions = salted_join(mentions, surrogates, _ENTITY_KEYS, ["number", "slot"])
    formatted = match_mention_format(col("kind"), col("mention"), col("surrogate"))
    sorted_replacements = sort_array(
        collect_list(struct("slot", "kind", formatted.alias("text")))
    )
    replacements = mentions.groupBy("number").agg(sorted_replacements.alias("new"))

    entities = transform(
        "new", lambda mention: struct(mention["kind"], mention["text"])
    )
    entities_type = "array<struct<kind: string, surrogate: string>>"
    changed = segmented.join(force_shuffle_join(replacements), "number", "left")
    # A candidate name may consist only of titles, which leaves nothing to replace.
    changed = changed.withColumn("new", coalesce("new", array()))
    changed = changed.select(
        "row", _reassemble_text().alias("text"), entities.cast(entities_type)
    )
    unchanged = rows.filter(~has_entity).select(
        "row", "text", array().cast(entities_type)
    )
    rows = unchanged.union(changed).toDF("row", "text", "entities")
    return unpack_row(
        rows, **{text_column: col("text"), entities_column: col("entities")}
    )


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``entity``.

    Each entity starts with one candidate, which is rejected if it is already assigned or is a real
    entity (except for given names). Among identical candidates, only the first is accepted.
    Unassigned entities retry with several candidates at once. When a format is so short that the
    corpus nearly exhausts its values, each further retry allows one more character.
    """
    pending = materialize(entities)
    reserved = pending.filter("kind <> 'given_name'").withColumnRenamed(
        "entity", "surrogate"
    )
    assigned: list[DataFrame] = []
    for retry in count():
        attempts = [f"{retry}.{n}" for n in range(_ATTEMPTS_PER_RETRY if retry else 1)]
        extra_length = max(0, retry - _RETRIES_AT_SAME_LENGTH)
        candidate = generator.propose(
            col("kind"), col("entity"), col("attempt"), extra_length
        )
        candidates = pending.withColumn("attempt", explode(lit(attempts)))
        candidates = candidates.withColumn("surrogate", candidate)
        # Reserved and assigned values have a null attempt, so they sort before any candidate.
        claims = union_all(
            [candidates, reserved, *(resolved.drop("entity") for resolved in assigned)]
        )
        first_claim = F.min(struct("attempt", "entity")).alias("claim")
        accepted = claims.groupBy("kind", "surrogate").agg(first_claim)
        accepted = accepted.select("kind", "surrogate", "claim.*").filter(
            "attempt IS NOT NULL"
        )
        first_accepted = min_by(
            "surrogate", when(col("surrogate").isNotNull(), col("attempt"))
        )
        resolved = materialize(
            accepted.groupBy(*_ENTITY_KEYS)
            .agg(first_accepted.alias("surrogate"))
            .dropna()
        )
        assigned.append(resolved)
        if resolved.count() == pending.count():
            return union_all(assigned)
        pending = materialize(
            pending.join(force_shuffle_join(resolved), _ENTITY_KEYS, "left_anti")
        )


def _reassemble_text() -> Column:
    """Interleave the unchanged text in ``pieces`` with the replacements in ``new``, by slot."""

    def make_segment(position: Column, text: Column) -> Column:
        return struct(position.alias("place"), text.alias("text"))

    unchanged = transform(
        "pieces.kept", lambda text, slot: make_segment(2 * slot, text)
    )
    replacements = transform(
        "new", lambda mention: make_segment(2 * mention["slot"] + 1, mention["text"])
    )
    return array_join(sort_array(concat(unchanged, replacements))["text"], "")
