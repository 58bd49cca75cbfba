"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a latent vector, and each pair of terms in a text adds the dot product of
their vectors to the score. This captures interactions that a linear model cannot, such as an insult
and a group name that are harmless separately but toxic together.

No terms are discarded. The most discriminative and most frequent terms get dedicated parameters,
and the rest share parameters through hash buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from cityflow.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from cityflow.llm.tasks import cache_per_worker, use_small_batches
from cityflow.llm.terms import TermHasher
from cityflow.operators.relational import union_all
from cityflow.sources.scratch import materialize

THRESHOLD = 0.7

# Frequent terms get dedicated feature columns because they would dominate a shared bucket.
_COMMON_TERMS = 200
_NUM_BUCKETS = 2**16
_SCORING_BATCH_SIZE = 32
_PENALTY = 0.01
_BUCKET_PENALTY = 0.25
_PRIOR_TEXTS = 3
_TERMS_SCHEMA = "terms array<int>, rates array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with one feature per sorted hash in ``terms``, then hash buckets."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        use_small_batches(spark)
        get_hasher = cache_per_worker(spark, TermHasher)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            rows = (
                _map_to_feature_columns(self.terms, *get_hasher().rates(text))
                for text in texts.to_pylist()
            )
            batches = map(SparseRows.of, batched(rows, _SCORING_BATCH_SIZE))
            return pa.array(
                np.concatenate([self.machine.probabilities(batch) for batch in batches])
            )

        # Mark as nondeterministic, or predicate pushdown on the score would evaluate the UDF twice.
        return toxicity.asNondeterministic()(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples_per_label: int = 6_000,
    max_terms: int = 2_000,
    rank: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that ``labels`` marks 1 (toxic) or 0 (clean).

    Other labels and null ids are ignored, and texts are deduplicated per label. If either label
    has no examples, the model scores every text 0.5.

    Args:
        max_examples_per_label: the per-label limit on the seeded training sample. Only the
            sample's ids are broadcast, and only its hashed terms are collected.
        max_terms: how many of the most discriminative terms get dedicated feature columns.
        rank: the dimension of each term's latent vector.
    """
    use_small_batches(docs.sparkSession)
    labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("y")
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    examples = _sample_examples(texts, labels, max_examples_per_label, seed)
    num_clean, num_toxic = examples.agg(
        *(count_if(col("y") == label) for label in (0, 1))
    ).first()
    if not num_clean or not num_toxic:
        zero_model = FactorizationMachine(
            *map(np.zeros, (1, _NUM_BUCKETS, (_NUM_BUCKETS, rank)))
        )
        return ToxicityModel(np.zeros(0, np.int32), zero_model)

    vocabulary = (
        _select_terms(examples, num_clean, num_toxic, max_terms)
        .toArrow()
        .sort_by("term")
    )
    terms, clean_counts, toxic_counts = (
        column.to_numpy() for column in vocabulary.columns
    )
    # Apply less regularization to terms that are strongly associated with one label.
    prior = _PRIOR_TEXTS / (num_clean + num_toxic)
    log_ratios = np.log(
        (toxic_counts / num_toxic + prior) / (clean_counts / num_clean + prior)
    )
    penalties = _PENALTY / (0.5 + np.pad(log_ratios, (0, _NUM_BUCKETS)) ** 4)
    rows, targets = _collect_examples(examples, terms)
    # Hash buckets can overfit, especially when there are few texts with many bucketed terms each.
    mean_squared_norm = np.mean(
        [(rates[columns >= len(terms)] ** 2).sum() for columns, rates in rows]
    )
    bucket_penalties = np.repeat(
        [0, _BUCKET_PENALTY * mean_squared_norm / min(num_clean, num_toxic)],
        [len(terms), _NUM_BUCKETS],
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            rows, targets, penalties, rank, seed, bucket_penalties
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least the threshold, otherwise 0).

    Requires no shuffle. All rows are preserved, including duplicates, and only existing columns
    with these two names are overwritten. Texts are never truncated, and null is scored as an empty
    string.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession, col(text_column)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score(docs.sparkSession, col(text_column)) < threshold)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_per_label: int, seed: int
) -> DataFrame:
    """Draw a stratified sample and hash the terms of each distinct (label, text) pair."""
    get_hasher = cache_per_worker(texts.sparkSession, TermHasher)

    @arrow_udf(_TERMS_SCHEMA)
    def hash_terms(batch: pa.Array) -> pa.Array:
        return _as_structs([get_hasher().rates(text) for text in batch.to_pylist()])

    labels = labels.join(texts.select("id"), "id", "left_semi").distinct()
    permuted_labels = labels.orderBy(xxhash64(lit(seed), "id"), "id")
    sampled_labels = union_all(
        permuted_labels.filter(col("y") == y).limit(max_per_label) for y in (0, 1)
    )
    sampled_texts = (
        texts.join(broadcast(sampled_labels), "id").select("y", "text").distinct()
    )
    # Without repartitioning, Spark would hash a sample this small in very few tasks.
    sampled_texts = sampled_texts.repartition(
        texts.sparkSession.sparkContext.defaultParallelism
    )
    hashed = sampled_texts.withColumn("x", hash_terms("text"))
    return materialize(hashed.select("y", xxhash64("text").alias("digest"), "x.*"))


def _select_terms(
    examples: DataFrame, num_clean: int, num_toxic: int, max_terms: int
) -> DataFrame:
    """Select the top terms by document frequency and by G statistic, with per-label text counts."""
    counts = examples.select("y", explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(
        F.sum(1 - col("y")).alias("in_clean"), F.sum("y").alias("in_toxic")
    )
    doc_freq = col("in_clean") + col("in_toxic")
    num_docs = num_clean + num_toxic
    counts = materialize(counts.filter(doc_freq > 1))

    def g_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    g_score = sum(
        g_contribution(col(name), doc_freq * class_size / num_docs)
        + g_contribution(
            class_size - col(name), (num_docs - doc_freq) * class_size / num_docs
        )
        for name, class_size in (("in_clean", num_clean), ("in_toxic", num_toxic))
    )
    discriminative_terms = counts.orderBy(g_score.desc(), "term").limit(max_terms)
    return discriminative_terms.union(
        counts.orderBy(doc_freq.desc(), "term").limit(_COMMON_TERMS)
    ).distinct()


def _collect_examples(
    examples: DataFrame, terms: np.ndarray
) -> tuple[list[tuple], np.ndarray]:
    """Collect the examples' sparse feature rows and labels in a deterministic order."""

    @arrow_udf(_TERMS_SCHEMA)
    def encode_features(hashes: pa.Array, rates: pa.Array) -> pa.Array:
        return _as_structs(
            [_map_to_feature_columns(terms, *row) for row in _as_arrays(hashes, rates)]
        )

    features = examples.select(
        "y", "digest", encode_features("terms", "rates").alias("x")
    )
    table = features.select("y", "digest", "x.*").toArrow()
    table = table.sort_by([("digest", "ascending"), ("y", "ascending")])
    return _as_arrays(table["terms"], table["rates"]), table["y"].to_numpy()


def _map_to_feature_columns(
    terms: np.ndarray, hashes: np.ndarray, rates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each hash's feature column (its index in ``terms``, or else its bucket) and rate."""
    indices = np.searchsorted(terms, hashes)
    in_vocabulary = np.append(terms, np.int32(-1))[indices] == hashes
    return (
        np.where(in_vocabulary, indices, len(terms) + hashes % _NUM_BUCKETS).astype(
            np.int32
        ),
        rates,
    )


def _as_structs(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    terms, rates = zip(*rows)
    arrays = [
        pa.array(terms, pa.list_(pa.int32())),
        pa.array(rates, pa.list_(pa.float32())),
    ]
    return pa.StructArray.from_arrays(arrays, ["terms", "rates"])


def _as_arrays(terms: pa.Array, rates: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (row_terms.values.to_numpy(), row_rates.values.to_numpy())
        for row_terms, row_rates in zip(terms, rates)
    ]
