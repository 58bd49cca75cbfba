"""Predefined corpus queries, each applying one operator to a whole table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    expr,
    sha2,
    size,
    sort_array,
)

from cityflow.llm import bpe, settings
from cityflow.llm.columns import word_count
from cityflow.llm.embedding_dedup import group_similar_vectors
from cityflow.llm.licenses import scan_licenses
from cityflow.llm.pii import replace_personal_data
from cityflow.llm.settings import read_corpus_table
from cityflow.llm.simhash import group_near_duplicates
from cityflow.llm.top_k import top_k_inner_products
from cityflow.llm.toxicity import score_toxicity
from cityflow.llm.url_filter import classify_urls
from cityflow.operators.relational import join_null_safe, lists_as_text
from cityflow.session import ensure_parallelism
from cityflow.sources.scratch import materialize

URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')) AS rules(host, path, verdict)
"""

# DuckDB equivalents of the two queries expressible in SQL, over views named after the tables.
URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, 'allow') AS verdict
FROM parts LEFT JOIN ({URL_RULES_SQL}) AS rules
    ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.components, other.components)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, plus its mention count and entity kinds."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = replace_personal_data(docs, settings.get_surrogate_key(spark))
    kinds = sort_array(array_distinct("entities.kind")).alias("entity_kinds")
    mention_count = size("entities").alias("n_entities")
    return lists_as_text(docs.select("doc_id", "text", mention_count, kinds))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the sentences that matched."""
    return lists_as_text(scan_licenses(_read_texts(spark, data_dir)).drop("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), settings.toxicity_model(spark, data_dir)
    )
    held_out = settings.is_held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = bpe.encode_and_decode(
        _read_texts(spark, data_dir), settings.load_vocabulary(), as_bytes=True
    )
    return docs.select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the training mix, with its source's target."""
    docs = _read_texts(spark, data_dir, "source")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mix = settings.build_training_mix(doc_sizes, col("size"))
    with_targets = join_null_safe(mix.documents(), broadcast(mix.sources), ["source"])
    sampled_words = (col("size") * size("drawn_for")).alias("taken")
    copies = size("drawn_for").alias("copies")
    return with_targets.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", copies
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and group within its label, at cosine similarity >= 0.93."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return group_similar_vectors(vectors, threshold=0.93, label_column="label")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = _read_texts(spark, data_dir)
    return group_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, spark.sql(URL_RULES_SQL)).drop("url")


def _read_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return ensure_parallelism(docs.select("doc_id", "text", *extra_columns))
