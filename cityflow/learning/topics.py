"""Topic modelling for news articles using k-means on bag-of-words vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    log,
    regexp_replace,
    sort_array,
    struct,
)

from cityflow.functions.text import words
from cityflow.learning.fitting import fit_kmeans
from cityflow.operators.ranking import first_rows, top_rows
from cityflow.operators.relational import force_shuffle_join
from cityflow.sources.scratch import materialize

# Fallback topic for articles with no terms.
OTHER_TOPIC, OTHER_LABEL = 0, "other"

_MIN_WORD_LENGTH = 3
_TOPIC_MERGE_SIMILARITY = 0.6
_NUM_LABEL_TERMS = 3
_MIN_LABEL_WEIGHT = 0.25
_MARKUP_PATTERN = r"<[^<>]*>|&#?\w+;"


def assign_topics(
    news: DataFrame, max_topics: int = 40, num_features: int = 2**16
) -> DataFrame:
    """Assign each article a ``topic``, with the topic's most distinctive terms in ``topic_terms``.

    Terms from titles and full descriptions, excluding English stop words, are hashed into vectors
    of size ``num_features``. Rare and common terms are down-weighted rather than dropped.
    k-means produces ``max_topics`` clusters, and similar clusters are then merged. Topics are
    numbered from 1 in descending order of size.
    """
    articles = materialize(_prepare_articles(news))
    non_empty = articles.filter("size(words) > 0")
    if not (num_docs := non_empty.count()):
        return _assign_fallback_topic(articles)
    features_df = _vectorize_articles(non_empty, num_docs, num_features)
    model = fit_kmeans(features_df, max_topics, attempts=1, max_steps=20)
    topic = get(lit(_map_clusters_to_topics(model)), "prediction").alias("topic")
    clustered = materialize(
        model.transform(features_df).select(*articles.columns, topic)
    )
    labelled = clustered.join(
        broadcast(_build_topic_labels(clustered, num_docs)), "topic"
    )
    return _assign_fallback_topic(articles.filter("size(words) = 0")).unionByName(
        labelled.drop("words")
    )


def _prepare_articles(news: DataFrame) -> DataFrame:
    """Deduplicate articles, keeping the earliest ingested version, and tokenize their text."""
    deduplicated = first_rows(
        news, ["article_id"], ["ingested_at", "title", "description"]
    )
    text = regexp_replace(concat_ws(" ", "title", "description"), _MARKUP_PATTERN, " ")
    tokenized = deduplicated.withColumn("tokens", words(text, _MIN_WORD_LENGTH))
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", caseSensitive=True)
    return remover.transform(tokenized).select("article_id", "title", "words")


def _vectorize_articles(
    articles: DataFrame, num_docs: int, num_features: int
) -> DataFrame:
    """Add L2-normalized ``features``, down-weighting very rare and very common terms."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features
    )
    term_counts = hashing_tf.transform(articles)
    idf = IDF(inputCol="counts", outputCol="weights").fit(term_counts).idf.toArray()
    doc_freq = (num_docs + 1) / np.exp(idf) - 1
    weights = Vectors.dense(
        np.log1p(doc_freq) * np.log((num_docs + 1) / np.maximum(doc_freq, 1))
    )
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="weights"
    )
    normalizer = Normalizer(inputCol="weights", outputCol="features")
    return normalizer.transform(scaler.transform(term_counts))


def _map_clusters_to_topics(model: KMeansModel) -> list[int]:
    """Merge similar clusters and return the topic number of each original cluster.

    k-means splits some topics when there are more clusters than topics. The most similar pair of
    clusters is therefore merged repeatedly, until the ratio of inter-cluster to intra-cluster
    similarity falls below ``_TOPIC_MERGE_SIMILARITY``.
    """
    centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes)[: len(centroids)]
    vector_sums = centroids * sizes[:, None]
    gram_matrix = vector_sums @ vector_sums.T
    membership = np.eye(len(centroids))
    while len(membership) > 1:
        counts = membership @ sizes
        totals = membership @ gram_matrix @ membership.T
        inter_sim = totals / np.maximum(np.outer(counts, counts), 1)
        pairs = counts * (counts - 1)
        intra_sim = np.divide(
            totals.diagonal() - counts, pairs, np.ones(len(counts)), where=pairs > 0
        )
        similarity = np.triu(
            inter_sim / np.sqrt(np.outer(intra_sim, intra_sim).clip(1e-6)), 1
        )
        target, source = np.unravel_index(similarity.argmax(), similarity.shape)
        if similarity[target, source] < _TOPIC_MERGE_SIMILARITY:
            break
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    sorted_membership = membership[np.argsort(-membership @ sizes, kind="stable")]
    return (sorted_membership.argmax(axis=0) + 1).tolist()


def _build_topic_labels(clustered: DataFrame, num_docs: int) -> DataFrame:
    """Return one row per topic, labelled with terms that are frequent in it and rare elsewhere."""
    terms = clustered.select("topic", explode(array_distinct("words")).alias("word"))
    terms = terms.groupBy("topic", "word").agg(count("*").alias("here"))
    doc_freq = terms.groupBy("word").agg(F.sum("here").alias("anywhere"))
    weight = col("here") * log((num_docs + 1) / col("anywhere"))
    weighted_terms = terms.join(force_shuffle_join(doc_freq), "word").withColumn(
        "weight", weight
    )
    top_terms = top_rows(
        weighted_terms, ["topic"], [desc("weight"), "word"], _NUM_LABEL_TERMS
    )
    ranked = sort_array(collect_list(struct("position", "weight", "word")))
    keywords = F.filter(
        ranked, lambda term: term["weight"] >= F.max("weight") * _MIN_LABEL_WEIGHT
    )
    return top_terms.groupBy("topic").agg(
        array_join(keywords["word"], ", ").alias("topic_terms")
    )


def _assign_fallback_topic(articles: DataFrame) -> DataFrame:
    fallback_columns = {"topic": lit(OTHER_TOPIC), "topic_terms": lit(OTHER_LABEL)}
    return articles.select("article_id", "title").withColumns(fallback_columns)
