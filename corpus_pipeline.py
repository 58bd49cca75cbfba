"""Convert raw documents to training tokens: filter, deduplicate, de-identify, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the directory of the corpus tables. Every stage except the last preserves its input
columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from cityflow.llm import bpe, settings
from cityflow.llm.columns import unique_column_name, word_count
from cityflow.llm.pii import replace_personal_data
from cityflow.llm.simhash import drop_near_duplicates
from cityflow.llm.toxicity import drop_toxic
from cityflow.session import build_session, ensure_parallelism
from cityflow.sources.scratch import save, scratch_path, scratch_scope


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string.
    """
    return drop_toxic(ensure_parallelism(docs), settings.toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def de_identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``. Rows without PII are unchanged."""
    pii_column = unique_column_name(docs, "entities")
    deidentified = replace_personal_data(
        docs, settings.get_surrogate_key(spark), entities_column=pii_column
    )
    n_chars = when(size(pii_column) > 0, length("text")).otherwise(col("n_chars"))
    return deidentified.withColumn("n_chars", n_chars).drop(pii_column)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times according to the training mix. Null is its own source."""
    return settings.build_training_mix(docs, word_count(col("text"))).copies()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs and flag whether it round-trips. Null text has no tokens."""
    texts = docs.select("doc_id", "lang", "source", "text")
    decodes_to_text = col("decoded") == coalesce("text", lit("")).cast("binary")
    return bpe.encode_and_decode(texts, settings.load_vocabulary()).select(
        *("doc_id", "lang", "source", "token_ids"),
        size("token_ids").cast("bigint").alias("n_tokens"),
        decodes_to_text.alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", deduplicate),
    ("pii", de_identify),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing and reading back each result."""
    docs = settings.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = save(stage(spark, docs, sf_dir), result_path)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the pipeline's tokens to a new directory and clean up intermediate results."""
    parser = ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
