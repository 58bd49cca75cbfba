"""Tables and parameters shared by the predefined corpus queries and the pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32

from cityflow.llm.bpe import Vocabulary
from cityflow.llm.mixing import MixResult, mix_sources, repeating_weights
from cityflow.llm.toxicity import ToxicityModel, fit_toxicity

logger = logging.getLogger(__name__)

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

SURROGATE_KEY_SETTING = "spark.cityflow.surrogates.secret"
# This key is public, so it is only safe for synthetic data such as the sample tables.
_SAMPLE_SURROGATE_KEY = "sample key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the third of the corpus held out from training."""
    return crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, or a public fallback that is unsafe for real data."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    logger.warning(
        "%s is not set, so surrogates come from a public key", SURROGATE_KEY_SETTING
    )
    return _SAMPLE_SURROGATE_KEY


def build_training_mix(docs: DataFrame, size: Column) -> MixResult:
    """Build a mix 1.5x the corpus size, cycling source weights 3, 1, 2, in at most two epochs."""
    weights = repeating_weights(3, 1, 2)
    return mix_sources(docs, array("source"), size, weights, volume=1.5, max_epochs=2)


def load_vocabulary() -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``TOKENIZER_DIR``."""
    return Vocabulary.load("byte_bpe_multi_50k.tiktoken")
