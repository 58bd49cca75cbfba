"""LLM training data preparation: filtering, deduplication, dataset mixing and tokenization."""

from cityflow.session import register_pickle_by_value

register_pickle_by_value(__name__)
