"""Tests that run the corpus pipeline stages in sequence. The edge-case rows are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from cityflow.llm import settings
from cityflow.sources.scratch import SHARED_FOLDER_SETTING, materialize
from tests.llm.support import (
    reference_simhash,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import create_df

EDGE_CASE_ROWS = [
    (10_001, None, None, None, None),
    (10_002, "", "en", None, 0),
    *[(10_003, "Ask Maria Quell at mq@mail.example.org", "en", "letters", None)] * 2,
    (10_004, "word " * 20_000, None, "long", 100_000),
    (None, "a row without an id", "en", "letters", 19),
]


@pytest.fixture(scope="module")
def folder(spark, data_root):
    """The sample data directory, with its toxicity model fitted once for the whole module."""
    path = str(data_root / "sf0.01")
    model = settings.toxicity_model(spark, path)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(settings, "toxicity_model", lambda *_: model)
        yield path


def test_each_stage_applies_its_transformation(spark, folder):
    docs_df = settings.read_corpus_table(spark, folder, "documents").filter(
        "doc_id < 300"
    )
    docs_df = docs_df.union(create_df(spark, docs_df.schema.toDDL(), EDGE_CASE_ROWS))
    docs_df = with_conflicting_columns(
        docs_df, "score", "fingerprint", "entities", "size", "token_ids"
    )
    schemas, results = [], [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        schemas.append(docs_df.dtypes)
        docs_df = materialize(stage(spark, docs_df, folder))
        results.append(docs_df.collect())
    raw, filtered, deduplicated, redacted, mixed, encoded = results
    assert schemas == [schemas[0]] * 5

    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    toxic_counts = [
        sum("idiot" in (row.text or "") for row in rows) for rows in (raw, filtered)
    ]
    assert toxic_counts[0] > 5 and toxic_counts[1] <= 1

    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in filtered
        if row.doc_id is not None
    }
    components = brute_force_components(
        list(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {None, *components.values()}
    )

    changed = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated) and 10_003 in {
        row.doc_id for row in changed
    }
    assert all(row.n_chars == len(row.text) for row in changed)
    assert not any("example." in (row.text or "") for row in redacted)

    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in encoded
    )


def test_empty_input_writes_no_tokens_and_cleans_up_scratch_data(
    spark, folder, tmp_path
):
    empty_df = settings.read_corpus_table(spark, folder, "documents").limit(0)
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    scratch_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(scratch_dir.iterdir())
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")], spark)
    assert spark.read.parquet(str(tmp_path / "tokens")).collect() == []
    assert set(scratch_dir.iterdir()) == paths_before
