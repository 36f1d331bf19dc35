"""End-to-end tests for the pipeline on the sample corpus, edge-case rows and empty input."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from deskferry.llm import jobs
from deskferry.scratch import materialize
from tests.helpers import create_df, get_sample_dir, collect_tuples
from tests.llm.frames import create_documents_df
from tests.llm.plain import EDGE_CASE_TEXTS, WORD_PATTERN, hamming_components, simhash


def test_each_stage_transforms_previous_stage_output(spark):
    sample_dir = get_sample_dir("sf0.01")
    stage_dfs = [jobs.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduped, redacted, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    toxic_labels = dict(
        collect_tuples(
            jobs.read_table(spark, sample_dir, "labels").select("doc_id", "toxic")
        )
    )
    dropped_by_label = Counter(
        toxic_labels.get(row.doc_id) for row in set(raw) - set(non_toxic)
    )
    assert (
        set(non_toxic) < set(raw)
        and dropped_by_label[0] == 0
        and dropped_by_label[1] > sum(toxic_labels.values()) / 2
    )

    canonical_ids = set(
        hamming_components(
            {row.doc_id: simhash(row.text) for row in non_toxic}, 3
        ).values()
    )
    assert sorted(deduped) == sorted(
        row for row in non_toxic if row.doc_id in canonical_ids
    )

    expected_texts = {
        row.doc_id: re.sub(r'(?i)(?<=token = ")\w{40}', "<SECRET>", row.text)
        for row in deduped
    }
    assert set(redacted) != set(deduped)
    assert {row.doc_id: (row.text, row.n_chars) for row in redacted} == {
        n: (t, len(t)) for n, t in expected_texts.items()
    }

    words_before, words_after = (
        sum(len(WORD_PATTERN.findall(row.text)) for row in rows)
        for rows in (redacted, mixed)
    )
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert words_after == pytest.approx(words_before, rel=0.02)

    assert Counter(piece.doc_id for piece in packed if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(piece.length for piece in packed) == sum(
        piece.doc_tokens for piece in packed if piece.start == 0
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, texts):
    rows = [
        *enumerate(texts),
        *enumerate(texts),
        *((None, text) for text in texts[3:4]),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, "doc_id long, toxic int", [(1, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    doc_counts = Counter(
        piece.doc_id
        for piece in corpus_pipeline.run(spark, str(tmp_path))
        .where("start = 0")
        .collect()
    )
    assert doc_counts == Counter([0, 3, 4, 5, 6, 7, None] if texts else [])
