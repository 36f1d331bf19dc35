"""Integration tests for the corpus jobs on the sample tables."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskferry.llm import jobs
from deskferry.llm.__main__ import main
from deskferry.llm.token_counts import TokenizerFile
from deskferry.llm.tokens import Vocabulary
from deskferry.specs import load_spec_sql
from tests.helpers import assert_rows_equal, get_sample_dir, collect_tuples
from tests.llm.plain import (
    WORD_PATTERN,
    group_conversations,
    hamming_components,
    run_lloyd_kmeans,
    simhash,
    build_trie_nodes,
    remove_duplicate_substrings,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return dict(
        collect_tuples(
            jobs.read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )


def test_closest_embeddings_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM read_parquet('{folder}/embeddings.parquet')"
        )
        expected = connection.sql(load_spec_sql("closest_embeddings")).fetchall()
    assert_rows_equal(jobs.closest_embeddings(spark, folder), expected)


def test_round_trip_conversation_digests_match_source(spark, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW conversations AS FROM read_parquet('{folder}/conversations.parquet')"
        )
        expected = connection.sql(load_spec_sql("conversation_digests")).fetchall()
    assert_rows_equal(
        jobs.conversation_digests(spark, folder).drop("formatted_chars"), expected
    )


def test_near_duplicates_format_fingerprints_as_unsigned_hex(spark, folder, texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min_id)
        for doc_id, min_id in hamming_components(fingerprints, 3).items()
    ]
    assert_rows_equal(jobs.near_duplicates(spark, folder), expected)


def test_repeated_strings_are_aggregated_per_document(spark, folder, texts):
    reference = remove_duplicate_substrings(list(texts.items()), 50)
    expected = [
        (n, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for n, size, spans, deduped in reference
    ]
    assert_rows_equal(jobs.repeated_strings(spark, folder), expected)


def test_packed_pieces_include_token_id_checksums(spark, folder, texts):
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in texts.items()
    }
    pieces = jobs.packed_pieces(spark, folder).collect()
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))


def test_each_source_is_within_half_a_document_of_its_target(spark, folder, texts):
    shares = jobs.mixture_shares(spark, folder).collect()
    targets = {row.source: row.target for row in shares}
    assert sum(targets.values()) == pytest.approx(
        sum(len(WORD_PATTERN.findall(text)) for text in texts.values())
    )
    for source, target in targets.items():
        source_rows = [row for row in shares if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(row.taken <= 3 * row.size for row in shares)


def test_token_counts_match_sentencepiece(spark, folder, texts):
    tokenizer = SentencePieceProcessor(model_proto=TokenizerFile.load().content)
    counts = {n: len(tokenizer.encode(text)) for n, text in texts.items()}
    assert_rows_equal(
        jobs.token_counts(spark, folder),
        [(n, len(texts[n].encode()), t, t > 4096) for n, t in counts.items()],
    )


def test_embedding_clusters_include_inertia_and_centroid_digest(spark, folder):
    rows = collect_tuples(
        jobs.read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    )
    centroids, members = run_lloyd_kmeans(
        [(n, [math.floor(64 * x) for x in vector]) for n, vector in rows],
        16,
        64,
        rounds=3,
    )
    inertias = [
        sum(distance for _, cluster, distance in members if cluster == n)
        for n in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (n, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for n, cluster, distance in members
    ]
    assert_rows_equal(jobs.embedding_clusters(spark, folder), expected)


def test_conversation_prefixes_match_reference_trie(spark, folder):
    rows = collect_tuples(jobs.read_table(spark, folder, "conversations"))
    assert_rows_equal(
        jobs.conversation_prefixes(spark, folder),
        build_trie_nodes(group_conversations(rows)),
    )


def test_secret_findings_report_locations_without_raw_values(spark):
    folder = get_sample_dir("sf0.01")
    texts = collect_tuples(
        jobs.read_table(spark, folder, "documents").select("doc_id", "text")
    )
    matches = [
        (n, match)
        for n, text in texts
        for match in re.finditer(r'(?i)(?<=token = ")\w+', text)
    ]
    expected = [
        (n, match.start(), len(match[0]), sha256(match[0].encode()).hexdigest())
        for n, match in matches
    ]
    assert expected
    assert_rows_equal(
        jobs.secret_findings(spark, folder)
        .where("is_secret")
        .drop("score", "is_secret"),
        expected,
    )


def test_detects_toxicity_in_held_out_documents(spark):
    folder = get_sample_dir("sf0.1")
    scored_df = jobs.toxicity_scores(spark, folder).join(
        jobs.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_tuples(scored_df.where("held_out").select("toxic", "predicted"))
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]


def test_identifies_languages_of_held_out_documents(spark):
    folder = get_sample_dir("sf0.01")
    predictions_df = jobs.document_languages(spark, folder).join(
        jobs.read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )


@pytest.mark.parametrize(
    ("job", "rows"), [("document_fingerprints", 200), ("formatted_conversations", 20)]
)
def test_job_runs_from_cli(spark, tmp_path, job, rows):
    main(
        [
            job,
            "--source",
            get_sample_dir("sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == rows
