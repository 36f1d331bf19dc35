"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from deskferry.llm.simhash import (
    PigeonringFilter,
    drop_near_duplicates,
    fingerprint_text,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, create_df, get_largest_partition_share
from tests.llm.frames import assert_columns_preserved, create_documents_df
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    hamming_components,
    generate_text,
    simhash,
    make_varied_length_texts,
)


def signed(bits: int) -> int:
    return (bits ^ 2**63) - 2**63


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_pigeonring_filter_has_no_false_negatives(distance):
    ring_filter = PigeonringFilter(distance)
    keys = [
        (mask, list(zip(ring_filter.chains(start), ring_filter.budgets())))
        for start, mask in ring_filter.keys()
    ]
    for bits in combinations(range(64), distance):
        difference = sum(1 << bit for bit in bits)
        candidate_chains = (chains for mask, chains in keys if not difference & mask)
        assert any(
            all((difference & chain).bit_count() <= budget for chain, budget in chains)
            for chains in candidate_chains
        )


@pytest.mark.parametrize(("distance", "part_size"), [(3, 16), (6, 1024)])
def test_groups_match_brute_force_for_long_chains_and_skewed_buckets(
    spark, distance, part_size
):
    rng = random.Random(distance)

    def flip_random_bits(bits: int, count: int, width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(width), count))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(4, 9), width=22)
        for _ in range(400)
    ]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1], rng.choice([0, 1, *[distance] * 10, distance + 1])
            )
        )
    fingerprint_by_id = dict(
        zip(
            rng.sample(range(-1000, 1000), len(fingerprints)), map(signed, fingerprints)
        )
    )
    input_df = create_df(
        spark, "doc_id long, fingerprint long", list(fingerprint_by_id.items())
    )
    groups_df = group_fingerprints(input_df, distance, part_size)
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        list(hamming_components(fingerprint_by_id, distance).items()),
    )


def test_fingerprints_match_reference_and_dedup_keeps_one_document_per_group(spark):
    rng = random.Random(0)
    originals = [generate_text(rng, 2000) for _ in range(10)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        *originals,
        *(f"{text.upper()}\v more" for text in originals),
    ]
    fingerprints = {n: signed(simhash(text)) for n, text in enumerate(texts)}
    component_ids = hamming_components(fingerprints, 3)
    assert len(set(component_ids.values())) <= len(texts) - 10
    input_df = create_documents_df(
        spark, [*enumerate(texts), (3, "one"), (None, "one")]
    )
    expected = [(n, fingerprints[n], component_ids[n]) for n in fingerprints] + [
        (3, fingerprints[3], 3),
        (None, fingerprints[3], 3),
    ]
    assert_rows_equal(near_duplicate_groups(input_df), expected)
    deduped_df = drop_near_duplicates(input_df)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(None, "one"), *((n, texts[n]) for n in set(component_ids.values()))],
    )
    assert_columns_preserved(deduped_df, input_df)


def test_duplicate_doc_id_merges_the_groups_of_its_fingerprints(spark):
    first, second, third = 0, -1, 2**32 - 1
    rows = [
        (1, first),
        (2, second),
        (9, first),
        (9, second),
        (9, second),
        (3, third),
        (None, third),
        (None, first),
    ]
    groups_df = group_fingerprints(
        create_df(spark, "doc_id long, fingerprint long", rows)
    )
    assert_rows_equal(
        groups_df, [(doc_id, bits, 3 if bits == third else 1) for doc_id, bits in rows]
    )


def test_skewed_fingerprint_is_spread_across_partitions(spark, as_if_large):
    fingerprints_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "xxhash64(IF(id % 3 = 0, 0, id % 3000)) AS fingerprint"
    )
    duplicates_df = group_fingerprints(fingerprints_df).where("component_id = 0")
    assert duplicates_df.count() == 10_000
    assert get_largest_partition_share(duplicates_df) < 0.6


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("chunk_bytes", [1, 9, 200])
def test_chunked_fingerprint_matches_full_text_fingerprint(chunk_bytes):
    for text in make_varied_length_texts():
        assert fingerprint_text(text.encode(), 3, chunk_bytes) == signed(simhash(text))
