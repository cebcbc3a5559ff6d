"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from comptoir.llm import components
from comptoir.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    compute_component_labels,
    generate_text,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hash_counts = Counter(
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    )
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(
        1 << bit
        for bit, count in enumerate(bit_counts)
        if 2 * count > hash_counts.total()
    )


@pytest.mark.parametrize("segments", [2, 3, 4, 6])
def test_hamming_balls_cover_differences_within_max_distance(segments):
    rng = random.Random(0)
    hamming_balls = SimHash(segments=segments).balls()
    unsigned_balls = {
        mask % 2**64: {flip % 2**64 for flip in ball}
        for mask, ball in hamming_balls.items()
    }
    for _ in range(5000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(difference & mask in ball for mask, ball in unsigned_balls.items())


@pytest.mark.parametrize(
    "simhash", [SimHash(), SimHash(tile_size=3), SimHash(segments=2)]
)
def test_groups_match_brute_force(spark, simhash):
    rng, texts = random.Random(1), []
    for num_copies in (150, 30, 5, 2, 1, 1):
        words = generate_text(rng, 300).split()
        for position in rng.choices(range(300), k=num_copies):
            texts.append(
                " ".join([*words[:position], "Changed", *words[position + 1 :]])
            )
    docs = [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_DOCUMENTS]

    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [fingerprint(text) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    distances = {
        (a, b): (fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in pairs
    }
    assert {0, 1, 2, 3, 4, 5} <= set(distances.values())
    labels = compute_component_labels(
        ids, [pair for pair, distance in distances.items() if distance <= 4]
    )
    signed_fingerprints = [(value + 2**63) % 2**64 - 2**63 for value in fingerprints]

    docs_df = with_conflicting_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    assert collect_row_counts(find_near_duplicate_groups(docs_df, simhash)) == Counter(
        zip(ids, signed_fingerprints, labels)
    )


@pytest.mark.parametrize("links_per_task", [components.LINKS_PER_TASK, 5])
def test_both_contraction_strategies_find_connected_components(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes_df = spark.range(40).selectExpr("xxhash64(id) AS node", "100 - id AS id")
    edges_df = (
        spark.range(39)
        .filter("id != 19")
        .selectExpr("xxhash64(id) a", "xxhash64(id + 1) b")
    )
    assert collect_row_counts(
        components.lowest_reachable(nodes_df, edges_df).select("lowest")
    ) == {(81,): 20, (61,): 20}


def test_deduplication_keeps_one_complete_row_per_group(without_broadcast):
    docs = [
        *EDGE_CASE_DOCUMENTS[:-1],
        (3, "TWICE the  same row"),
        *[(8, "one row again")] * 2,
    ]
    docs_df = with_conflicting_columns(
        without_broadcast.createDataFrame(docs, DOCUMENT_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduplicated_df.select("doc_id", "key")) == {
        (doc_id, "extra"): 1 for doc_id in (-5, 3, 8, 9001, 9004, None)
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(
        spark.createDataFrame([], DOCUMENT_SCHEMA)
    ).isEmpty()
