"""Tests for source mixing against iterative target redistribution, and for even interleaving."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from comptoir.llm.mixing import assign_cyclic_weights, golden_stride, plan_mix
from tests.compare import plan_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
BLOCK_WORDS = 50


def compute_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        targets = {
            source: words_per_weight * weight for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["Z", "a", "b", "hot", "é", None], [1, 30, 9, 60, 4, 12], k=900
    )
    rows = [
        (n, "word " * rng.randrange(90), source) for n, source in enumerate(sources)
    ]
    return spark.createDataFrame(
        [*rows, (900, None, "wordless"), (901, "one", "😀")], DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), block_words=BLOCK_WORDS
    )


def test_each_source_meets_its_target_and_samples_documents_evenly(docs, mix):
    source_by_doc_id = dict(docs.select("doc_id", "source").collect())
    usage_by_source = defaultdict(list)
    for row in mix.usage().collect():
        usage_by_source[source_by_doc_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in rows)
        for source, rows in usage_by_source.items()
    }
    sources = ["Z", "a", "b", "hot", "wordless", "é", "😀", None]
    targets = compute_redistributed_targets(sizes, dict(zip(sources, cycle([5, 2, 1]))))
    assert targets["Z"] == 3 * sizes["Z"] and "Python" not in plan_of(mix.usage())
    for source, rows in usage_by_source.items():
        epochs = round(targets[source]) // max(sizes[source], 1)
        assert sum(row.taken for row in rows) == pytest.approx(targets[source], abs=0.5)
        for row in rows:
            assert (row.source_size, row.target) == pytest.approx(
                (sizes[source], targets[source])
            )
            assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_slots_are_full_and_sources_are_interleaved_proportionally(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "position").collect():
        assert piece.position == sum(previous.words for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    sources = [pieces[0].source for pieces in slots.values()]
    slot_sizes = [sum(piece.words for piece in pieces) for pieces in slots.values()]
    assert max(slot_sizes) == BLOCK_WORDS
    assert slot_sizes.count(BLOCK_WORDS) >= len(slots) - len(set(sources))
    for source, count in Counter(sources).items():
        drift = accumulate(
            (slot_source == source) - count / len(slots) for slot_source in sources
        )
        assert max(map(abs, drift)) < 4


def test_mix_is_independent_of_partitioning_and_varies_with_seed(
    docs, mix, without_broadcast
):
    without_broadcast.conf.set("spark.sql.shuffle.partitions", "3")
    reversed_df = without_broadcast.createDataFrame(
        docs.collect()[::-1], DOCUMENTS_SCHEMA
    )
    weights = assign_cyclic_weights(reversed_df, (5, 2, 1))
    baseline_usage = collect_row_counts(mix.usage())
    assert collect_row_counts(plan_mix(reversed_df, weights).usage()) == baseline_usage
    assert (
        collect_row_counts(plan_mix(reversed_df, weights, seed=1).usage())
        != baseline_usage
    )


def test_counts_every_edge_case_document_and_output_matches_mix_plan(spark):
    sources = ["a", "a", None, "b", "b", "b", None, "c", "unweighted", "long"]
    rows = [
        (*row, source) for row, source in zip(EDGE_CASE_DOCUMENTS, sources, strict=True)
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    mix = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df.filter("doc_id IS DISTINCT FROM -5"), [1]),
    )
    expected_sizes = [0, 0, 0, 4, 4, 5, 5, 0, 7, 250_000]
    expected_taken = [0, 0, 0, 12, 12, 15, 15, 0, 0, 249_971]
    assert collect_row_counts(mix.usage().select("doc_id", "size", "taken")) == Counter(
        zip(
            (doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS),
            expected_sizes,
            expected_taken,
        )
    )
    assert collect_row_counts(mix.apply(docs_df).select("doc_id", "taken", "key")) == {
        (9004, 4, "extra"): 6,
        (9004, 5, "extra"): 3,
        (None, 5, "extra"): 3,
        (2**62, 249_971, "extra"): 1,
    }


def test_empty_input_returns_empty_mix(spark):
    docs_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]))
    assert mix.usage().isEmpty() and mix.pieces.isEmpty()


@pytest.mark.parametrize("slots", [1, 2, 6, 144, 2310])
def test_golden_stride_generates_a_permutation(slots):
    stride = golden_stride(slots)
    assert sorted(slot * stride % slots for slot in range(slots)) == list(range(slots))
