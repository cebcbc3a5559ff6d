"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from comptoir.llm import bloom, decontamination
from comptoir.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "to_json(item_ids)", "contaminated")


def tokenize(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def expected_contamination_row(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    ngram_index: dict[tuple, set] = {}
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index.setdefault(item_words[start : start + 13], set()).add(item_id)
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(words[start : start + size]):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids - {None}
    item_ids_json = str(sorted(matched_ids)).replace(" ", "")
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids_json,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    items = [
        (n, generate_text(rng, length))
        for n, length in enumerate([2, 3, 5, 12, 13, 14, 40, 60])
    ]
    items += [
        items[6],
        (20, items[7][1] + " more"),
        (21, "ha " * 15),
        (22, "ÉTÉ"),
        (23, "?!"),
    ]
    items += [(24, None), (None, "without an id"), (25, LONG_TEXT[-200:])]
    docs = []
    for doc_id in range(250):
        passage = rng.choice(items[:8])[1].split()[rng.choice([0, 0, 1, 5]) :][:20] or [
            "x"
        ]
        if doc_id % 3 == 0:
            passage[rng.randrange(len(passage))] = "altered"
        prefix, suffix = (generate_text(rng, rng.choice([0, 2, 150])) for _ in range(2))
        docs.append(
            (doc_id, f"{prefix} {rng.choice(' _,').join(passage).title()}\n{suffix}")
        )
    docs += [(300 + n, f"{items[4][1]}{' x' * n}") for n in (247, 248)] + [
        (400, "ha " * 30)
    ]
    return docs + EDGE_CASE_DOCUMENTS + [docs[1]] * 100, items


@pytest.mark.parametrize("filter_words", [bloom.MAX_WORDS, 1])
def test_report_matches_brute_force_even_with_saturated_bloom_filter(
    spark, corpus, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    docs, items = corpus
    report_df = find_contamination(
        with_conflicting_columns(spark.createDataFrame(docs, DOCUMENT_SCHEMA)),
        with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA)),
    )
    assert collect_row_counts(report_df.selectExpr(*REPORT_COLUMNS)) == Counter(
        expected_contamination_row(*doc, items) for doc in docs
    )


def test_only_contaminated_rows_are_dropped(without_broadcast, corpus):
    docs, items = corpus
    docs_df = with_conflicting_columns(
        without_broadcast.createDataFrame(docs, DOCUMENT_SCHEMA)
    )
    clean_df = drop_contaminated(
        docs_df, without_broadcast.createDataFrame(items, ITEMS_SCHEMA)
    )
    expected = [doc for doc in docs if not expected_contamination_row(*doc, items)[-1]]
    assert {doc_id for doc_id, _ in expected} & {547, 548} == {548}
    assert clean_df.dtypes == docs_df.dtypes and collect_row_counts(
        clean_df.select("doc_id", "text")
    ) == Counter(expected)


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = spark.createDataFrame([(1, "some words")], DOCUMENT_SCHEMA)
    report_df = find_contamination(docs_df, spark.createDataFrame([], ITEMS_SCHEMA))
    assert collect_row_counts(report_df.selectExpr(*REPORT_COLUMNS)) == {
        (1, 2, 0, "[]", False): 1
    }
    assert find_contamination(
        docs_df.limit(0), docs_df.toDF("item_id", "text")
    ).isEmpty()


@pytest.mark.parametrize(
    ("task", "n_rows"),
    [
        (
            partial(decontamination._probe, bloom.BloomFilter(np.full(1, -1)), [3], 13),
            199_999,
        ),
        (partial(decontamination._extract_item_windows, 13), 199_988),
    ],
    ids=["document", "item"],
)
def test_overlapping_windows_of_long_text_use_bounded_memory(task, n_rows):
    row = {"doc_id": [1], "item_id": [1], "digest": [b""], "text": ["word " * 200_000]}
    tracemalloc.start()
    try:
        assert sum(map(len, task([pa.record_batch(row)]))) == n_rows
        assert tracemalloc.get_traced_memory()[1] < 64 * 2**20
    finally:
        tracemalloc.stop()


def test_finds_matches_across_chunk_boundaries(spark):
    long_words = [f"{i:0200}" for i in range(1_500)]
    docs = [
        (1, "first"),
        (2, " ".join(long_words[:900])),
        (3, " ".join(long_words[700:])),
    ]
    items = [(1, " ".join(long_words[:650])), (2, " ".join(long_words[800:]))]
    report_df = find_contamination(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA).coalesce(1),
        spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(1),
    )
    assert collect_row_counts(report_df.selectExpr(*REPORT_COLUMNS)) == Counter(
        expected_contamination_row(*doc, items) for doc in docs
    )


def test_scan_does_not_write_one_file_per_input_partition(spark):
    docs_df = spark.range(24, numPartitions=24).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    report_df = find_contamination(
        docs_df, spark.createDataFrame([(1, "words")], ITEMS_SCHEMA)
    )
    assert (
        report_df.filter("contaminated").count() == 24
        and len(report_df.inputFiles()) <= 4
    )
