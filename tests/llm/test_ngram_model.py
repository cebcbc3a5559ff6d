"""Tests for compressed sequences and the trigram model against reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comptoir.llm import ngram_model
from comptoir.llm.elias_fano import EliasFano
from comptoir.llm.ngram_model import load_model, score_texts, train_model
from comptoir.llm.parcels import CHUNK_BYTES, unpack_in_chunks, pack, unpack
from comptoir.llm.trie import QUANTIZATION_STEP, Trie
from tests.compare import collect_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    WORDS,
    generate_text,
    with_conflicting_columns,
)

END_TOKEN = b"<end of text>"
LONGS = st.integers(-(2**63), 2**63 - 1)


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], discount: float) -> None:
        self.discount = discount
        self.followers = defaultdict(Counter)
        for context, token in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.followers.items()
        }
        self.given_up = {
            context: sum(min(count, discount) for count in token_counts.values())
            for context, token_counts in self.followers.items()
        }

    @staticmethod
    def grams(text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        return [(tokens[max(n - 2, 0) : n], tokens[n]) for n in range(1, len(tokens))]

    def probability(self, context: tuple, token: bytes) -> float:
        token_counts = self.followers.get(context)
        if not context:
            return (token_counts[token] + 0.1) / (
                self.totals[()] + 0.1 * (len(token_counts) + 1)
            )
        backoff_prob = self.probability(context[1:], token)
        if not token_counts:
            return backoff_prob
        discounted_count = max(token_counts[token] - self.discount, 0)
        return (discounted_count + self.given_up[context] * backoff_prob) / self.totals[
            context
        ]


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**40)),
    st.lists(st.integers(0, 2**41)),
)
def test_elias_fano_access_and_search_match_sorted_array(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    targets = np.r_[values, values + 1, np.array(extra_targets, np.int64)]
    sequence = EliasFano.of(values)
    indices, is_match = sequence.successor(targets)
    assert (sequence.at(np.arange(len(values))) == values).all()
    assert (indices == values.searchsorted(targets)).all()
    assert (is_match == np.isin(targets, values)).all()


def test_elias_fano_uses_under_16_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 100_000))
    sequence = EliasFano.of(values)
    assert 8 * sum(array.nbytes for array in sequence[1:]) < 16 * len(values)
    assert (sequence.at(np.arange(len(values))) == values).all()


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.tuples(LONGS, st.integers(2**24 - 3, 2**24 + 1)), min_size=1))
def test_pack_unpack_round_trip(rows):
    assert list(map(tuple, unpack(pack(np.array(rows))).tolist())) == rows


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    phrases = [generate_text(rng, 3) for _ in range(60)] + WORDS
    docs = [
        (n, generate_text(rng, rng.randrange(40), phrases).capitalize())
        for n in range(400)
    ]
    return EDGE_CASE_DOCUMENTS + docs + [(500, "never seen at all")]


@pytest.mark.parametrize(
    ("discount", "tokens_per_shard"), [(1.0, 2_000_000), (0.75, 50_000)]
)
def test_scores_match_reference_model_within_quantization_error(
    spark, corpus, tmp_path, monkeypatch, discount, tokens_per_shard
):
    monkeypatch.setattr(ngram_model, "SHORT_KEYS", 3000)
    train_docs = corpus[:350]
    reference = ReferenceNgramModel([text for _, text in train_docs], discount)
    tokens = [*reference.followers[()], b"unknown"]
    for context, _ in reference.grams(corpus[20][1]):
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)

    model_dir = str(tmp_path / "a model")
    train_model(
        spark.createDataFrame(train_docs, DOCUMENT_SCHEMA),
        model_dir,
        discount,
        tokens_per_shard,
    )
    model = load_model(spark, model_dir)
    scored_df = score_texts(
        with_conflicting_columns(spark.createDataFrame(corpus, DOCUMENT_SCHEMA)), model
    )
    results = sorted(collect_tuples(scored_df), key=lambda row: (str(row[0]), row[1]))
    expected = sorted(
        (str(n), len(ngrams := reference.grams(text)), ngrams) for n, text in corpus
    )
    assert model.tokens == reference.totals[()]
    for (doc_id, *counts, base_score, score), (expected_id, n_tokens, ngrams) in zip(
        results, expected, strict=True
    ):
        n_in_vocabulary = sum(token in reference.followers[()] for _, token in ngrams)
        assert [str(doc_id), *counts] == [expected_id, n_tokens, n_in_vocabulary]
        assert base_score == pytest.approx(
            sum(math.log10(reference.probability((), t)) for _, t in ngrams)
        )
        exact_score = sum(math.log10(reference.probability(*ngram)) for ngram in ngrams)
        assert score == pytest.approx(exact_score, abs=n_tokens * QUANTIZATION_STEP / 2)


def test_sharding_preserves_scores_and_trigrams_outperform_unigrams_on_held_out_texts(
    spark, corpus, tmp_path
):
    docs_df = spark.createDataFrame(corpus, DOCUMENT_SCHEMA).filter(
        "doc_id BETWEEN 0 AND 399"
    )
    train_df = docs_df.filter("doc_id < 350")
    held_out_df = docs_df.filter("doc_id >= 350")
    single_shard_model = train_model(train_df, str(tmp_path / "one"))
    sharded_model = train_model(train_df, str(tmp_path / "many"), tokens_per_shard=2000)
    scores = [
        sorted(score_texts(held_out_df, model).collect())
        for model in (single_shard_model, sharded_model)
    ]
    assert sharded_model.shards > 5 and [row.score for row in scores[0]] == [
        row.score for row in scores[1]
    ]
    assert sum(row.score for row in scores[0]) > 0.7 * sum(
        row.base_score for row in scores[0]
    )
    level = Trie.open(sharded_model.trie_uri(0)).levels[1]
    assert not level.words.upper.flags.owndata and not level.words.upper.flags.writeable


def test_handles_empty_inputs_and_does_not_overwrite_existing_model(spark, tmp_path):
    docs_df = spark.createDataFrame([(1, "some words")], DOCUMENT_SCHEMA)
    model = train_model(docs_df.limit(0), str(tmp_path / "model"))
    assert collect_tuples(score_texts(docs_df, model)) == [(1, 3, 0, 0, 0)]
    assert score_texts(docs_df.limit(0), model).isEmpty()
    with pytest.raises(FileExistsError):
        train_model(docs_df, str(tmp_path / "model"))


def test_highly_compressed_payloads_are_unpacked_in_bounded_chunks():
    ngrams = np.ones((3, 100_000), np.int64)
    chunk_sizes = [
        chunk.nbytes
        for (chunk,) in unpack_in_chunks(iter([{"grams": pack(ngrams)}] * 40), "grams")
    ]
    assert (
        sum(chunk_sizes) == 40 * ngrams.nbytes
        and max(chunk_sizes) < CHUNK_BYTES + ngrams.nbytes
    )
