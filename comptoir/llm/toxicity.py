"""Detect toxic spans with a conditional random field (CRF) and use them to score documents.

The CRF is trained on word-level labels, taken from annotated spans where available. For documents
with only a document-level label, toxic words are first inferred as those that are far more common
in toxic documents than in non-toxic ones. Scoring takes one pass and needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from comptoir.llm.batches import distinct, hash_pairs, map_texts, to_utf8
from comptoir.llm.crf import Chain, Crf, Feature, affixes
from comptoir.llm.fitting import SampleLimit, calibrate, fit_on_sample, sigmoid
from comptoir.llm.tokens import Tokens

THRESHOLD = 0.5
PASSAGE_WORDS = 500
FEATURES = 2**20
# Hash each word into several slots so that it outweighs its affixes and any single collision.
WORD_SLOTS = 4
AFFIX_LENGTHS = (4, 5)
MIN_STEPS = 150
DOCUMENTS_PER_STEP = 16
LEARNING_RATE = 0.5
# Toxic words are too rare to learn in one pass, so their context windows are oversampled.
REHEARSALS, CONTEXT_WORDS = 6, 4
# Priors for toxic words: how many times more common they are in toxic documents, how many there
# are, and how strongly words that share a stem (prefix) are correlated.
TOXIC_WORD_LIFT = 100
EXPECTED_TOXIC_WORDS = 20
MAX_TOXIC_WORD_SHARE = 0.01
STEM_LENGTH = 5
STEM_PRIOR_WORDS = 5
STEM_PASSES = 4
TRIGRAM_SLOTS = 2**25
# Sum marginals in fixed point so that rounding does not depend on earlier texts in the batch.
_FIXED_POINT_SCALE = 2**20
_PREDICTION_SCHEMA = (
    "struct<score: double, spans: array<struct<start: int, end: int, score: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger, plus calibration parameters mapping a text's evidence to toxicity log odds."""

    crf: Crf
    slope: float
    intercept: float

    def verdict(self, text: Column) -> Column:
        """Return a struct with the full text's toxicity ``score`` and its toxic ``spans``.

        The score increases with the per-word marginal probabilities in the most toxic window of
        ``PASSAGE_WORDS`` words; it is 0 for a null text or one without words. A span is a run of
        words that are toxic with probability at least ``THRESHOLD``, given as zero-based,
        end-exclusive code point offsets.
        """
        return map_texts(self._verdicts, _PREDICTION_SCHEMA, text)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        tokens, probs = _tag(self.crf, to_utf8(texts))
        scores = sigmoid(self.slope * _evidence(tokens, probs) + self.intercept)
        first, last = tokens.runs(probs >= THRESHOLD)
        max_probs = np.maximum.reduceat(probs, first)
        is_toxic = max_probs >= THRESHOLD
        spans = tokens.spans(
            first[is_toxic], last[is_toxic], score=pa.array(max_probs[is_toxic])
        )
        columns = [pa.array(scores * (tokens.counts > 0)), spans]
        return pa.StructArray.from_arrays(columns, ["score", "spans"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Fit a toxicity model on a sample of ``labels`` capped by ``sample_limit``.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). An optional ``spans`` column of
    ``start`` and ``end`` offsets marks the toxic words where it is not null. Null ids and labels
    are skipped and duplicate labels count once. With no toxic examples, nothing is scored as toxic.
    """
    span_cols = (
        ["spans"]
        if "array<struct<start:" in dict(labels.dtypes).get("spans", "")
        else []
    )
    labels_df = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("label"), *span_cols
    )
    weights, transitions, *calibration = fit_on_sample(
        docs, labels_df, _fit, sample_limit
    )
    return ToxicityModel(Crf(weights, transitions), *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``spans`` for each row.

    Scores depend only on ``text``; see :meth:`ToxicityModel.verdict`. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    predicted = (col("verdict.score") >= THRESHOLD).cast("int").alias("predicted")
    scored = docs.select("doc_id", model.verdict(col("text")).alias("verdict"))
    return scored.select("doc_id", "verdict.score", predicted, "verdict.spans")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter ``docs`` to the rows whose text scores below ``THRESHOLD``."""
    return docs.filter(model.verdict(col("text"))["score"] < THRESHOLD)


def _tokenize(texts: Sequence[bytes]) -> Tokens:
    return Tokens(texts, str.isalnum)


def _extract_features(tokens: Tokens, examples: np.ndarray) -> Iterable[Feature]:
    yield from [(np.arange(len(examples)), tokens.hashes[examples])] * WORD_SLOTS
    yield from affixes(tokens, examples, AFFIX_LENGTHS)


def _tag(crf: Crf, texts: Sequence[bytes]) -> tuple[Tokens, np.ndarray]:
    tokens = _tokenize(texts)
    return tokens, crf.marginals(Chain(tokens, _extract_features))[1]


def _evidence(tokens: Tokens, probs: np.ndarray) -> np.ndarray:
    """Return log1p of the expected toxic word count in each text's most toxic window.

    Only words in toxic spans count; a text without spans uses its highest marginal instead.
    Summing over the full text would accumulate false positives in very long non-toxic texts, and
    averaging would let a long text dilute a toxic passage.
    """
    cumulative = np.r_[
        0, np.cumsum(np.rint(probs * (probs >= THRESHOLD) * _FIXED_POINT_SCALE))
    ]
    end = np.arange(1, len(tokens) + 1)
    start = np.maximum(
        end - PASSAGE_WORDS, (np.cumsum(tokens.counts) - tokens.counts)[tokens.text]
    )
    expected = np.zeros(len(tokens.counts))
    np.maximum.at(
        expected,
        tokens.text,
        np.maximum((cumulative[end] - cumulative[start]) / _FIXED_POINT_SCALE, probs),
    )
    return np.log1p(expected)


def _fit(examples: list[dict]) -> tuple:
    examples = list(_deduplicate_examples(examples))
    crf = Crf.fit(_labelled_batches(examples), 2, FEATURES, LEARNING_RATE)
    if not any(example["label"] for example in examples):
        return crf.weights, crf.transitions, 0.0, -np.inf
    text_batches = batched(
        (example["text"] for example in examples), DOCUMENTS_PER_STEP
    )
    evidence = np.concatenate([_evidence(*_tag(crf, batch)) for batch in text_batches])
    return crf.weights, crf.transitions, *calibrate(evidence, examples)


def _deduplicate_examples(examples: list[dict]) -> Iterator[dict]:
    """Skip near duplicates of earlier texts, which would inflate evidence for all their words."""
    seen = np.zeros(TRIGRAM_SLOTS, bool)
    for example in examples:
        words = hash_pairs(_tokenize([example["text"]]).hashes, int(example["label"]))
        trigrams = (
            hash_pairs(hash_pairs(words[:-2], words[1:-1]), words[2:]) % TRIGRAM_SLOTS
        )
        if 2 * seen[trigrams].sum() <= len(trigrams):
            yield example
        seen[trigrams] = True


def _labelled_batches(examples: list[dict]) -> Iterator[tuple[Chain, np.ndarray]]:
    # One dummy negative token makes non-toxic the default, even if the examples contain no words.
    yield Chain(_tokenize([b"0"]), _extract_features), np.zeros(1, np.int64)
    batches = list(batched(examples, DOCUMENTS_PER_STEP))
    lexicon = _find_toxic_words(examples) if examples else ()
    excerpts = []
    for step, batch in enumerate(islice(cycle(batches), max(MIN_STEPS, len(batches)))):
        tokens = _tokenize([example["text"] for example in batch])
        start, end = tokens.offsets()
        use_lexicon = np.array(
            [row["label"] and row.get("spans") is None for row in batch]
        )
        is_toxic = use_lexicon[tokens.text] & np.isin(tokens.hashes, lexicon)
        for index, example in enumerate(batch):
            for span in example.get("spans") or ():
                is_toxic |= (
                    (tokens.text == index)
                    & (start < span["end"])
                    & (end > span["start"])
                )
        chain = Chain(tokens, _extract_features)
        labels = is_toxic.astype(np.int64)
        yield chain, labels
        # Also oversample non-toxic uses of a word to avoid biasing its probability.
        candidates = np.flatnonzero(is_toxic | np.isin(tokens.hashes, lexicon))
        if step < len(batches) and len(candidates):
            windows = candidates[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
            context_indices = np.unique(windows.clip(0, len(tokens) - 1))
            excerpts.append((chain.excerpts(context_indices), labels[context_indices]))
    yield from excerpts * REHEARSALS


def _find_toxic_words(examples: list[dict]) -> np.ndarray:
    """Return hashes of the words that are more likely toxic than not, given document labels."""
    occurrences = []
    for example in examples:
        tokens = _tokenize([example["text"]])
        hashes, first = np.unique(tokens.hashes, return_index=True)
        start = tokens.start[first]
        stems = tokens.hash(start, np.minimum(start + STEM_LENGTH, tokens.end[first]))
        occurrences.append([hashes, stems, np.full_like(hashes, example["label"])])
    hashes, stems, doc_labels = np.hstack(occurrences)
    words, first, word_ids = np.unique(hashes, return_index=True, return_inverse=True)
    _, stem_ids = distinct(stems[first])

    # Log Bayes factor for each word being toxic rather than non-toxic.
    mean_lift = 1 + (TOXIC_WORD_LIFT - 1) * doc_labels.sum() / max(len(doc_labels), 1)
    evidence = np.bincount(
        word_ids, doc_labels * np.log(TOXIC_WORD_LIFT) - np.log(mean_lift)
    )
    # Raise a word's prior odds if other words with the same stem are classified as toxic.
    n_same_stem = np.bincount(stem_ids)[stem_ids] - 1
    is_toxic = np.zeros(len(words), bool)
    base_odds = min(EXPECTED_TOXIC_WORDS / max(len(words), 1), MAX_TOXIC_WORD_SHARE)
    for _ in range(STEM_PASSES):
        n_toxic_same_stem = np.bincount(stem_ids, is_toxic)[stem_ids] - is_toxic
        prior_odds = base_odds + n_toxic_same_stem / (n_same_stem + STEM_PRIOR_WORDS)
        is_toxic = evidence + np.log(prior_odds) > 0
    return words[is_toxic]
