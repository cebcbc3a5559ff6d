"""Word-level language identification with a conditional random field (CRF).

Features are a word's affixes, its character n-grams and its lexicon membership. Training only
needs document-level labels: segments of different documents are concatenated into synthetic
code-switched text, from which the transitions are learned. Inference is one pass with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from comptoir.llm.batches import hash_pairs, map_texts, ranges, to_utf8
from comptoir.llm.crf import Chain, Crf, Feature, affixes
from comptoir.llm.fitting import SampleLimit, fit_on_sample
from comptoir.llm.tokens import Tokens

UNDETERMINED = "und"
FEATURES = 2**18
AFFIX_LENGTHS = (3, 4)
NGRAM_LENGTHS = (1, 3)
# To enter a language's lexicon, a word needs this count and this share of its occurrences there.
LEXICON_SLOTS = 2**21
LEXICON_MIN_COUNT = 3
LEXICON_MIN_SHARE = 0.9
STEPS, LEARNING_RATE = 200, 0.2
STRETCHES_PER_STEP = 240
STRETCHES_PER_TEXT = 3
MEAN_STRETCH_BYTES = 80
_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language tagger. ``lexicon`` maps a hashed word to its 1-based language id, or 0 if none."""

    languages: list[str]
    lexicon: np.ndarray
    crf: Crf

    def verdict(self, text: Column) -> Column:
        """Return a struct with the predicted ``lang``, its ``score`` and per-language ``spans``.

        The prediction is the language with the largest expected fraction of the words, and the
        score is that fraction. Ties go to the first language in code point order. Null texts
        and texts without letters are ``und`` with score 0. Spans are 0-based code point offsets
        with an exclusive end.
        """
        return map_texts(self._verdicts, _PREDICTION_SCHEMA, text)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenize(to_utf8(texts))
        marginals = self.crf.marginals(
            Chain(tokens, partial(_extract_features, self.lexicon))
        )
        expected_counts = np.array(
            [np.bincount(tokens.text, row, len(texts)) for row in marginals]
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        language = lang_codes.take(
            np.where(tokens.counts, expected_counts.argmax(0), len(self.languages))
        )
        score = np.minimum(expected_counts.max(0) / np.maximum(tokens.counts, 1), 1.0)
        labels = marginals.argmax(0)
        first, last = tokens.runs(labels)
        spans = tokens.spans(first, last, lang=lang_codes.take(labels[first]))
        columns = [language, pa.array(score), spans]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])


def fit_languages(docs: DataFrame, limit: SampleLimit = SampleLimit()) -> LanguageModel:
    """Fit a model on a sample of ``docs`` (``doc_id``, ``text``, ``lang``) capped by ``limit``.

    Rows with a null id, a null language or no letters are skipped. If no rows remain, the
    model predicts ``und`` for every text.
    """
    labels = docs.selectExpr("doc_id", "string(lang) AS label")
    languages, lexicon, *parameters = fit_on_sample(docs, labels, _fit, limit)
    return LanguageModel(languages, lexicon, Crf(*parameters))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, including duplicates.

    Predictions depend only on ``text``; see :meth:`LanguageModel.verdict`. Empty input returns
    an empty DataFrame.
    """
    predictions = docs.select("doc_id", model.verdict(col("text")).alias("verdict"))
    return predictions.select("doc_id", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def _tokenize(texts: list[bytes]) -> Tokens:
    return Tokens(texts, str.isalpha)


def _lexicon_slots(word_hashes: np.ndarray) -> np.ndarray:
    return hash_pairs(word_hashes, 0) % LEXICON_SLOTS


def _extract_features(
    lexicon: np.ndarray, tokens: Tokens, examples: np.ndarray
) -> Iterable[Feature]:
    word_ids = np.arange(len(examples))
    hashes = tokens.hashes[examples]
    yield word_ids, hashes
    yield word_ids, lexicon[_lexicon_slots(hashes)].astype(np.int64)
    yield from affixes(tokens, examples, AFFIX_LENGTHS)
    for length in NGRAM_LENGTHS:
        padding = int(length > 1)
        start = tokens.start[examples] - padding
        end = tokens.end[examples] + padding
        counts = np.maximum(end - start - length + 1, 0)
        offsets = ranges(start, counts)
        yield np.repeat(word_ids, counts), tokens.hash(offsets, offsets + length)


def _fit(examples: list[dict]) -> tuple:
    texts: dict[str, list[bytes]] = {}
    slots: dict[str, list[np.ndarray]] = {}
    for example in examples:
        if len(tokens := _tokenize([example["text"]])):
            texts.setdefault(example["label"], []).append(example["text"])
            slots.setdefault(example["label"], []).append(_lexicon_slots(tokens.hashes))
    languages = sorted(texts)
    lexicon = _build_lexicon(
        [np.concatenate(slots[language]) for language in languages]
    )
    batches = (
        _code_switched_batches([texts[language] for language in languages], lexicon)
        if texts
        else ()
    )
    crf = Crf.fit(batches, max(len(languages), 1), FEATURES, LEARNING_RATE)
    return languages or [UNDETERMINED], lexicon, crf.weights, crf.transitions


def _build_lexicon(slots_by_language: list[np.ndarray]) -> np.ndarray:
    total = sum(
        np.bincount(slots, minlength=LEXICON_SLOTS) for slots in slots_by_language
    )
    lexicon = np.zeros(LEXICON_SLOTS, np.int16)
    for lang_id, slots in enumerate(slots_by_language, 1):
        count = np.bincount(slots, minlength=LEXICON_SLOTS)
        lexicon[count >= np.maximum(LEXICON_MIN_COUNT, LEXICON_MIN_SHARE * total)] = (
            lang_id
        )
    return lexicon


def _code_switched_batches(
    texts: list[list[bytes]], lexicon: np.ndarray
) -> Iterator[tuple[Chain, np.ndarray]]:
    """Yield batches of code-switched chains, each a few random segments in random languages."""
    rng = np.random.default_rng(0)

    def sample_segment(language: int) -> bytes:
        text = texts[language][rng.integers(len(texts[language]))]
        start = rng.integers(len(text))
        segment = text[start : start + rng.geometric(1 / MEAN_STRETCH_BYTES)]
        # Drop the possibly truncated first and last words, unless none would remain (e.g. Chinese).
        return b" ".join(segment.split()[1:-1]) or segment

    for _ in range(STEPS):
        languages = rng.integers(len(texts), size=STRETCHES_PER_STEP)
        tokens = _tokenize([sample_segment(language) for language in languages])
        chain = Chain(tokens, partial(_extract_features, lexicon))
        chain.first = np.diff(tokens.text // STRETCHES_PER_TEXT, prepend=-1) != 0
        yield chain, languages[tokens.text]
