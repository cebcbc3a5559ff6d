"""Train a trigram language model on a whole corpus, and score texts with it.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994): a fixed discount
is subtracted from each n-gram count, and the freed mass is redistributed to the next lower order,
down to additively smoothed unigrams. The next token's back-off weights are folded into each stored
probability (Heafield, Koehn and Lavie, 2012), so a token's score is a single longest-match lookup,
and a text's score is the sum over its tokens.

The model grows with the corpus, so it is never broadcast. It is stored as a folder of Elias-Fano
tries, sharded by the last two words of each n-gram. Trigrams are shuffled to their shard, and the
partial sums from each shard are shuffled by text. Words are identified by 63-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit, sequence

from comptoir.llm.batches import hash_pairs, split_batches
from comptoir.llm.parcels import group_by_shard, deliveries, unpack_in_chunks, pack
from comptoir.llm.tokens import Words
from comptoir.llm.trie import QUANTIZATION_STEP, Trie, open_arrays, save_arrays
from comptoir.operators.joins import join_lookup
from comptoir.session import get_shuffle_partitions, temporary_settings
from comptoir.sources import scratch, storage

SMOOTHING_COUNT = 0.1
# End-of-text token, also used as the context of a text's first word.
BOUNDARY = 0
# Words with a relative frequency of at least 1 / SHORT_KEYS get short keys, so at most this many.
SHORT_KEYS = 2**22
# Maximum number of hot words per shard. Their n-grams are spread over all shards to avoid skew.
SPREAD_WORDS_PER_SHARD = 16
TEXT_BYTES_PER_SLICE = 3 * 2**20
# Counting processes several times more n-grams than a trie stores, so it uses smaller shards.
COUNTING_SHARDS_PER_TRIE = 3
_NO_ID = -(2**63)
_TRIGRAM_COLUMNS = ["word", "second", "first"]
_TEXT = ["id", "text_hash"]
_SUMS = ["n_tokens", "copies", "n_known", "quanta"]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class NgramModel:
    """Location of a model's tries and the metadata for routing n-grams to shards.

    ``tokens`` and ``types`` are the total and distinct training token counts. A word's key is its
    index in the ``common`` hashes, sorted by descending frequency, if it has a slot in the
    ``ranks`` hash table, and its negative hash otherwise. ``counts`` is aligned with ``common``.
    """

    folder: str
    tokens: int
    types: int
    shards: int
    common: np.ndarray
    counts: np.ndarray

    @cached_property
    def ranks(self) -> np.ndarray:
        """Hash table from low hash bits to word rank. Collisions keep the most frequent word."""
        ranks = np.zeros(2 ** (4 * len(self.common)).bit_length(), np.int32)
        slots, first_indices = np.unique(
            self.common & len(ranks) - 1, return_index=True
        )
        ranks[slots] = first_indices
        return ranks

    def unigram(self, counts: np.ndarray | int) -> np.ndarray:
        return (counts + SMOOTHING_COUNT) / (
            self.tokens + SMOOTHING_COUNT * (self.types + 1)
        )

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.ranks.take(hashes & len(self.ranks) - 1)
        return np.where(self.common.take(ranks) == hashes, ranks, hashes)

    def shard_of(self, words: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """Return the shard storing n-grams ending in ``second word`` and the unigram ``word``."""
        is_hot = (words >= 0) & (words < SPREAD_WORDS_PER_SHARD * self.shards)
        return hash_pairs(words, seconds * is_hot) % self.shards

    def trie_uri(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:06d}.arrow"

    def stream(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token keys, with a boundary after each text, and the token count per text."""
        words = Words(texts)
        keys = self.keys(_word_hashes(words))
        return np.insert(keys, np.cumsum(words.counts), BOUNDARY), words.counts + 1


def train_model(
    docs: DataFrame,
    folder: str,
    discount: float = 1.0,
    tokens_per_shard: int = 2_000_000,
) -> NgramModel:
    """Count every trigram in the ``text`` of ``docs``, and write the model to a new ``folder``.

    Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended; null
    texts are treated as empty. Duplicate rows are all counted, and with no rows every text has
    probability 1. With the default ``discount``, singleton n-grams are fully discounted and
    pruned. ``tokens_per_shard`` bounds task memory and does not affect scores.
    """
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    if discount <= 0:
        raise ValueError("The discount must be positive")
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    storage.make_folder(spark, folder)
    with scratch.scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        word_counts = texts.mapInArrow(_count_words, "hash long, count long")
        vocabulary = scratch.stage(
            word_counts.groupBy("hash").agg(F.sum("count").alias("count"))
        )
        model = _init_model(
            vocabulary, storage.qualify_path(spark, folder), tokens_per_shard
        )
        grams = scratch.stage(
            texts.mapInArrow(partial(_shard_counts, model), "shard long, grams binary")
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_apply_discount, model, discount),
                "shard long, word long, second long, first long, kept double, backoff double",
            )
        )
        entries = grams.unionByName(
            _unigrams(model, vocabulary, grams), allowMissingColumns=True
        )
        built_shards = entries.groupBy("shard").applyInArrow(
            lambda shard_entries: _build_trie(model, shard_entries), "shard long"
        )
        built_shards.write.format("noop").mode("append").save()
    save_arrays(f"{model.folder}/model.arrow", asdict(model))
    return model


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    uri = storage.qualify_path(spark, folder)
    return NgramModel(**open_arrays(f"{uri}/model.arrow") | {"folder": uri})


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score the full ``text`` of each row of ``docs``, which must have an integer ``doc_id``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), and the text's log10
    probability under the unigram model (``base_score``) and the full model (``score``). The
    quantization error in ``score`` is at most ``QUANTIZATION_STEP`` / 2 per token. A null text is
    treated as empty, so it has one token. Rows with null or duplicate ids each produce an output
    row, and other columns are ignored.
    """
    texts = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_NO_ID)).alias("id"),
        col("text").cast("string"),
    )
    # Hashes do not compress, so only hash the texts whose id is not unique.
    duplicate_ids = texts.groupBy("id").count().where("count > 1")
    keyed_texts = join_lookup(texts, duplicate_ids, "id", "left").selectExpr(
        "id", "if(count > 1, xxhash64(text), 0) AS text_hash", "text"
    )
    process_queries = partial(
        _process_shard_queries, model, get_shuffle_partitions(docs.sparkSession)
    )
    totals_schema = (
        ", ".join(f"{name} long" for name in [*_TEXT, *_SUMS]) + ", base_score double"
    )
    return (
        keyed_texts.mapInArrow(
            partial(_shard_queries, model), "shard long, grams binary, texts binary"
        )
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(process_queries, "bucket long, sums binary")
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_aggregate_shard_results, totals_schema)
        .groupBy(_TEXT)
        .agg(*(F.sum(name).alias(name) for name in [*_SUMS, "base_score"]))
        # Restore duplicate rows merged by the aggregation; each contributed one end token.
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .selectExpr(
            f"nullif(id, {_NO_ID}L) AS doc_id",
            "n_tokens div copies AS n_tokens",
            "n_known div copies AS n_known",
            "base_score / copies AS base_score",
            f"quanta div copies * {QUANTIZATION_STEP}D AS score",
        )
    )


def _word_hashes(words: Words) -> np.ndarray:
    return words.hashes | np.int64(-(2**63))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, "text", TEXT_BYTES_PER_SLICE):
        hashes, counts = np.unique(
            _word_hashes(Words(docs["text"])), return_counts=True
        )
        yield pa.record_batch(
            {"hash": np.r_[BOUNDARY, hashes], "count": np.r_[len(docs), counts]}
        )


def _init_model(
    vocabulary: DataFrame, folder: str, tokens_per_shard: int
) -> NgramModel:
    num_tokens, vocab_size, boundary_count = vocabulary.selectExpr(
        "nvl(sum(count), 0)",
        "count(*)",
        f"nvl(sum(count) FILTER (WHERE hash = {BOUNDARY}), 0)",
    ).first()
    frequent = vocabulary.where(
        f"count >= {num_tokens / SHORT_KEYS} AND hash != {BOUNDARY}"
    ).toArrow()
    ranked = frequent.sort_by([("count", "descending"), ("hash", "ascending")])
    common = np.r_[BOUNDARY, ranked["hash"].to_numpy()]
    counts = np.r_[boundary_count, ranked["count"].to_numpy()]
    return NgramModel(
        folder,
        num_tokens,
        vocab_size,
        num_tokens // tokens_per_shard + 1,
        common,
        counts,
    )


def _merge_trigram_counts(trigram_counts: np.ndarray) -> np.ndarray:
    """Sum the counts of duplicate trigrams in a matrix with rows word, second, first and count."""
    word, second, first, _ = trigram_counts
    ordered = trigram_counts.take(
        np.argsort(hash_pairs(hash_pairs(word, second), first)), axis=1
    )
    starts = np.flatnonzero(np.r_[True, (ordered[:3, 1:] != ordered[:3, :-1]).any(0)])
    merged = ordered.take(starts, axis=1)
    merged[3] = np.add.reduceat(ordered[3], starts)
    return merged


def _shard_counts(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the trigrams in each slice and shard them by their first two words.

    Every token is the middle of exactly one trigram, so these counts also sum to the count of
    the leading bigram.
    """
    num_shards = COUNTING_SHARDS_PER_TRIE * model.shards
    for docs in split_batches(batches, "text", TEXT_BYTES_PER_SLICE):
        keys, _ = model.stream(docs["text"])
        next_keys = np.roll(keys, -1) * (keys != BOUNDARY)
        trigram_counts = _merge_trigram_counts(
            np.array([next_keys, keys, np.roll(keys, 1), np.ones_like(keys)])
        )
        groups = group_by_shard(
            hash_pairs(trigram_counts[1], trigram_counts[2]) % num_shards
        )
        yield pa.RecordBatch.from_pylist(
            [
                {"shard": shard, "grams": pack(trigram_counts.take(indices, axis=1))}
                for shard, indices in groups
            ]
        )


def _apply_discount(
    model: NgramModel, discount: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bigrams and trigrams with a positive discounted count, sharded by suffix.

    For a bigram, ``kept`` is its discounted count and ``backoff`` is its back-off weight as a
    context. For a trigram, ``kept`` is its discounted count divided by the total mass discounted
    from its context.
    """
    for _, rows in deliveries(batches, "shard"):
        trigram_counts = np.empty((4, 0), np.int64)
        for (chunk,) in unpack_in_chunks(rows, "grams"):
            trigram_counts = _merge_trigram_counts(np.hstack([trigram_counts, chunk]))
        word, second, first, count = trigram_counts
        context_ids, contexts = pd.factorize(hash_pairs(second, first))
        representatives = np.empty(len(contexts), np.int64)
        representatives[context_ids] = np.arange(len(context_ids))
        discounted_counts = np.maximum(count - discount, 0) * (second != BOUNDARY)
        total = np.bincount(context_ids, count)
        backoff_mass = total - np.bincount(context_ids, discounted_counts)

        keep_mask = total > discount
        trigram_indices = np.flatnonzero(discounted_counts)
        bigram_indices = representatives[keep_mask]
        bigrams = (
            second[bigram_indices],
            first[bigram_indices],
            pa.nulls(len(bigram_indices), pa.int64()),
        )
        bigrams += (
            total[keep_mask] - discount,
            backoff_mass[keep_mask] / total[keep_mask],
        )
        trigrams = (
            word[trigram_indices],
            second[trigram_indices],
            first[trigram_indices],
        )
        ratios = (
            discounted_counts[trigram_indices]
            / backoff_mass[context_ids[trigram_indices]]
        )
        trigrams += (ratios, pa.nulls(len(trigram_indices), pa.float64()))
        for columns in (bigrams, trigrams):
            shards = model.shard_of(*columns[:2])
            yield pa.record_batch(
                [shards, *columns], ["shard", *_TRIGRAM_COLUMNS, "kept", "backoff"]
            )


def _unigrams(model: NgramModel, vocabulary: DataFrame, grams: DataFrame) -> DataFrame:
    """Return each word's ``count`` and ``backoff`` weight, replicated to the shards using them."""

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = model.keys(batch["hash"].to_numpy())
            primary_shard = model.shard_of(keys, keys)
            yield pa.record_batch(
                {"word": keys, "count": batch["count"], "home": primary_shard}
            )

    boundary = vocabulary.sparkSession.sql(f"SELECT {BOUNDARY}L AS hash, 0L AS count")
    words = vocabulary if model.tokens else boundary
    context_stats = (
        grams.where("first IS NULL")
        .groupBy(col("second").alias("word"))
        .agg(F.sum("kept").alias("kept"), collect_set("shard").alias("users"))
    )
    shards_expr = f"""if(word BETWEEN 0 AND {SPREAD_WORDS_PER_SHARD * model.shards - 1},
        sequence(0L, {model.shards - 1}L), array_union(array(home), nvl(users, array())))"""
    return (
        words.mapInArrow(with_keys, "word long, count long, home long")
        .join(context_stats, "word", "left")
        .selectExpr(
            f"explode({shards_expr}) AS shard",
            "word",
            "count",
            "nvl(1 - kept / count, 1) AS backoff",
        )
    )


def _build_trie(model: NgramModel, entries: pa.Table) -> pa.Table:
    """Convert one shard's counts to probabilities and save them as a trie."""
    order = sum(
        entries[name].is_valid().to_numpy(False).astype(int)
        for name in _TRIGRAM_COLUMNS
    )
    unigrams, bigrams, trigrams = (
        entries.filter(order == n).to_pandas() for n in (1, 2, 3)
    )
    unigrams = unigrams.set_index("word")
    unigrams = unigrams.reindex(unigrams.index.union(trigrams["first"].unique()))
    count = unigrams["count"].fillna(0).astype(np.int64)
    backoff = unigrams["backoff"].fillna(1)

    def get_values(values: pd.Series, keys: pd.Series) -> np.ndarray:
        return values.reindex(keys).to_numpy()

    # Divide each probability by its context's back-off weights, which the previous token's score
    # already includes, and multiply it by the back-off weights for the next token.
    bigram_probs = bigrams["kept"].to_numpy() / get_values(
        count * backoff, bigrams["second"]
    )
    bigram_probs += model.unigram(get_values(count, bigrams["word"]))
    next_backoff = get_values(backoff, bigrams["word"]) * bigrams["backoff"].to_numpy()
    suffixes = pd.MultiIndex.from_frame(bigrams[_TRIGRAM_COLUMNS[:2]])
    suffix_ids = suffixes.get_indexer(
        pd.MultiIndex.from_frame(trigrams[_TRIGRAM_COLUMNS[:2]])
    )
    trigram_probs = (
        trigrams["kept"].to_numpy() / get_values(backoff, trigrams["second"])
        + bigram_probs[suffix_ids]
    )
    ngrams_by_order = [
        (
            unigrams.index.to_numpy()[:, None],
            np.log10(model.unigram(count) * backoff).to_numpy(),
        ),
        (
            bigrams[_TRIGRAM_COLUMNS[:2]].to_numpy(np.int64),
            np.log10(bigram_probs * next_backoff),
        ),
        (
            trigrams[_TRIGRAM_COLUMNS].to_numpy(np.int64),
            np.log10(trigram_probs * next_backoff[suffix_ids]),
        ),
    ]
    Trie.build(count.to_numpy(), ngrams_by_order).save(
        model.trie_uri(entries["shard"][0].as_py())
    )
    return entries.select(["shard"])[:1]


def _unigram_sums(
    model: NgramModel, counts: np.ndarray, mask: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-vocabulary count and base score per run, over the tokens selected by ``mask``.

    The base scores are bit-cast to int64.
    """
    starts = np.cumsum(run_lengths) - run_lengths
    scores = np.zeros(len(counts))
    scores[mask] = np.log10(model.unigram(counts[mask]))
    num_known = np.add.reduceat(mask & (counts > 0), starts, dtype=np.int64)
    return num_known, np.add.reduceat(scores, starts).view(np.int64)


def _shard_queries(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each token's trigram to its shard, with run-length encoded text keys in ``texts``.

    A text's length and the base score of its common words need no trie lookup, so they are
    pre-aggregated here and emitted once per text under a negative shard id.
    """
    for docs in split_batches(batches, "text", TEXT_BYTES_PER_SLICE):
        keys, lengths = model.stream(docs["text"])
        prev_keys = np.roll(keys, 1)
        grams = np.array([keys, prev_keys, np.roll(keys, 2) * (prev_keys != BOUNDARY)])
        token_to_text = np.repeat(np.arange(len(docs)), lengths)
        text_keys = np.array([docs[name].to_numpy() for name in _TEXT])
        num_known, base_score_bits = _unigram_sums(
            model, model.counts.take(keys, mode="clip"), keys >= 0, lengths
        )
        local_sums = np.array(
            np.broadcast_arrays(*text_keys, lengths, 1, num_known, 0, base_score_bits)
        )
        bypass_shard = -1 - int(hash_pairs(*text_keys)[0]) % model.shards
        records = [{"shard": bypass_shard, "grams": None, "texts": pack(local_sums)}]
        for shard, token_indices in group_by_shard(model.shard_of(keys, prev_keys)):
            text_indices, run_lengths = np.unique(
                token_to_text[token_indices], return_counts=True
            )
            grams_blob = pack(grams.take(token_indices, axis=1))
            texts_blob = pack(np.r_[text_keys[:, text_indices], [run_lengths]])
            records.append({"shard": shard, "grams": grams_blob, "texts": texts_blob})
        yield pa.RecordBatch.from_pylist(records)


def _look_up(
    model: NgramModel, shard: int, rows: Iterator[dict]
) -> Iterator[np.ndarray]:
    """Query a memory-mapped trie for each text's quantized trigram score and rare-word sums."""
    trie = Trie.open(model.trie_uri(shard))
    for grams, (*text_keys, run_lengths) in unpack_in_chunks(rows, "grams", "texts"):
        counts, quantized_scores = trie.longest_match(
            grams.T, math.log10(model.unigram(0))
        )
        num_known, base_score_bits = _unigram_sums(
            model, counts, grams[0] < 0, run_lengths
        )
        quantized_scores = np.add.reduceat(
            quantized_scores, np.cumsum(run_lengths) - run_lengths
        )
        yield np.array(
            np.broadcast_arrays(
                *text_keys, 0, 0, num_known, quantized_scores, base_score_bits
            )
        )


def _process_shard_queries(
    model: NgramModel, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run each shard's queries and bucket the partial ``sums`` by text key."""
    for shard, rows in deliveries(batches, "shard"):
        bypass_sums = (sums for (sums,) in unpack_in_chunks(rows, "texts"))
        for sums in bypass_sums if shard < 0 else _look_up(model, shard, rows):
            groups = group_by_shard(hash_pairs(*sums[:2]) % buckets)
            yield pa.RecordBatch.from_pylist(
                [
                    {"bucket": bucket, "sums": pack(sums[:, indices])}
                    for bucket, indices in groups
                ]
            )


def _aggregate_shard_results(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the shards' partial results by text key within each bucket."""
    for _, rows in deliveries(batches, "bucket"):
        for ((*int_columns, base_score_bits),) in unpack_in_chunks(rows, "sums"):
            sums = pd.DataFrame(
                dict(
                    zip([*_TEXT, *_SUMS], int_columns),
                    base_score=base_score_bits.view(float),
                )
            )
            yield pa.RecordBatch.from_pandas(sums.groupby(_TEXT, as_index=False).sum())
