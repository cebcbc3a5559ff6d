"""Find benchmark passages in a corpus with a prefix-filtered set join.

Each item is split into windows, and a window is the set of its word shingles with their positions.
Shingles are ordered by corpus frequency. A match must contain the entire window, so the prefix is
just the rarest shingle, which serves as the join key. Candidates that pass the length and
positional filters are then verified by exact word comparison (based on Xiao et al., 2008).

The corpus is scanned twice. The only text a scan emits is the context around each prefix shingle,
and scan tasks need only a fixed-size Bloom filter of the benchmark, regardless of its size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from comptoir.llm.batches import (
    to_list_array,
    hash_pairs,
    slices_by_size,
    ranges,
    split_batches,
)
from comptoir.llm.bloom import BloomFilter
from comptoir.llm.tokens import Words
from comptoir.operators.joins import join_lookup
from comptoir.operators.tables import unique_column_name
from comptoir.sources.scratch import stage

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if matches cover at least this percentage of its words.
CONTAMINATED_PERCENT = 5
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Check each row of ``docs`` for overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    A window is ``window_words`` consecutive words of an item, or the entire item if shorter.
    Each word covered by a matching window counts as a hit. Returns ``doc_id``, ``n_words``,
    ``n_hit``, the sorted ``item_ids``, the ``occurrences`` as word ranges, and ``contaminated``.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents
    each produce a row, while duplicate items count once. Items with a null id can match but are
    omitted from ``item_ids``. Extra columns are ignored, and an empty benchmark matches nothing.
    """
    doc_stats, matches = _find_matches(docs, benchmark, window_words, threshold_pct)
    return join_lookup(doc_stats, matches, "digest", "left").selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
        "nvl(occurrences, array()) AS occurrences",
        "nvl(contaminated, false) AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop rows of ``docs`` flagged by :func:`find_contamination`, leaving the rest unchanged."""
    _, matches = _find_matches(docs, benchmark, window_words, threshold_pct)
    digest_col = unique_column_name(docs, "digest")
    contaminated = matches.filter("contaminated").select(
        col("digest").alias(digest_col)
    )
    hashed_docs = docs.withColumn(digest_col, _digest())
    return join_lookup(hashed_docs, contaminated, digest_col, "left_anti").drop(
        digest_col
    )


def _digest() -> Column:
    """Hash the text into a join key, so duplicates share matches and ids need not be unique."""
    return unhex(substring(sha2("text", 256), 1, 32)).alias("digest")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, threshold_pct: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``digest`` and ``n_words``, and the matches aggregated by digest."""
    corpus = docs.select("doc_id", _digest(), col("text").cast("string"))
    windows = stage(_build_windows(benchmark, window_words))
    shingle_sizes = windows.select(
        least(F.size("words"), lit(SHINGLE_WORDS))
    ).distinct()
    sizes = sorted(size for (size,) in shingle_sizes.collect())
    prefixes = stage(_select_prefix_shingles(corpus, windows, sizes))
    probed = corpus.mapInArrow(
        partial(_probe, BloomFilter.of(prefixes, "shingle"), sizes, window_words),
        f"doc_id {corpus.dtypes[0][1]}, digest binary, n_words long, shingle long, "
        "position long, context_start long, context array<string>",
    )
    # The scan is highly selective, so rebalance to avoid writing a small file per input split.
    scanned = stage(probed.hint("rebalance"))
    occurrence = struct("start", (col("start") + F.size("words")).alias("end"))
    n_hit_sql = """aggregate(occurrences, struct(0L AS words, 0L AS reach), (so_far, next) -> struct(
        so_far.words + greatest(0, next.end - greatest(next.start, so_far.reach)) AS words,
        greatest(so_far.reach, next.end) AS reach)).words"""
    matches = (
        join_lookup(scanned.filter("shingle IS NOT NULL"), prefixes, "shingle")
        .withColumn("start", col("position") - col("offset"))
        .filter("size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)")
        .filter(
            "slice(context, int(greatest(start - context_start, 0)) + 1, size(words)) = words"
        )
        .groupBy("digest", "n_words")
        .agg(
            sort_array(collect_set(occurrence)).alias("occurrences"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", expr(n_hit_sql))
        .withColumn(
            "contaminated", 100 * col("n_hit") >= threshold_pct * col("n_words")
        )
    )
    doc_stats = scanned.filter("shingle IS NULL").select("doc_id", "digest", "n_words")
    return doc_stats, matches.drop("n_words")


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window's ``words``, ordered hashed ``shingles`` and ``item_ids``."""
    items = benchmark.select("item_id", col("text").cast("string"))
    schema = f"item_id {items.dtypes[0][1]}, words array<string>, shingles array<long>"
    windows = items.mapInArrow(partial(_extract_item_windows, window_words), schema)
    return windows.groupBy("words", "shingles").agg(
        collect_set("item_id").alias("item_ids")
    )


def _select_prefix_shingles(
    corpus: DataFrame, windows: DataFrame, sizes: list[int]
) -> DataFrame:
    """Select each window's rarest ``shingle`` and its ``offset``.

    Windows with a shingle that never occurs in the corpus are dropped.
    """
    shingles = windows.selectExpr(
        "words", "item_ids", "posexplode(shingles) AS (offset, shingle)"
    )
    count_fn = partial(_count_shingles, BloomFilter.of(shingles, "shingle"), sizes)
    counts = corpus.select("text").mapInArrow(count_fn, "shingle long, count long")
    frequencies = counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    return (
        join_lookup(shingles, frequencies, "shingle", "left")
        .groupBy("words", "item_ids")
        .agg(F.min(struct("frequency", "shingle", "offset")).alias("rarest"))
        .filter("rarest.frequency IS NOT NULL")
        .select("rarest.shingle", "rarest.offset", "words", "item_ids")
    )


def _hash_shingles(words: Words, size: int) -> np.ndarray:
    """Hash every shingle of ``size`` words, including those that cross text boundaries."""
    hashes = word_hashes = words.hashes
    for shift in range(1, size):
        hashes = hash_pairs(hashes[:-1], word_hashes[shift:])
    return hashes


def _iter_passages(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield passage words in chunks, since overlapping passages can far exceed the input size."""
    for rows in slices_by_size(words.extents(starts, starts + lengths - 1)):
        yield rows, to_list_array(
            words.spellings(ranges(starts[rows], lengths[rows])), lengths[rows]
        )


def _extract_item_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in split_batches(batches, "text"):
        words = Words(items["text"], SEPARATORS)
        length = np.minimum(words.counts, window_words)
        for size in range(1, SHINGLE_WORDS + 1):
            n_windows = (words.counts - length + 1) * (
                np.minimum(length, SHINGLE_WORDS) == size
            )
            starts = ranges(np.cumsum(words.counts) - words.counts, n_windows)
            item_idx = words.text[starts]
            hashes = _hash_shingles(words, size)
            for rows, passages in _iter_passages(words, starts, length[item_idx]):
                counts = length[item_idx[rows]] - size + 1
                shingles = pa.array(hashes[ranges(starts[rows], counts)])
                yield pa.record_batch(
                    {
                        "item_id": items["item_id"].take(item_idx[rows]),
                        "words": passages,
                        "shingles": to_list_array(shingles, counts),
                    }
                )


def _filter_shingles(
    words: Words, size: int, wanted: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of the shingles that pass the Bloom filter."""
    hashes = _hash_shingles(words, size)
    starts = wanted.passing(hashes)
    starts = starts[words.text[starts] == words.text[starts + size - 1]]
    return starts, hashes[starts]


def _count_shingles(
    wanted: BloomFilter, sizes: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, "text"):
        words = Words(docs["text"], SEPARATORS)
        for size in sizes:
            shingles, counts = np.unique(
                _filter_shingles(words, size, wanted)[1], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "count": counts})


def _probe(
    wanted: BloomFilter,
    sizes: list[int],
    window_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a null-shingle row per document, plus a row per prefix shingle with its context."""
    for docs in split_batches(batches, "text"):
        words = Words(docs["text"], SEPARATORS)
        doc_starts = np.cumsum(words.counts) - words.counts
        doc_cols = [docs["doc_id"], docs["digest"], pa.array(words.counts)]
        names = [
            "doc_id",
            "digest",
            "n_words",
            "shingle",
            "position",
            "context_start",
            "context",
        ]
        nulls = [
            pa.nulls(len(docs), dtype)
            for dtype in [pa.int64()] * 3 + [pa.list_(pa.string())]
        ]
        yield pa.record_batch([*doc_cols, *nulls], names)
        for size in sizes:
            starts, hashes = _filter_shingles(words, size, wanted)
            doc_idx = words.text[starts]
            position = starts - doc_starts[doc_idx]
            # A shorter shingle is an entire window, so it needs no surrounding context.
            margin = window_words - size if size == SHINGLE_WORDS else 0
            context_start = np.maximum(position - margin, 0)
            length = (
                np.minimum(position + size + margin, words.counts[doc_idx])
                - context_start
            )
            for rows, context in _iter_passages(
                words, doc_starts[doc_idx] + context_start, length
            ):
                matched_doc_cols = [column.take(doc_idx[rows]) for column in doc_cols]
                shingle_cols = [
                    hashes[rows],
                    position[rows],
                    context_start[rows],
                    context,
                ]
                yield pa.record_batch([*matched_doc_cols, *shingle_cols], names)
