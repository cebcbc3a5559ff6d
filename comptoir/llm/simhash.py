"""Detect near-duplicate documents with SimHash, using multi-index hashing for exact search.

Each fingerprint is split into segments that each key one hash table (Norouzi, Punjani and Fleet,
2012). Two close fingerprints are even closer in at least one segment, so probing a small Hamming
ball around each segment finds every match. Candidates are then verified on the full distance.

Fingerprints are deduplicated before the search. Skewed buckets are split into tiles that are
compared in separate tasks, and tasks return a spanning forest of their edges instead of all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, explode, expr
from xxhash import xxh64_intdigest

from comptoir.llm.batches import map_texts, to_utf8
from comptoir.llm.components import lowest_reachable, local_connected_components
from comptoir.llm.rows import document_key, fetch_documents
from comptoir.operators.joins import join_lookup
from comptoir.sources.scratch import stage

BITS = 64
HASH_SEED = 42
# Tile pairs with at most this many candidates are filtered in the join, before reaching Python.
FEW_PAIRS = 64


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    ``segments`` and ``tile_size`` affect performance only, never the result. Segments should be
    about log2(documents) bits long: use two instead of three for a billion documents or more.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segments: int = 3
    tile_size: int = 512

    def fingerprint(self, text: Column) -> Column:
        """Return a long with the bits set in more than half of the text's XXH64 shingle hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words
        forms a single shingle. A null text or one without words has fingerprint zero.
        """
        return map_texts(
            partial(_compute_fingerprints, self.shingle_words), "long", text
        )

    def balls(self) -> dict[int, list[int]]:
        """Map each segment's bit mask to the bit flips that enumerate its Hamming ball.

        The sum of (radius + 1) over all segments exceeds ``max_distance``, so every matching pair
        is within the radius of at least one segment.
        """
        balls = {}
        for index, bits in enumerate(np.array_split(np.arange(BITS), self.segments)):
            radius = (self.max_distance - index) // self.segments
            bit_masks = (np.int64(1) << bits).tolist()
            if radius >= 0:
                flips_by_count = (
                    combinations(bit_masks, count) for count in range(radius + 1)
                )
                balls[sum(bit_masks)] = [
                    sum(flip) for flips in flips_by_count for flip in flips
                ]
        return balls


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    Texts are hashed in full, and those without words are matched like any others. Duplicate rows
    and ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    fingerprints = stage(
        docs.select("doc_id", simhash.fingerprint(col("text")).alias("node"))
    )
    nodes = stage(fingerprints.groupBy("node").agg(F.min("doc_id").alias("id")))
    components = lowest_reachable(nodes, _find_links(nodes, simhash))
    groups = nodes.join(components, "node", "left").selectExpr(
        "node", "coalesce(lowest, id) AS component_id"
    )
    return join_lookup(fingerprints, groups, "node").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the lowest id in each near-duplicate group, with all its columns.

    Null ids sort last, and content hashes break ties between rows with the same id.
    """
    groups = find_near_duplicate_groups(
        docs.select(document_key().alias("doc_id"), "text"), simhash
    )
    canonical_keys = (
        groups.filter("doc_id = component_id").selectExpr("doc_id AS key").distinct()
    )
    return fetch_documents(docs, document_key(), canonical_keys)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for bits, text in zip(fingerprint_bits, to_utf8(texts)):
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint32)
        )
        bits[:] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _find_links(nodes: DataFrame, simhash: SimHash) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the full match graph."""
    balls = simhash.balls()
    masks_sql = ", ".join(f"{mask}L" for mask in balls)
    flips_sql = " ".join(
        f"WHEN {mask}L THEN array({', '.join(f'{flip}L' for flip in ball)})"
        for mask, ball in balls.items()
    )
    key_cols = ["mask", "bits"]
    entries = nodes.selectExpr("node", f"explode(array({masks_sql})) AS mask")
    entries = entries.withColumn("bits", expr("node & mask"))
    sizes = entries.groupBy(key_cols).agg(
        ceil(F.count("*") / simhash.tile_size).alias("tiles")
    )
    skewed_buckets = stage(sizes.filter("tiles > 1"))

    def add_tile_count(df: DataFrame) -> DataFrame:
        return join_lookup(df, skewed_buckets, key_cols, "left", entries).fillna(
            {"tiles": 1}
        )

    tile_index = explode(expr("sequence(0, tiles - 1)"))
    hash_tables = (
        add_tile_count(entries)
        .groupBy(*key_cols, "tiles", expr("pmod(xxhash64(node), tiles)").alias("tile"))
        .agg(collect_list("node").alias("stored"))
    )
    # Matches are symmetric, so probe in ascending order only. "lane" salts each tile's probes.
    probes = (
        hash_tables.selectExpr("*", f"explode(CASE mask {flips_sql} END) AS flip")
        .filter("bits ^ flip > bits OR flip = 0 AND (tiles > 1 OR size(stored) > 1)")
        .selectExpr(
            "mask", "bits ^ flip AS bits", "flip", "tile AS own", "stored AS probing"
        )
        .transform(add_tile_count)
        .withColumn("tile", tile_index)
        .filter("flip != 0 OR own <= tile")
        .selectExpr(*key_cols, "tile", "own % tiles AS lane", "probing")
    )
    is_match = f"bit_count(a ^ b) BETWEEN 1 AND {simhash.max_distance}"
    has_match = f"exists(stored, a -> exists(probing, b -> {is_match}))"
    return (
        probes.join(
            hash_tables.withColumn("lane", tile_index), [*key_cols, "tile", "lane"]
        )
        .filter(f"size(stored) * size(probing) > {FEW_PAIRS} OR {has_match}")
        .select("stored", "probing")
        .mapInArrow(partial(_verify_candidates, simhash.max_distance), "a long, b long")
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for stored, probing in zip(batch["stored"], batch["probing"]):
            a = stored.values.to_numpy()
            b = probing.values.to_numpy()
            distances = np.bitwise_count((a[:, None] ^ b).view(np.uint64))
            rows, columns = np.nonzero(distances <= max_distance)
            forests.append(local_connected_components(a[rows], b[columns]))
        nodes, roots = local_connected_components(*np.hstack(forests))
        yield pa.record_batch({"a": nodes, "b": roots})
