"""Find near-duplicate embeddings with E8 lattice hashing and verify them by cosine similarity.

Exact duplicates are collapsed first. Cell keys are shuffled without their vectors, which are joined
back only for cells with multiple candidates. In each cell, the vectors that hash to it (hosts) are
compared with all that probe it (guests). Skewed cells are split into tiles for separate tasks, and
tasks return neighbour counts and a spanning forest instead of pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from comptoir.llm.batches import to_list_array
from comptoir.llm.components import lowest_reachable, local_connected_components
from comptoir.llm.lattice import LatticeHash
from comptoir.operators.joins import join_lookup
from comptoir.sources.scratch import stage

VECTORS_PER_SLICE = 512
_IS_VALID_VECTOR = """
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)
"""
_DIGEST = "array(xxhash64(0, label, embedding), xxhash64(1, label, embedding))"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    lattice: LatticeHash = LatticeHash(),
    tile_size: int = 512,
) -> DataFrame:
    """Link rows that share a label and have cosine similarity >= ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns, per row: ``vec_id``,
    ``n_links`` (the number of direct neighbours), ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether the row has that id). Pairs below the threshold are never
    linked directly, and ``tile_size`` only affects how the work is partitioned.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are
    separate, linked vectors; a row with a null id can be linked but is never kept. Extra columns
    are ignored, and empty input returns no rows.
    """
    hashed = vectors.selectExpr(
        "vec_id",
        "embedding",
        "label",
        f"if({_IS_VALID_VECTOR}, {_DIGEST}, NULL) AS digest",
    )

    @arrow_udf("array<long>")
    def compute_cells(embeddings: pa.Array, label_hashes: pa.Array) -> pa.Array:
        return _hash_to_cells(embeddings, label_hashes.to_numpy(), lattice, threshold)

    nodes = stage(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        .withColumn("cells", compute_cells("embedding", xxhash64("label")))
        .withColumn("node", monotonically_increasing_id())
    )
    verify = partial(_verify_candidates, threshold, lattice.probes)
    tile_pairs = _build_tile_pairs(nodes, lattice.probes, tile_size)
    edges = stage(tile_pairs.mapInArrow(verify, "a long, b long, partners long"))
    degrees = edges.groupBy(col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    components = lowest_reachable(nodes, edges.select("a", "b").distinct())
    linked = (
        nodes.join(degrees.join(components, "node"), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + nvl(partners, 0) AS n_links",
            "nvl(lowest, id) AS lowest",
        )
        .filter("n_links > 0")
    )
    return (
        join_lookup(hashed.select("vec_id", "digest"), linked, "digest", "left")
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(lowest, vec_id) AS component_id",
        )
        .withColumn("kept", expr("nvl(vec_id = component_id, false)"))
    )


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_to_cells(
    embeddings: pa.ListArray,
    label_hashes: np.ndarray,
    lattice: LatticeHash,
    threshold: float,
) -> pa.ListArray:
    keys = np.empty((len(embeddings), lattice.tables, lattice.probes), np.int64)
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for rows in np.array_split(indices, len(indices) // VECTORS_PER_SLICE + 1):
            keys[rows] = lattice.cells(
                _to_unit_vectors(embeddings.take(rows)), threshold
            )
    keys += label_hashes[:, None, None]
    return to_list_array(
        pa.array(keys.ravel()), np.full(len(keys), lattice.tables * lattice.probes)
    )


def _build_tile_pairs(nodes: DataFrame, probes: int, tile_size: int) -> DataFrame:
    """Build ``hosts`` and ``guests`` arrays to compare, each up to about ``tile_size`` vectors."""
    cell_probes = nodes.selectExpr("node", "posexplode(cells) AS (place, cell)")
    is_primary = col("place") % probes == 0
    candidate_cells = (
        cell_probes.groupBy("cell")
        .agg(count("*").alias("visitors"), bool_or(is_primary).alias("inhabited"))
        .filter("inhabited AND visitors > 1")
        .select("cell", ceil(col("visitors") / tile_size).alias("tiles"))
    )
    probes_by_node = (
        join_lookup(cell_probes, candidate_cells, "cell")
        .groupBy("node")
        .agg(collect_list(struct("cell", "place", "tiles")).alias("visits"))
    )
    pairs_sql = (
        "transform(sequence(0, tiles - 1), other -> struct({} AS host, {} AS guest))"
    )
    guest_pairs = expr(pairs_sql.format("other", "tile"))
    host_pairs = expr(pairs_sql.format("tile", "other"))
    tile_pairs = when(is_primary, array_union(host_pairs, guest_pairs)).otherwise(
        guest_pairs
    )
    cells_prefix = expr(f"slice(cells, 1, place - place % {probes} + {probes})")
    vector = struct("node", "copies", "embedding", cells_prefix.alias("cells"))
    return (
        nodes.join(probes_by_node, "node")
        .selectExpr("node", "copies", "embedding", "cells", "inline(visits)")
        .withColumn("tile", pmod(xxhash64("node"), "tiles"))
        .select("*", inline(tile_pairs))
        .groupBy("cell", expr(f"place div {probes}"), "host", "guest")
        .agg(
            collect_list(when(is_primary & expr("tile = host"), vector)).alias("hosts"),
            collect_list(when(expr("tile = guest"), vector)).alias("guests"),
        )
        .filter("size(hosts) > 0 AND size(guests) > 0")
        .select("hosts", "guests")
    )


class _Tile:
    def __init__(self, vectors: pa.StructArray, probes: int) -> None:
        self.nodes = vectors.field("node").to_numpy()
        self.copies = vectors.field("copies").to_numpy()
        self.units = _to_unit_vectors(vectors.field("embedding"))
        self.cells = (
            vectors.field("cells")
            .flatten()
            .to_numpy()
            .reshape(len(vectors), -1, probes)
        )


def _find_new_links(
    hosts: _Tile, guests: _Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of similar pairs that first collide here, so each is counted once."""
    host_idx, guest_idx = np.nonzero(hosts.units @ guests.units.T >= threshold)
    current_table = hosts.cells.shape[1] - 1
    for table in range(current_table + 1):
        host_cells = hosts.cells[host_idx, table]
        guest_cells = guests.cells[guest_idx, table]
        reverse_collision = (host_cells == guest_cells[:, :1]).any(1)
        if table < current_table:
            is_duplicate = reverse_collision | (guest_cells == host_cells[:, :1]).any(1)
        else:
            is_duplicate = reverse_collision & (
                guests.nodes[guest_idx] <= hosts.nodes[host_idx]
            )
        host_idx = host_idx[~is_duplicate]
        guest_idx = guest_idx[~is_duplicate]
    return host_idx, guest_idx


def _verify_candidates(
    threshold: float, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidates in each tile pair by cosine similarity.

    Yields each linked node ``a``, its local root ``b`` and its direct neighbour count ``partners``.
    """
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for tile_pair in zip(batch["hosts"], batch["guests"]):
            hosts, guests = (_Tile(tile.values, probes) for tile in tile_pair)
            host_idx, guest_idx = _find_new_links(hosts, guests, threshold)
            nodes, roots = local_connected_components(
                hosts.nodes[host_idx], guests.nodes[guest_idx]
            )
            degrees = np.zeros_like(nodes)
            np.add.at(
                degrees,
                nodes.searchsorted(hosts.nodes[host_idx]),
                guests.copies[guest_idx],
            )
            np.add.at(
                degrees,
                nodes.searchsorted(guests.nodes[guest_idx]),
                hosts.copies[host_idx],
            )
            results.append((nodes, roots, degrees))
        yield pa.record_batch(list(np.hstack(results)), ["a", "b", "partners"])
