"""Detect near-duplicate embeddings using proximity graphs over overlapping cluster shards.

1. Deduplicate identical vectors and cluster the rest within each label. A vector near a boundary is assigned
   to several clusters (shards). A dense cluster that cannot be split further is partitioned into blocks.
2. Build a robustly pruned graph for each block, then merge each vector's neighbour lists.
3. Search the blocks of each vector's shards. Candidate pairs are verified in double precision and counted
   only in the first shard that contains both vectors. Each task emits only counts and a spanning forest.
4. Measure recall by running a brute-force search for a sample of the vectors.
"""

from __future__ import annotations

import warnings
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm import proximity_graph
from docintake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    smallest_reachable,
)
from docintake.llm.embedding_audit import RecallAudit, find_exact_links
from docintake.llm.embedding_shards import (
    IndexSettings,
    assign_bucket,
    assign_overlapping_shards,
)
from docintake.llm.rows import (
    repartition_for_compute,
    group_exact_duplicates,
    deduplicate_by_id,
)
from docintake.llm.vectors import to_unit_vectors
from docintake.operators.graphs import find_connected_components
from docintake.operators.skew import join_lookup, filter_by_ids
from docintake.session import materialize

_MAX_ATTEMPTS = 3


def _build_index(
    vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return one row per vector with its ``places`` (shard, block, block count) and merged graph ``neighbours``."""

    def index_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        graph = proximity_graph.build_graph(
            to_unit_vectors(block["vector"]), settings.degree, settings.beam
        )
        is_edge = graph < len(block)
        neighbours = to_list_array(
            block["id"].to_numpy()[graph[is_edge]],
            lengths_to_offsets(is_edge.sum(axis=1)),
        )
        return block.select(["id", "shard", "block", "n_blocks"]).append_column(
            "neighbours", neighbours
        )

    n_blocks = F.ceil(F.col("size") / (2 * settings.shard_size))
    members = assign_overlapping_shards(vectors, threshold, settings)
    with_blocks = members.withColumns(
        {"block": assign_bucket(n_blocks), "n_blocks": n_blocks}
    )
    blocks = repartition_for_compute(with_blocks, "shard", "block").groupBy(
        "shard", "block"
    )
    graphs = blocks.applyInArrow(
        index_block,
        "id bigint, shard string, block bigint, n_blocks bigint, neighbours array<bigint>",
    )
    merged_graph = graphs.groupBy("id").agg(
        F.collect_list(F.struct("shard", "block", "n_blocks")).alias("places"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("neighbours")))).alias(
            "neighbours"
        ),
    )
    return vectors.drop("space").join(materialize(merged_graph), "id")


def _shares_earlier_shard(queries: pa.Table, block: pa.Table) -> np.ndarray:
    """Return a mask of the (query, block vector) pairs that also share a shard sorting before the current one."""
    shards = pc.unique(pc.list_flatten(block["earlier"]))

    def build_membership_matrix(table: pa.Table) -> np.ndarray:
        matrix = np.zeros((len(table), len(shards) + 1), np.float32)
        columns = pc.index_in(pc.list_flatten(table["earlier"]), shards).fill_null(
            len(shards)
        )
        matrix[
            np.repeat(np.arange(len(table)), pc.list_value_length(table["earlier"])),
            columns.to_numpy(),
        ] = 1
        return matrix[:, :-1]

    return build_membership_matrix(queries) @ build_membership_matrix(block).T > 0


def _build_block_graph(block: pa.Table) -> np.ndarray:
    """Build the subgraph induced by ``block`` from the merged neighbour lists. ``block`` must be sorted by id."""
    ids, (neighbours, degrees) = block["id"].to_numpy(), flatten_lists(
        block["neighbours"]
    )
    is_in_block = np.isin(neighbours, ids)
    sources = np.repeat(np.arange(len(ids)), degrees)[is_in_block]
    return proximity_graph.edges_to_graph(
        len(ids), sources, np.searchsorted(ids, neighbours[is_in_block])
    )


def _find_verified_links(
    queries: pa.Table, block: pa.Table, threshold: float, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices into ``queries`` and ``block`` of the verified links counted in this shard."""
    # Also expand points slightly out of range, as they may be the only path to a point within range.
    search = partial(
        proximity_graph.range_search,
        to_unit_vectors(block["vector"]),
        _build_block_graph(block),
        beam_width,
        min_cosine=1 - 1.5 * (1 - threshold) - 1e-4,
    )
    if queries is block:
        is_candidate = search()
        is_candidate = np.triu(is_candidate | is_candidate.T, 1)
    else:
        is_candidate = search(outsiders=to_unit_vectors(queries["vector"]))
    query_idx, candidate_idx = np.nonzero(
        is_candidate & ~_shares_earlier_shard(queries, block)
    )
    float64_vectors = (
        to_unit_vectors(table["vector"], np.float64) for table in (queries, block)
    )
    is_link = (
        proximity_graph.pair_cosines(*float64_vectors, query_idx, candidate_idx)
        >= threshold
    )
    return query_idx[is_link], candidate_idx[is_link]


def _search_index(
    index: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return, per linked vector and task, the partial ``n_links`` and the local component root (``other``)."""

    def search_block(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
        queries, block = (
            tile.filter(pc.equal(tile["block"], tile[block_col]))
            for block_col in ("asking", "searched")
        )
        block_start = len(tile) - len(block)
        src = dst = np.empty(0, np.int64)
        if len(queries) and len(block):
            src, dst = _find_verified_links(
                queries if block_start else block, block, threshold, settings.beam
            )
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        dst = dst + block_start
        n_links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        is_non_probe = (copies[src] > 0) & (copies[dst] > 0)
        roots = ids[smallest_reachable(len(ids), src[is_non_probe], dst[is_non_probe])]
        return pa.table(
            {"id": ids, "other": roots, "n_links": n_links.astype(np.int64)}
        ).filter(n_links > 0)

    assignments = index.select(
        "id",
        "copies",
        "vector",
        "neighbours",
        F.col("places.shard").alias("shards"),
        F.inline("places"),
    )
    replicated = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    tiles = replicated.select(
        *("id", "copies", "vector", "neighbours", "shard", "block"),
        F.filter("shards", lambda shard: shard < F.col("shard")).alias("earlier"),
        F.least("block", "partner").alias("asking"),
        F.greatest("block", "partner").alias("searched"),
    )
    tile_keys = ["shard", "asking", "searched"]
    grouped = repartition_for_compute(tiles, *tile_keys).groupBy(*tile_keys)
    return materialize(
        grouped.applyInArrow(search_block, "id bigint, other bigint, n_links bigint")
    )


def _search_with_recall_audit(
    vectors: DataFrame, queries: DataFrame, threshold: float, settings: IndexSettings
) -> tuple[DataFrame, float]:
    """Return the links from :func:`_search_index` and their measured recall, falling back to brute-force search."""
    audit = RecallAudit(queries, vectors, threshold)
    for _ in range(_MAX_ATTEMPTS):
        links = _search_index(
            _build_index(audit.indexed, threshold, settings), threshold, settings
        )
        if (recall := audit.recall(links)) is None:
            break
        if recall >= settings.min_recall:
            return links, recall
        settings = settings.widened()
    else:
        warnings.warn(
            f"The search found only {recall:.0%} of the audited links; comparing exactly.",
            stacklevel=3,
        )
    return materialize(find_exact_links(vectors, vectors, threshold)), 1.0


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each vector with its comparison ``space`` (null if not comparable) and its exact-duplicate group."""
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").alias("vector"),
        "label",
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("vector", lambda value: value != 0)
    space = F.when(
        is_valid,
        F.concat(
            F.size("vector").cast("string"), F.lit(":"), F.col("label").cast("string")
        ),
    )
    hashes = (
        F.xxhash64(F.lit(seed), "space", "vector").alias(f"hash{seed}")
        for seed in range(2)
    )
    with_space = deduplicate_by_id(vectors, "id", ["label", "vector"]).select(
        "id", "vector", space.alias("space")
    )
    fingerprinted = with_space.withColumn(
        "fingerprint", F.when(F.isnotnull("space"), F.struct(*hashes))
    )
    return materialize(group_exact_duplicates(fingerprinted).drop("fingerprint"))


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link same-label ``embeddings`` (``vec_id``, ``embedding``, ``label``) with cosine similarity >= ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its connected
    component), ``kept`` (whether the two ids are equal) and ``audit_recall``. There are no false positives.
    The audit runs a brute-force search for every vector whose id is divisible by ``audit_every``, plus a sample
    of ``audit_queries`` vectors. If recall is below ``min_recall``, the search is retried with wider settings.
    After three attempts it warns and falls back to an exact all-pairs comparison. Centroids are fitted on
    about 8,192 vectors per shard.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label are never
    linked, and neither are vectors of different dimensions. Rows with a null id are dropped; for duplicate
    ids, the row with the greatest label and vector is kept. Other columns are ignored, and an empty input
    returns no rows.
    """
    prepared = _prepare_vectors(embeddings)
    vectors = prepared.filter("id = original AND space IS NOT NULL").select(
        "id", "copies", "vector", "space"
    )
    systematic_sample = prepared.filter(F.col("id") % settings.audit_every == 0).select(
        F.col("original").alias("id")
    )
    hash_sample = (
        vectors.select("id").orderBy(F.xxhash64("id")).limit(settings.audit_queries)
    )
    links, recall = _search_with_recall_audit(
        vectors,
        materialize(filter_by_ids(vectors, systematic_sample.union(hash_sample))),
        threshold,
        settings,
    )

    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    with_components = link_counts.join(
        find_connected_components(links.select("id", "other")), "id", "left"
    )
    representatives = materialize(with_components.withColumnRenamed("id", "original"))
    members = prepared.select("id", "original", "copies")
    component = F.coalesce("component", "original")
    return join_lookup(
        members, representatives, ["original"], "left", spread_by=["id"]
    ).select(
        F.col("id").alias("vec_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
        F.lit(recall).cast("double").alias("audit_recall"),
    )
