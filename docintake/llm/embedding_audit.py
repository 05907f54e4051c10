"""Measure the recall of an embedding search against a brute-force search for a sample of query vectors.

Each row has an ``id``, the number of exact duplicates it represents (``copies``), the ``vector`` and its ``space``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm.arrays import smallest_reachable
from docintake.llm.rows import repartition_for_compute
from docintake.llm.vectors import sample_at_cosine_similarity, to_unit_vectors
from docintake.operators.arrow_stages import batched_udf
from docintake.operators.frames import union_all
from docintake.operators.skew import join_lookup
from docintake.session import materialize, materialize_with_metrics

_BLOCK_ROWS, _QUERIES_PER_PRODUCT = 4096, 256
_LEAST_EVIDENCE, _N_PROBES = 100, 200


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copies, is_query = (tile[name].to_numpy() for name in ("id", "copies", "asks"))
    points = to_unit_vectors(tile["vector"], np.float64)
    roots = np.arange(len(ids))
    n_links = np.zeros_like(copies)
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    for batch in np.array_split(queries, len(queries) // _QUERIES_PER_PRODUCT + 1):
        is_link = (points[batch] @ points[candidates].T >= threshold) & (
            ids[batch, None] != ids[candidates]
        )
        n_links[batch], (query_idx, candidate_idx) = is_link @ copies[
            candidates
        ], np.nonzero(is_link)
        roots = smallest_reachable(
            len(ids), roots[batch[query_idx]], roots[candidates[candidate_idx]]
        )[roots]
    return pa.table({"id": ids, "other": ids[roots], "n_links": n_links}).filter(
        (n_links > 0) | (ids != ids[roots])
    )


def find_exact_links(
    queries: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find exact links by comparing every block of ``queries`` with every block of ``vectors`` in the same space.

    Each task returns its partial ``n_links`` per query and, for each linked ``id``, its local component root (``other``).
    """
    is_query = F.col("asks")
    combined = union_all(
        [
            queries.withColumn("asks", F.lit(True)),
            vectors.withColumn("asks", F.lit(False)),
        ]
    )
    n_query_blocks, n_vector_blocks = (
        F.ceil(F.count_if(condition) / _BLOCK_ROWS)
        for condition in (is_query, ~is_query)
    )
    block_counts = (
        combined.groupBy("space")
        .agg(n_query_blocks.alias("across"), n_vector_blocks.alias("down"))
        .filter("across > 0 AND down > 0")
    )
    replicated = join_lookup(
        combined, materialize(block_counts), ["space"], "inner", spread_by=["id"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(id), if(asks, across, down)) AS own",
        "explode(sequence(0, if(asks, down, across) - 1)) AS met",
    )
    tiles = replicated.selectExpr(
        *combined.columns, "if(asks, own * down + met, met * down + own) AS tile"
    )
    grouped = repartition_for_compute(tiles, "space", "tile").groupBy("space", "tile")
    return grouped.applyInArrow(
        lambda tile: _compare_tile(tile, threshold),
        "id bigint, other bigint, n_links bigint",
    )


class RecallAudit:
    """Ground-truth link counts for ``queries``, used to measure the recall of searches over ``indexed``.

    If fewer than 100 queries have a link, the sample is too small to be reliable, so synthetic probes are added
    with a similarity to some queries just above the threshold. Probes have zero ``copies``, so they do not
    affect the link counts of other vectors.
    """

    def __init__(
        self, queries: DataFrame, vectors: DataFrame, threshold: float
    ) -> None:
        def count_links(query_df: DataFrame) -> DataFrame:
            links = find_exact_links(query_df, vectors, threshold).filter("n_links > 0")
            return links.groupBy("id").agg(F.sum("n_links").alias("n_true"))

        def perturb_vector(probe_id: int, vector: list[float]) -> list[float]:
            return sample_at_cosine_similarity(
                to_unit_vectors(pa.array([vector]), np.float64),
                0.1 + 0.9 * threshold,
                probe_id,
            )[0].tolist()

        self.indexed = vectors
        self._truth, metrics = materialize_with_metrics(
            count_links(queries), linked=F.count("*")
        )
        if metrics["linked"] < _LEAST_EVIDENCE:
            probe_sources = (
                queries.withColumn("id", F.xxhash64("id"))
                .orderBy("id")
                .limit(_N_PROBES)
            )
            probe_columns = {
                "vector": batched_udf(perturb_vector, "array<float>")("id", "vector"),
                "copies": F.lit(0),
            }
            probes = materialize(
                probe_sources.join(vectors, "id", "left_anti").withColumns(
                    probe_columns
                )
            )
            self.indexed, self._truth = vectors.unionByName(probes), self._truth.union(
                materialize(count_links(probes))
            )

    def recall(self, links: DataFrame) -> float | None:
        """Return the lower of micro- and macro-averaged recall, so large groups cannot mask misses in small ones."""
        found_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_found"))
        counts = self._truth.join(found_counts, "id", "left").fillna(0)
        return counts.selectExpr(
            "least(sum(n_found) / sum(n_true), avg(n_found / n_true))"
        ).first()[0]
