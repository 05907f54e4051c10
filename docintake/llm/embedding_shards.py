"""Cutting the vectors of each space into overlapping shards of bounded size, so that close ones meet in one.

Shards are measured after every split, and only those still too large are split again. Vectors that lie in
one narrow cone cannot be told apart by their directions, so they are clustered by how they differ from
their mean. What stays whole is a clump whose members are mostly linked, where no split could save work.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.llm.proximity_graph import compute_centroids
from docintake.llm.vectors import (
    normalise_rows,
    sample_at_cosine_similarity,
    to_unit_vectors,
)
from docintake.operators.frames import union_all
from docintake.operators.skew import join_lookup
from docintake.session import materialize, materialize_with_metrics

_VECTORS_PER_CLUSTERING_TASK = 8192
_TRIAL_SAMPLE_SIZE = 512


@dataclass(frozen=True)
class IndexSettings:
    """How the search trades time for recall. No setting limits how many links a vector can have."""

    shard_size: int = 768
    clusters_per_split: int = 256
    overlap: int = 2
    degree: int = 16
    beam: int = 20
    audit_every: int = 100
    audit_queries: int = 2000
    min_recall: float = 0.95

    def widened(self) -> IndexSettings:
        """The settings to try when the audit falls short."""
        return replace(
            self, overlap=self.overlap + 1, degree=2 * self.degree, beam=2 * self.beam
        )

    def n_clusters(self, size: int, overlap: int) -> int:
        """How many centres a shard of ``size`` vectors needs if each joins ``overlap`` of them."""
        return min(math.ceil(overlap * size / self.shard_size), self.clusters_per_split)


def assign_bucket(n_parts: Column) -> Column:
    """Which of ``n_parts`` of its shard a vector belongs to."""
    return F.pmod(F.xxhash64("id", "shard"), n_parts)


def _cosine_to_euclidean(cosine):
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _assign_to_centroids(
    points: np.ndarray,
    origin: np.ndarray,
    centres: np.ndarray,
    overlap: int,
    slack: float,
) -> np.ndarray:
    """Whether each point joins each centre: one of its nearest, as seen from ``origin``, and not too far off."""
    distances = _cosine_to_euclidean(normalise_rows(points - origin) @ centres.T)
    is_nearest = np.zeros(distances.shape, bool)
    np.put_along_axis(
        is_nearest,
        np.argsort(distances, axis=1, kind="stable")[:, :overlap],
        True,
        axis=1,
    )
    return is_nearest & (distances <= distances.min(axis=1, keepdims=True) + slack)


def _plan_split(
    points: np.ndarray, size: int, threshold: float, settings: IndexSettings
) -> tuple | None:
    """The arguments of :func:`_joined` for a shard of which ``points`` are a sample, or None to leave it whole."""
    reach = _cosine_to_euclidean(threshold)
    trial = points[:: -(-len(points) // _TRIAL_SAMPLE_SIZE)]

    def shrinks(split: tuple) -> bool:
        return _assign_to_centroids(trial, *split).mean(axis=0).max() <= 3 / 4

    # Centres stay apart, so that a clump of near copies is not scattered over many shards. A centre that is
    # two reaches farther than the nearest cannot be the nearest one of any linked vector.
    centres = compute_centroids(
        points, settings.n_clusters(size, settings.overlap), 1 - 2 * reach**2
    )
    if shrinks(split := (np.float32(0), centres, settings.overlap, 2 * reach)):
        return split
    if (trial @ points.T >= threshold).mean() * size > settings.shard_size / 8:
        return None

    origin = points.mean(axis=0)
    partners = sample_at_cosine_similarity(trial, threshold).astype(np.float32)
    for overlap in range(2 * settings.overlap, settings.clusters_per_split // 8 + 1):
        centres = compute_centroids(
            normalise_rows(points - origin), settings.n_clusters(size, overlap)
        )
        split = origin, centres, overlap, np.inf
        if (
            _assign_to_centroids(trial, *split) & _assign_to_centroids(partners, *split)
        ).any(axis=1).mean() >= (1 + settings.min_recall) / 2:
            return split if shrinks(split) else None
    return None


def _split(sized: DataFrame, threshold: float, settings: IndexSettings) -> DataFrame:
    """Plan each shard's split on a bounded share of it, and send all its vectors to their new shards."""

    def plan(share: pa.Table) -> pa.Table:
        points = to_unit_vectors(share.sort_by("id")["vector"])
        split = _plan_split(points, share["size"][0].as_py(), threshold, settings)
        return share.select(["shard", "size"])[:1].append_column(
            "split", [[pickle.dumps(split)]]
        )

    def assign(share: pa.Table, planned: pa.Table) -> pa.Table:
        split = pickle.loads(planned["split"][0].as_py())
        if split is None or not len(share):
            return share.select([*columns, "shard"]).append_column(
                "is_whole", pa.repeat(True, len(share))
            )
        rows, centres = np.nonzero(
            _assign_to_centroids(to_unit_vectors(share["vector"]), *split)
        )
        shards = pc.binary_join_element_wise(
            pc.cast(centres, pa.string()), share["shard"][0], "/"
        )
        moved = share.select(columns).take(rows).append_column("shard", shards)
        return moved.append_column("is_whole", pa.repeat(False, len(rows)))

    columns = ["id", "copies", "vector"]
    n_shares = F.ceil(F.col("size") / _VECTORS_PER_CLUSTERING_TASK)
    first_shares = sized.filter(assign_bucket(n_shares) == 0).groupBy("shard")
    plans = first_shares.applyInArrow(plan, "shard string, size bigint, split binary")
    per_share = materialize(plans).withColumn(
        "share", F.explode(F.sequence(F.lit(0), n_shares - 1))
    )
    shares = sized.withColumn("share", assign_bucket(n_shares)).groupBy(
        "shard", "share"
    )
    schema = sized.select(*columns, "shard", "is_whole").schema
    return materialize(
        shares.cogroup(per_share.groupBy("shard", "share")).applyInArrow(assign, schema)
    )


def assign_overlapping_shards(
    vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Each vector once for every ``shard`` of its ``space`` that it joins, with that shard's ``size``."""
    members = vectors.withColumnRenamed("space", "shard").withColumn(
        "is_whole", F.lit(False)
    )
    finished = []
    for level in count():
        # A cluster that came out somewhat too large costs less as two blocks than split again.
        is_open = (F.col("size") > (4 if level else 2) * settings.shard_size) & ~F.col(
            "is_whole"
        )
        counted = members.groupBy("shard", "is_whole").agg(F.count("*").alias("size"))
        sizes, found = materialize_with_metrics(counted, open=F.count_if(is_open))
        sized = join_lookup(
            members, sizes.drop("is_whole"), ["shard"], "inner", spread_by=["id"]
        )
        finished.append(sized.filter(~is_open))
        if not found["open"]:
            return union_all(finished).drop("is_whole")
        members = _split(sized.filter(is_open), threshold, settings)
