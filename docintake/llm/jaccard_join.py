"""Exact Jaccard self-join on word shingles, computed as a blocked product of the incidence matrix and its transpose.

The matrix has one row per document and one column per shingle, so the product holds the overlap of
every document pair. Nearly all overlaps are zero or below the threshold, so bounds derived from the
set sizes prune the blocks to multiply:

1. Deduplicate identical rows.
2. Drop rows with too few shared shingles, since a column with a single entry contributes to no overlap.
3. Apply prefix filtering: with columns sorted by ascending document frequency, similar rows must share
   one of their first few columns. Prefix columns with the same first row form a block with their rows.
4. Split each block into tiles of bounded size. A task multiplies the full rows of one tile, accumulates
   their overlaps, and emits a spanning forest of the pairs that meet the threshold.
5. For large blocks, prefilter each pair of tiles using compact sketches. Multiply only the rows that
   could still connect separate components, given the minimum overlap their sizes require.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docintake.llm.arrays import (
    to_list_array,
    flatten_lists,
    groups,
    runs,
    smallest_reachable,
)
from docintake.llm.parity_sketches import min_symmetric_differences, parity_sketches
from docintake.llm.rows import (
    repartition_for_compute,
    filter_by_ids,
    group_exact_duplicates,
    deduplicate_by_id,
    batched_text_udf,
    repartition_if_small,
)
from docintake.llm.unshared_shingles import count_unshared_shingles
from docintake.llm.words import (
    WHITESPACE_TRANSLATION,
    tokenize_words,
    build_shingle_sets,
)
from docintake.operators.graphs import find_connected_components
from docintake.operators.skew import join_lookup
from docintake.session import materialize, materialize_with_metrics

_DENSE_PANEL_COLUMNS = 4096
# Dense multiplication is cheaper for columns present in more than this fraction of a tile's rows.
_DENSITY_THRESHOLD = 1 / 16
# Sketches are small enough for one task to process two bands of this many tiles.
_TILES_PER_BAND = 8
_PENDING_TILES_SCHEMA = pa.schema(
    {"block": pa.int64(), "tile": pa.list_(pa.int64()), "ids": pa.list_(pa.int64())}
)


def overlap_counts(entries: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the strict upper triangle of the product of a sparse binary matrix and its transpose.

    ``entries`` holds the concatenated column ids of all rows. Outer products of sparse columns are
    accumulated entry by entry, while dense columns are multiplied in panels.
    """
    n_rows = len(sizes)
    order = np.argsort(entries, kind="stable")
    rows = np.repeat(np.arange(n_rows), sizes)[order]
    starts, doc_freqs = runs(entries[order])
    is_dense = doc_freqs > max(1, n_rows * _DENSITY_THRESHOLD)
    overlaps = np.zeros((n_rows, n_rows), np.int64)

    column_ends = np.repeat(starts + doc_freqs, doc_freqs)
    sparse_indices = np.flatnonzero(np.repeat(~is_dense, doc_freqs))
    offset = 1
    while len(
        sparse_indices := sparse_indices[
            sparse_indices + offset < column_ends[sparse_indices]
        ]
    ):
        np.add.at(
            overlaps.ravel(),
            rows[sparse_indices] * n_rows + rows[sparse_indices + offset],
            1,
        )
        offset += 1

    dense_rows = rows[np.repeat(is_dense, doc_freqs)]
    panels, columns = np.divmod(
        np.repeat(np.arange(is_dense.sum()), doc_freqs[is_dense]), _DENSE_PANEL_COLUMNS
    )
    for start, length in zip(*runs(panels)):
        panel_slice = slice(start, start + length)
        panel = np.zeros((n_rows, columns[panel_slice][-1] + 1), np.float32)
        panel[dense_rows[panel_slice], columns[panel_slice]] = 1
        overlaps += (panel @ panel.T).astype(np.int64)
    return np.triu(overlaps, 1)


@dataclass(frozen=True)
class _JaccardJoin:
    width: int
    threshold: Fraction
    tile_rows: int
    tile_entries: int

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_sets(
            tokenize_words(texts, WHITESPACE_TRANSLATION), self.width
        )

    def _reaches(self, numerator, denominator):
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def describe(self, texts: DataFrame) -> DataFrame:
        """Return each document's shingle count (``size``) and the smallest id with the same set (``original``)."""

        def fingerprint_shingles(texts: pa.Array):
            hashes, offsets = self._shingles(texts)
            sets = (hashes[start:end] for start, end in pairwise(offsets.tolist()))
            return np.diff(offsets), [
                xxhash.xxh3_128_digest(values) if len(values) else None
                for values in sets
            ]

        set_summary = batched_text_udf(
            fingerprint_shingles, "size bigint, fingerprint binary"
        )("text")
        rows = materialize(
            repartition_if_small(texts)
            .select("id", set_summary.alias("set"))
            .select("id", "set.*")
        )
        return materialize(
            group_exact_duplicates(rows).select("id", "size", "original")
        )

    def promising_rows(self, texts: DataFrame, doc_stats: DataFrame) -> DataFrame:
        """Return the candidate matrix rows (``id``, ``shingles``) with enough shared shingles to meet the threshold."""
        canonical_docs = doc_stats.where("id = original AND size > 0")
        n_entries = canonical_docs.agg(F.sum("size")).first()[0] or 0
        distinct_texts = filter_by_ids(
            texts, doc_stats.where("id != original").select("id"), "left_anti"
        )
        unshared_counts = count_unshared_shingles(
            repartition_if_small(distinct_texts), self._shingles, n_entries
        )
        shingle_counts = canonical_docs.join(unshared_counts, "id", "left")
        n_shared = F.col("size") - F.coalesce("n_unshared", F.lit(0))
        candidate_ids = shingle_counts.where(
            self._reaches(n_shared, F.col("size"))
        ).select("id")
        candidates = filter_by_ids(texts, candidate_ids, "left_semi")

        def list_shingles(texts: pa.Array):
            hashes, offsets = self._shingles(texts)
            return (
                np.diff(offsets),
                to_list_array(hashes.view(np.int64), offsets),
                parity_sketches(hashes, offsets),
            )

        row = batched_text_udf(
            list_shingles, "size bigint, shingles array<bigint>, sketch binary"
        )("text")
        return materialize(
            candidates.select("id", row.alias("row")).select("id", "row.*")
        )

    def blocks(self, rows: DataFrame) -> DataFrame:
        """Assign ids to blocks so that every pair meeting the threshold shares at least one ``block``."""
        size = F.col("size")
        remaining = F.col("remaining")
        entries = rows.select("id", F.explode("shingles").alias("shingle"))
        doc_freqs = (
            entries.groupBy("shingle")
            .agg(F.count("*").alias("height"))
            .where("height > 1")
        )
        shared = join_lookup(entries, doc_freqs, ["shingle"], "inner", spread_by=["id"])
        shingles_by_freq = F.sort_array(
            F.collect_list(F.struct("height", "shingle"))
        ).getField("shingle")
        ordered = (
            shared.groupBy("id")
            .agg(shingles_by_freq.alias("shared"))
            .join(rows.select("id", "size"), "id")
        )
        exploded = ordered.select(
            "id",
            "size",
            F.size("shared").cast("long").alias("n"),
            F.posexplode("shared"),
        )
        # Prefix filter: from their first shared column onward, both rows need enough entries to cover the overlap.
        # The minimum overlap is the threshold fraction of the larger row, and a higher fraction of the smaller one.
        prefixes = materialize(
            exploded.select(
                "id",
                "size",
                F.col("col").alias("shingle"),
                (F.col("n") - F.col("pos")).alias("remaining"),
            )
            .where(self._reaches(remaining, size))
            .select(
                "id",
                "size",
                "shingle",
                self._reaches(remaining, 2 * size - remaining).alias("as_smaller"),
            )
        )
        shingle_stats = prefixes.groupBy("shingle").agg(
            F.count("*").alias("height"),
            F.min(F.when(F.col("as_smaller"), F.col("id"))).alias("block"),
            F.min(F.when(F.col("as_smaller"), size)).alias("least"),
            F.max(F.when(F.col("as_smaller"), size)).alias("most"),
        )
        blocking_keys = shingle_stats.where("height > 1 AND block IS NOT NULL")
        joined = join_lookup(
            prefixes, blocking_keys, ["shingle"], "inner", spread_by=["id"]
        )
        size_filtered = joined.where(
            (size >= F.col("least")) & self._reaches(F.col("most"), size)
        )
        load = F.greatest(
            F.least(size / self.tile_entries, F.lit(1 / 2)), F.lit(1 / self.tile_rows)
        )
        return materialize(
            size_filtered.select("block", "id", load.alias("load")).distinct()
        )

    def multiply(self, tiles: DataFrame, rows: DataFrame) -> DataFrame:
        """Return spanning forest edges (``id``, ``other``) for the matches in each ``tile`` of each ``block``."""

        def multiply_tile(tile: pa.Table) -> pa.Table:
            ids, (entries, sizes) = tile["id"].to_numpy(), flatten_lists(
                tile["shingles"]
            )
            overlaps = overlap_counts(entries, sizes)
            is_match = self._reaches(overlaps, sizes[:, None] - overlaps + sizes)
            roots = ids[smallest_reachable(len(ids), *np.nonzero(is_match))]
            return pa.table({"id": ids[roots != ids], "other": roots[roots != ids]})

        tile_shingles = tiles.select("block", "tile", "id").join(
            rows.select("id", "shingles"), "id"
        )
        return tile_shingles.groupBy("block", "tile").applyInArrow(
            multiply_tile, "id bigint, other bigint"
        )

    def _may_link(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        left_size = left["size"].to_numpy()[:, None]
        right_size = right["size"].to_numpy()
        min_diff = min_symmetric_differences(
            left["sketch"].to_pylist(), right["sketch"].to_pylist()
        )
        min_diff = np.maximum(min_diff, abs(left_size - right_size))
        total_size = left_size + right_size
        is_cross_group = left["group"].to_numpy()[:, None] != right["group"].to_numpy()
        return is_cross_group & self._reaches(
            total_size - min_diff, total_size + min_diff
        )

    def open_tiles(
        self, members: DataFrame, components: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Build tiles covering each block's row pairs not yet connected in ``components`` or pruned by sketches."""

        def prefilter_tile_pairs(table: pa.Table) -> pa.Table:
            tiles = {
                tile_id: table.take(idx)
                for tile_id, idx in groups(table["own"].to_numpy())
            }
            candidates = []
            block, bands, n_outside = (
                table[name][0].as_py() for name in ("block", "bands", "n_outside")
            )
            for pair in combinations_with_replacement(tiles, 2):
                if (
                    pair[0] < n_outside
                    and [tile_id // _TILES_PER_BAND for tile_id in pair] == bands
                ):
                    may_match = self._may_link(*map(tiles.get, pair))
                    ids = (
                        tiles[tile_id]["id"].to_numpy()[may_match.any(axis)]
                        for tile_id, axis in zip(pair, (1, 0))
                    )
                    candidates.append(
                        {"block": block, "tile": pair, "ids": np.union1d(*ids)}
                    )
            return pa.Table.from_pylist(candidates, _PENDING_TILES_SCHEMA)

        sketches = _assign_tiles(members, components).join(
            rows.select("id", "size", "sketch"), "id"
        )
        band = F.floor(F.col("own") / _TILES_PER_BAND)
        n_outside = F.col("n_outside")
        n_tiles = F.when(
            band * _TILES_PER_BAND < n_outside, n_outside + F.col("n_inside")
        ).otherwise(n_outside)
        exploded = sketches.withColumn(
            "met",
            F.explode(F.sequence(F.lit(0), F.ceil(n_tiles / _TILES_PER_BAND) - 1)),
        )
        paired = repartition_for_compute(
            exploded.withColumn("bands", F.sort_array(F.array(band, "met"))),
            "block",
            "bands",
        )
        filtered = paired.groupBy("block", "bands").applyInArrow(
            prefilter_tile_pairs, from_arrow_schema(_PENDING_TILES_SCHEMA)
        )
        return materialize(
            filtered.select("block", "tile", F.explode("ids").alias("id"))
        )

    def components(self, rows: DataFrame) -> DataFrame:
        """Return the ``component`` of each ``id`` that is connected to a smaller id."""
        members = self.blocks(rows)
        large_blocks = (
            members.groupBy("block")
            .agg(F.ceil(F.sum("load")).alias("n_tiles"))
            .where("n_tiles > 1")
        )
        large_blocks, metrics = materialize_with_metrics(
            large_blocks, blocks=F.count("*")
        )
        members = join_lookup(
            members, large_blocks, ["block"], "left", spread_by=["id"]
        ).fillna({"n_tiles": 1})
        # Assign each row of a large block to two tiles, so overlapping tiles connect large near-duplicate clusters.
        tiles = F.array_distinct(
            F.array(_assign_bucket("n_tiles", 0), _assign_bucket("n_tiles", 1))
        )
        components = find_connected_components(
            self.multiply(members.withColumn("tile", F.explode(tiles)), rows)
        )
        if not metrics["blocks"]:
            return components
        extra_edges = self.multiply(
            self.open_tiles(members.where("n_tiles > 1"), components, rows), rows
        )
        return find_connected_components(
            extra_edges.unionByName(components.withColumnRenamed("component", "other"))
        )


def _assign_bucket(n_buckets_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), n_buckets_col)


def _assign_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each row a tile id in the ``own`` column.

    The tiles of a block's largest known ``group`` are numbered last and need not be compared with each other.
    """
    members = members.join(components, "id", "left").select(
        "block", "id", "load", F.coalesce("component", "id").alias("group")
    )
    group_loads = members.groupBy("block", "group").agg(F.sum("load").alias("load"))
    layouts = group_loads.groupBy("block").agg(
        F.max_by("group", F.struct("load", "group")).alias("largest"),
        F.ceil(F.max("load")).alias("n_inside"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_outside"),
    )
    joined = join_lookup(
        members,
        materialize(layouts.where("n_outside > 0")),
        ["block"],
        "inner",
        spread_by=["id"],
    )
    in_largest = F.col("group") == F.col("largest")
    n_outside = F.col("n_outside")
    tile_id = F.when(in_largest, n_outside + _assign_bucket("n_inside", 2)).otherwise(
        _assign_bucket("n_outside", 2)
    )
    return joined.select(
        "block", "id", "group", "n_inside", "n_outside", tile_id.alias("own")
    )


def group_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: Fraction = Fraction(4, 5),
    tile_rows: int = 512,
    tile_entries: int = 1 << 19,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose ``width``-word shingle sets meet the Jaccard ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id in its connected component. There are no false
    negatives, and a task multiplies at most about twice ``tile_rows`` rows or ``tile_entries`` shingles.

    A text with fewer than ``width`` words forms a single shingle. Null, empty or blank texts have no shingles
    and never match. Rows with a null id are dropped, and duplicate ids keep the greatest text.
    Other columns are ignored, and an empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    join = _JaccardJoin(width, threshold, tile_rows, tile_entries)
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id", ["text"]
    )
    doc_stats = join.describe(texts)
    components = join.components(
        join.promising_rows(texts, doc_stats)
    ).withColumnRenamed("id", "original")
    return join_lookup(
        doc_stats, components, ["original"], "left", spread_by=["id"]
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "original").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the document with the smallest id in each :func:`group_by_jaccard` cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    duplicate_ids = (
        group_by_jaccard(docs, **kwargs)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return filter_by_ids(docs, duplicate_ids, "left_anti")
