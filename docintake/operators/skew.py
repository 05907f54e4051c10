"""Skew-resistant joins, rankings and deduplication."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docintake.operators.frames import create_small_dataframe, union_all
from docintake.session import materialize, materialize_with_metrics

# Below this many stored bytes per core, a scan has too few row groups to keep every core busy.
_SMALL_INPUT_BYTES_PER_CORE = 64 << 20
# Keys tracked by a sketch per potential hot key. Spark caps a sketch at one million keys.
_SKETCH_KEYS_PER_HOT_KEY = 8
_MIN_SKETCH_KEYS = 8192
_MAX_SKETCH_KEYS = 1_000_000
_SKETCHES_PER_TASK = 256
_SALTS_PER_PARTITION = 16
_MIN_HOT_KEY_ROWS = 100
_MAX_BITMAP_WORDS = 1 << 22


def estimate_source_bytes(frame: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``frame``. Unknown sizes yield a very large value."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether all that ``frame`` reads is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_source_bytes(frame)
        <= frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_for_broadcast(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` if its sources are large, so the broadcast check uses the size of the result instead."""
    return frame if fits_broadcast(frame) else materialize(frame)


def repartition_small_input(
    frame: DataFrame,
    *partition_cols: str,
    small_per_core: int = _SMALL_INPUT_BYTES_PER_CORE,
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough splits and are returned unchanged, without a shuffle.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or estimate_source_bytes(frame) >= cores * small_per_core:
        return frame
    return frame.repartition(cores, *partition_cols)


def bitmap_position(id_col: Column) -> tuple[Column, Column]:
    """Return the 64-bit word index and the bit mask of an id in a bitmap."""
    id_col = id_col.cast("long")
    return F.shiftright(id_col, 6), F.call_function(
        "shiftleft", F.expr("1L"), id_col.bitwiseAND(63).cast("int")
    )


def build_id_bitmap(ids: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize single-column ``ids`` as a (``_word``, ``_bits``) bitmap, with its word count and ``first`` word index."""
    word_idx, bit_mask = bitmap_position(ids[0])
    bitmap = ids.groupBy(word_idx.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    return materialize_with_metrics(bitmap, words=F.count("*"), first=F.min("_word"))


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the ``rows`` whose id is in single-column ``ids``, filtering map-side to avoid shuffling large rows.

    Ids too large to broadcast directly are broadcast as a bitmap of at most four million 64-bit words. A larger
    bitmap is reduced modulo that size and used as a prefilter, so only candidate rows are shuffled for an exact join.
    """
    [id_name] = ids.columns
    if fits_broadcast(ids):
        return rows.join(F.broadcast(ids), id_name, "left_semi")
    (word_idx, bit_mask), (bitmap, metrics) = bitmap_position(
        F.col(id_name)
    ), build_id_bitmap(ids)
    # New ids are usually higher than old ones, so this lower bound lets the scan skip historical data.
    rows = rows.filter(F.col(id_name) >= (metrics["first"] or 0) * 64)
    is_lossy = metrics["words"] > _MAX_BITMAP_WORDS
    if is_lossy:
        word_idx = word_idx.bitwiseAND(_MAX_BITMAP_WORDS - 1)
        wrapped_idx = F.col("_word").bitwiseAND(_MAX_BITMAP_WORDS - 1)
        bitmap = bitmap.groupBy(wrapped_idx.alias("_word")).agg(
            F.bit_or("_bits").alias("_bits")
        )
    is_bit_set = (word_idx == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    candidates = rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")
    return candidates.join(ids, id_name, "left_semi") if is_lossy else candidates


def find_hot_keys(*key_frames: DataFrame) -> list[dict[int, int]]:
    """Return a mapping from hot key hash to salt count for each DataFrame of key columns.

    A key is hot if it fills at least half a shuffle partition. One scan covers all inputs. The frequent-items
    sketches grow with the partition count, keeping their error far below the hot key threshold, down to one row
    in 125,000. Sketches are merged in batches of a few hundred so that no task reads them all, and only the hot
    keys are collected: at most two per partition.
    """
    n_partitions = int(
        key_frames[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_hot_keys = min(2 * n_partitions, _MAX_SKETCH_KEYS // _SKETCH_KEYS_PER_HOT_KEY)
    sketch_size = max(_MIN_SKETCH_KEYS, _SKETCH_KEYS_PER_HOT_KEY * max_hot_keys)
    task_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_TASK).alias("tasks")
    hashed = union_all(
        keys.select(
            F.lit(frame_idx).alias("frame"),
            task_group,
            F.xxhash64(*keys.columns).alias("key"),
        )
        for frame_idx, keys in enumerate(key_frames)
    )
    top_keys = F.expr(f"approx_top_k(key, {2 * max_hot_keys}, {sketch_size})").alias(
        "frequent"
    )
    sketches = hashed.groupBy("frame", "tasks").agg(
        top_keys, F.count("*").alias("total")
    )
    candidates = F.filter(
        "frequent", lambda entry: entry["count"] * 2 * max_hot_keys >= F.col("total")
    )
    # Encode the totals as counts of a null key, so that both sides of the join below share one scan.
    entries = F.array_append(
        candidates, F.expr("struct(bigint(NULL) AS item, total AS count)")
    )
    counts = (
        sketches.select("frame", F.inline(entries))
        .groupBy("frame", "item")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.filter("item IS NULL").select(
        "frame", F.col("count").alias("total")
    )
    is_hot = (F.col("count") >= _MIN_HOT_KEY_ROWS) & (
        F.col("count") * max_hot_keys >= F.col("total")
    )
    salt_counts: list[dict[int, int]] = [{} for _ in key_frames]
    for frame_idx, key_hash, count, total in (
        counts.dropna().join(F.broadcast(totals), "frame").filter(is_hot).collect()
    ):
        # Salted keys are hash-partitioned, so an even distribution needs many salts per partition.
        salt_counts[frame_idx][key_hash] = math.ceil(
            _SALTS_PER_PARTITION * n_partitions * count / total
        )
    return salt_counts


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, handling join key skew in ``rows``.

    The lookup is broadcast if its sources fit the session's broadcast threshold. If only ``rows`` fits,
    its keys are broadcast to prefilter the lookup. When both are large, one pass over the key columns
    finds the hot keys. Their rows are salted by the hash of ``spread_by``, with a salt count proportional
    to each key's frequency, and only their lookup rows are replicated for each salt.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. When ``rows`` is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as ``keys_like``. A caller with several
    joins can call :func:`find_hot_keys` once and pass each join its result as ``hot``.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    if fits_broadcast(rows):
        return rows.join(
            lookup.join(F.broadcast(rows.select(*on)), list(on), "left_semi"),
            list(on),
            how,
        )

    join_keys = [F.col(name).cast(rows.schema[name].dataType) for name in on]
    if hot is None:
        [hot] = find_hot_keys(
            (rows if keys_like is None else keys_like).select(*join_keys)
        )
    if not hot:
        return rows.join(lookup, list(on), how)
    salt_counts = F.broadcast(
        create_small_dataframe(
            rows.sparkSession, list(hot.items()), "_hot_key bigint, _n_salts int"
        )
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = frame.join(
            salt_counts, F.xxhash64(*join_keys) == F.col("_hot_key"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop(*salt_counts.columns)

    row_salt = F.pmod(F.hash(*spread_by), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(lookup, all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )


def get_latest_rows(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest."""
    return _select_row_per_key(frame, keys, order, F.max_by)


def get_earliest_rows(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values for each key."""
    return _select_row_per_key(frame, keys, order, F.min_by)


def _select_row_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    # Partial aggregation leaves one candidate per key in each task before the shuffle.
    values = F.struct(*(name for name in frame.columns if name not in keys))
    return (
        frame.groupBy(*keys)
        .agg(agg_func(values, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_top_n_rows(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", rank).filter(F.col("place") <= count)
