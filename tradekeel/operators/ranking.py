"""Top-N selection, row numbering and running totals that scale to groups of any size."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradekeel.functions.literals import exprs
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.sizing import estimate_row_count, get_shuffle_partitions
from tradekeel.scratch import materialize

Order = Sequence[Column | str]

# Range buckets vary in size, so many are needed per partition to keep partitions balanced.
BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 100_000
# Sample at least one in this many rows as a boundary candidate, however large the size estimate.
MAX_BOUNDARY_SPACING = 1_000_000
# Bytes a task buffers before pruning rows that cannot be among the smallest N.
SHORTLIST_BYTES = 4 << 20


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregation, so only one row per key and input partition is shuffled.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join([*order_by, *value_cols])})) AS _latest")
    )
    return latest.selectExpr(
        *(name if name in keys else f"_latest.{name} AS {name}" for name in df.columns)
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) within each
    input partition before the shuffle, so hot keys add no extra cost. This requires a full sort of
    each partition; when reading directly from a large table, see ``get_smallest_n_per_key``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def get_smallest_n_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, limit: int
) -> DataFrame:
    """Like ``get_top_n_per_key`` on the integer ``order_col``, without sorting input partitions.

    Each task buffers the smallest rows per key and flushes the buffer when it grows too large. A
    row is pruned only when ``limit`` rows with the same key rank ahead of it, so the result is
    exact for any input order. Only the remaining candidates are shuffled and ranked.
    """
    rows_per_key = max(limit, 1)

    def select_smallest(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        encoded_keys = (
            table[name].combine_chunks().dictionary_encode("encode") for name in keys
        )
        key_codes = np.array([column.indices.to_numpy() for column in encoded_keys])
        indices = pc.array_sort_indices(
            table[order_col], null_placement="at_start"
        ).to_numpy()
        indices = indices[np.lexsort(key_codes[:, indices])]
        keep_mask = np.ones(len(indices), bool)
        keep_mask[rows_per_key:] = (
            key_codes[:, indices[rows_per_key:]]
            != key_codes[:, indices[:-rows_per_key]]
        ).any(axis=0)
        return table.take(indices[keep_mask]).to_batches()

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= SHORTLIST_BYTES:
                buffer = select_smallest(buffer)
                buffer_bytes = sum(pruned_batch.nbytes for pruned_batch in buffer)
                if 2 * buffer_bytes >= SHORTLIST_BYTES:
                    yield from buffer
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield from select_smallest(buffer)

    candidates = df.mapInArrow(prune_partition, df.schema)
    return get_top_n_per_key(candidates.repartition(*keys), keys, [order_col], limit)


def get_top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, with a 1-based row number in ``place``, without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("place", row_number)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running total ``NAME`` and a group total ``NAME_total`` for each amount.

    Keys and amounts must be non-null, and the ascending ``order_by`` expressions must uniquely
    identify rows within a group. ``df`` is shuffled once but scanned three times.

    A plain window would process a whole group in one task. Instead, large groups are split into
    range buckets. Each bucket computes a local running total, offset by the sum of earlier buckets.
    """
    if not keys:
        single_group = df.selectExpr("*", "true AS _all")
        return with_running_totals(single_group, ["_all"], order_by, amounts).drop(
            "_all"
        )
    bucketed = _with_range_buckets(df, keys, order_by)
    bucket_keys = [*keys, "_slice"]
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    preceding_window = f"{partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # At most two rows per boundary, which limits the size of these windows and the broadcast.
    offsets = (
        bucketed.filter("_is_cut")
        .groupBy(*bucket_keys)
        .agg(*exprs(*(f"sum({amount}) AS {name}" for name, amount in amounts.items())))
        .selectExpr(
            *bucket_keys,
            *(
                f"sum({name}) OVER ({preceding_window}) AS _{name}_before"
                for name in amounts
            ),
            *(
                f"sum({name}) OVER ({partition_clause}) AS _{name}_total"
                for name in amounts
            ),
        )
    )
    window_prefix = f"{partition_clause}, _slice ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    local_totals = bucketed.selectExpr(
        "*",
        *(
            f"sum({amount}) OVER ({window_prefix} {frame_end}) AS _{name}_{suffix}"
            for name, amount in amounts.items()
            for suffix, frame_end in (
                ("so_far", "CURRENT ROW"),
                ("whole", "UNBOUNDED FOLLOWING"),
            )
        ),
    )
    dtypes = dict(local_totals.dtypes)
    total_exprs = []
    for name in amounts:
        dtype = dtypes[f"_{name}_so_far"]
        running_total = (
            f"cast(cast(_{name}_before AS {dtype}) + _{name}_so_far AS {dtype})"
        )
        total_exprs.append(
            f"if(_{name}_before IS NULL, _{name}_so_far, {running_total}) AS {name}"
        )
        total_exprs.append(
            f"coalesce(cast(_{name}_total AS {dtype}), _{name}_whole) AS {name}_total"
        )
    return local_totals.join(F.broadcast(offsets), bucket_keys, "left").selectExpr(
        *df.columns, *total_exprs
    )


def _with_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's range bucket index (``_slice``) and whether its group is split (``_is_cut``).

    Boundaries are the sampled rows with the lowest hashes, so groups are split in proportion to
    their size and task retries are deterministic. They only affect load balancing, not the sums.
    """
    num_boundaries = min(
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df), MAX_BOUNDARIES
    )
    # About ten candidates per boundary are enough, and keep the selection cheap.
    spacing = min(
        estimate_row_count(df) // (10 * num_boundaries) + 1, MAX_BOUNDARY_SPACING
    )
    sort_key = f"struct({', '.join(order_by)})"
    row_hash = f"xxhash64({', '.join([*keys, *order_by])})"
    boundaries = (
        df.selectExpr(*keys, f"{sort_key} AS _cut", f"{row_hash} AS _draw")
        .filter(f"_draw % {spacing} = 0")
        .orderBy("_draw", *keys, "_cut")
        .limit(num_boundaries)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(_cut)) AS _cuts"))
    )
    bucketed = df.join(F.broadcast(boundaries), list(keys), "left").selectExpr(
        "*", f"{sort_key} AS _position", "0 AS _slice"
    )
    # Unroll the binary search so that it stays within whole-stage codegen.
    for step in (2**power for power in reversed(range(num_boundaries.bit_length()))):
        is_past_boundary = f"get(_cuts, _slice + {step - 1}) < _position"
        bucketed = bucketed.withColumn(
            "_slice", F.expr(f"_slice + if({is_past_boundary}, {step}, 0)")
        )
    return bucketed.selectExpr(*df.columns, "_cuts IS NOT NULL AS _is_cut", "_slice")


def enumerate_rows(df: DataFrame, order_by: Order) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with a 1-based row number in ``place``, plus the row count.

    Each sorted partition is numbered independently; only per-partition statistics are collected.
    """
    materialized = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )
    partition_stats = (
        materialized.groupBy("_slice")
        .agg(*exprs("count(*)", "max(_position)"))
        .collect()
    )
    offsets, total_rows = {}, 0
    for partition_id, row_count, last_position in sorted(partition_stats):
        total_rows += row_count
        offsets[partition_id] = total_rows - last_position
    offset_literals = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number_expr = f"_position + array({offset_literals})[_slice] AS place"
    return materialized.selectExpr(*df.columns, row_number_expr), total_rows


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add a 1-based row number per group in ``place``, without sending a whole group to one task."""
    numbered, _ = enumerate_rows(df, [*keys, *order_by])
    if not keys:
        return numbered
    group_starts = numbered.groupBy(*keys).agg(F.expr("min(place) AS _start"))
    return lookup_join(numbered, group_starts, keys, nulls_equal=True).selectExpr(
        *df.columns, "place - _start + 1 AS place"
    )
