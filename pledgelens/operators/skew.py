"""Skew-resistant counts and joins, for data in which one key accounts for a large share of the rows.

Adaptive query execution can split neither a window nor a join against an aggregate on the same key, and every
group-size calculation uses one of those plans. Hot keys are therefore detected first and handled separately.
Only the ``MAX_HOT_KEYS`` largest are broadcast, which bounds the broadcast size for any input; any other key
then holds at most ``1 / MAX_HOT_KEYS`` of the rows and is processed normally.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from pledgelens.functions.sql import (
    with_columns,
    is_one_of,
    only_if,
    project,
    summarise,
)
from pledgelens.operators.reshape import create_literal_df
from pledgelens.sources.scratch import checkpoint, spooled

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 20

ROUTING_KEY_COLUMN = "_route"


def routing_key_expr(keys: Sequence[str], colocate_when: str = "true") -> str:
    """Return SQL for a partition key that co-locates equal keys where a condition holds and spreads other rows.

    As the leading sort key it also resolves nearly every comparison, unlike ids with a long common prefix.
    The partition id is used instead of a random number because it is stable across task retries.
    """
    return f"CASE WHEN {colocate_when} THEN hash({', '.join(keys)}) ELSE spark_partition_id() END"


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return a non-nullable SQL predicate matching the hot keys detected by sampling. Matching is null-safe."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    hot_hashes = (
        _select_top_hot_keys(_estimated_sizes(rows, keys), keys)
        .selectExpr(hash_expr)
        .collect()
    )
    return is_one_of(hash_expr, [value for (value,) in hot_hashes])


def get_hot_key_sizes(
    rows: DataFrame, keys: Sequence[str], counts: str, distinct: str | None = None
) -> DataFrame | None:
    """Detect hot keys by sampling and return their exact sizes for ``with_group_size``, or None if there are none.

    Only the key columns are scanned, with a second scan only if there are hot keys to count.
    """
    hot_keys_df = _select_top_hot_keys(
        _estimated_sizes(rows, keys, counts), keys
    ).select(*keys)
    if not (hot_keys := hot_keys_df.collect()):
        return None
    skewed_df = rows.join(
        broadcast(
            create_literal_df(rows.sparkSession, dict(hot_keys_df.dtypes), hot_keys)
        ),
        list(keys),
        "left_semi",
    )
    return spooled(
        summarise(
            skewed_df,
            keys,
            _hot_size=f"count(DISTINCT {distinct})" if distinct else "count(*)",
        )
    )


def with_group_size(
    rows: DataFrame,
    hot: DataFrame | None,
    keys: Sequence[str],
    counts: str,
    name: str,
    distinct: str | None = None,
) -> DataFrame:
    """Add the exact per-key count of rows, or of ``distinct`` non-null values; null unless ``counts`` is true.

    Regular keys are counted with one shuffle and a window. Keys in ``hot`` (``get_hot_key_sizes`` of the same rows)
    are already counted and are spread across all tasks. Sampling therefore affects only the plan, never the result.

    The output is partitioned and sorted by ``ROUTING_KEY_COLUMN`` and the keys, so joining on them needs no shuffle.
    """
    if hot is None:
        rows = project(rows, "*", _hot_size="bigint(NULL)")
    else:
        rows = rows.join(broadcast(hot), list(keys), "left")
    rows = project(rows, "*", _counts=counts)
    rows = with_columns(
        rows,
        **{ROUTING_KEY_COLUMN: routing_key_expr(keys, "_counts AND _hot_size IS NULL")},
    )
    partition_clause = f"PARTITION BY {ROUTING_KEY_COLUMN}, {', '.join(keys)}"
    if distinct:
        rows = project(
            rows,
            "*",
            _rank=f"dense_rank() OVER ({partition_clause} ORDER BY {distinct})",
        )
    size_expr = f"coalesce(_hot_size, {'max(_rank)' if distinct else 'count(*)'} OVER ({partition_clause}))"
    return project(rows, "*", **{name: only_if("_counts", size_expr)}).drop(
        "_hot_size", "_counts", "_rank"
    )


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left-join a table with at most one row per key, salting the hot keys of ``rows`` to spread them across tasks.

    The join is null-safe. Only ``partners`` rows with a hot key are replicated, once per shard. Hot keys are
    detected by sampling ``rows``, unless the caller passes precomputed ``sizes`` (the key columns and ``_size``).
    """
    if sizes is None:
        # Checkpoint so both sides use the same shard counts; a recomputed sample could differ.
        sizes = checkpoint(_select_top_hot_keys(_estimated_sizes(rows, keys), keys))
    hot_keys_df = project(
        _select_top_hot_keys(sizes, keys),
        *keys,
        _shards=f"int(ceil(_size / {HOT_KEY_ROWS}))",
    )

    def with_shard_count(df: DataFrame) -> DataFrame:
        return null_safe_join(df, broadcast(hot_keys_df), keys, "left")

    salted_df = with_columns(
        with_shard_count(rows), _salt="spark_partition_id() % coalesce(_shards, 1)"
    )
    replicated_df = with_columns(
        with_shard_count(partners),
        _salt="explode(sequence(0, coalesce(_shards, 1) - 1))",
    )
    return null_safe_join(
        salted_df.drop("_shards"),
        replicated_df.drop("_shards"),
        [*keys, "_salt"],
        "left",
    ).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, keeping only the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def _estimated_sizes(
    rows: DataFrame, keys: Sequence[str], counts: str = "true"
) -> DataFrame:
    fraction = min(_SAMPLED_ROWS / HOT_KEY_ROWS, 1.0)
    return summarise(
        rows.sample(fraction, seed=0).filter(counts),
        keys,
        _size=f"count(*) / {fraction}",
    )


def _select_top_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        sizes.filter(f"_size > {HOT_KEY_ROWS}")
        .orderBy(desc("_size"), *keys)
        .limit(MAX_HOT_KEYS)
    )
