"""Exact-size stratified sampling, based on a random ordering within groups of any size."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pledgelens.functions.sql import with_columns, project, summarise
from pledgelens.operators.reshape import create_literal_df

BUCKETS = 16_384


def weighted_sample_key(uniform: str, weight: str) -> str:
    """Return SQL for an ascending sort key in [0, 1] for weighted sampling without replacement.

    This is the key of Efraimidis and Spirakis (2006), inverted so that the smallest values are sampled first.
    """
    return f"(1 - pow({uniform}, 1 / {weight}))"


def with_sample_position(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    draw: str,
    first: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, by ascending random ``draw``, and the ``group_size``.

    Draws are uniform over [0, 1], so a histogram provides each bucket's offset and rows are only sorted within
    a bucket. ``key`` is the tie-breaker and must be unique within a group. ``first`` is a per-group row limit,
    as a SQL expression that may reference ``group_size``; buckets past the limit are never sorted.
    The input is scanned twice.
    """
    bucketed_df, histogram_df = _assign_buckets(df, group_cols, draw, BUCKETS)
    limit_expr = first or "group_size"
    ranked_df = _assign_positions(
        bucketed_df, histogram_df.filter(f"_offset < {limit_expr}"), group_cols, key
    )
    return ranked_df.filter(f"position <= {limit_expr}").selectExpr(
        *df.columns, "position", "group_size"
    )


def split_by_sizes(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    draw: str,
    sizes: Mapping[tuple, Sequence[int]],
) -> DataFrame:
    """Split each group, ordered by ``draw``, into the given sizes, and add the 0-based split index as ``portion``.

    Remaining rows form one extra split. Only buckets containing a split boundary are sorted; every row is then
    assigned by comparing it with those few boundaries, without a shuffle. The input is scanned three times.
    Each broadcast has at most one row per split in ``sizes``.
    """
    splits = [
        (*group, i, end)
        for group, split_sizes in sizes.items()
        for i, end in enumerate(accumulate(split_sizes))
    ]
    schema = {
        **{name: dict(df.dtypes)[name] for name in group_cols},
        "_cut": "INT",
        "_end": "BIGINT",
    }
    bucketed_df, histogram_df = _assign_buckets(
        df, group_cols, draw, math.isqrt(max(map(sum, sizes.values()), default=0))
    )
    bounds_df = histogram_df.join(
        broadcast(create_literal_df(df.sparkSession, schema, splits)), list(group_cols)
    )
    bounds_df = bounds_df.filter("_end >= _offset AND _end < _offset + _rows")
    first_rows_df = _assign_positions(
        bucketed_df, broadcast(bounds_df), group_cols, key, "_cut"
    ).filter("position = _end + 1")
    starts_df = summarise(
        first_rows_df, group_cols, _starts=f"collect_list(struct(_draw, {key}))"
    )
    split_index = f"array_size(filter(_starts, start -> start <= struct(_draw, {key})))"
    joined_df = bucketed_df.join(broadcast(starts_df), list(group_cols), "left")
    return project(joined_df, *df.columns, portion=f"coalesce({split_index}, 0)")


def _assign_buckets(
    df: DataFrame, group_cols: Sequence[str], draw: str, num_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the input with draw and bucket columns, and a histogram of each bucket's row count and offset."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    bucketed_df = project(df, "*", _draw=draw, _bucket=f"int(_draw * {num_buckets})")
    histogram_df = project(
        summarise(bucketed_df, [*group_cols, "_bucket"], _rows="count(*)"),
        "*",
        _offset=f"sum(_rows) OVER ({partition_clause} ORDER BY _bucket) - _rows",
        group_size=f"sum(_rows) OVER ({partition_clause})",
    )
    return bucketed_df, histogram_df


def _assign_positions(
    df: DataFrame,
    buckets_df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    *extra_cols: str,
) -> DataFrame:
    bucket_keys = [*group_cols, "_bucket"]
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join([*bucket_keys, *extra_cols])} ORDER BY _draw, {key})"
    return with_columns(
        df.join(buckets_df, bucket_keys), position=f"_offset + {rank_expr}"
    )
