"""Global sorting and ranking at any scale, without a single-partition window over all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, broadcast, desc_nulls_last, row_number

from pledgelens.functions.sql import with_columns, project, summarise
from pledgelens.sources.scratch import checkpoint

POSITIONS_PER_BLOCK = 100_000


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort keys with nulls last."""
    return [desc_nulls_last(column) for column in columns]


def range_sort(rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort globally. Ties may be split across partitions, so heavily duplicated sort keys don't cause skew.

    Spark scans the input twice, to sample the range bounds and to sort, so it should be cheap to read.
    """
    return (
        with_columns(rows, _origin="spark_partition_id()")
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number in the given order, without gaps or ties."""
    return with_row_number_by_block(
        range_sort(rows, order_by), "spark_partition_id()", name
    )


def rank_top_k(
    rows: DataFrame, order_by: Sequence[Column], name: str, k: int
) -> DataFrame:
    """Return the first ``k`` rows of ``with_global_row_number``, using a top-k instead of a full sort."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .withColumn(name, row_number().over(Window.orderBy(*order_by)).cast("long"))
    )


def with_row_number_by_block(rows: DataFrame, block: str, name: str) -> DataFrame:
    """Add a row number to presorted rows, ordered by ascending block (partition or file), then by read order.

    Positions within each block are checkpointed, so a task retry cannot change them.
    Only one row per block is shuffled to a single partition to compute the offsets.
    """
    indexed_df = checkpoint(
        with_columns(rows, _block=block, _position="monotonically_increasing_id()")
    )
    block_stats_df = summarise(
        indexed_df, ["_block"], _rows="count(*)", _start="min(_position)"
    )
    offsets_df = project(
        block_stats_df,
        "_block",
        _offset="sum(_rows) OVER (ORDER BY _block) - _rows - _start + 1",
    )
    return project(
        indexed_df.join(broadcast(offsets_df), "_block"),
        *rows.columns,
        **{name: "_position + _offset"},
    )


def with_running_total(
    rows: DataFrame, position: str, value: str, running_col: str, total_col: str
) -> DataFrame:
    """Add the running total and grand total of ``value``, ordered by ``position``, a gapless integer column.

    Running sums are computed per block of positions; only the block totals are shuffled to a single partition.
    """
    bucketed_df = with_columns(rows, _block=f"{position} div {POSITIONS_PER_BLOCK}")
    offsets_df = project(
        summarise(bucketed_df, ["_block"], _sum=f"sum({value})"),
        "_block",
        _before="sum(_sum) OVER (ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        **{total_col: "sum(_sum) OVER ()"},
    )
    block_running_sum = f"sum({value}) OVER (PARTITION BY _block ORDER BY {position})"
    running_sum = f"coalesce(_before, 0) + coalesce({block_running_sum}, 0)"
    return project(
        bucketed_df.join(offsets_df, "_block"),
        *rows.columns,
        total_col,
        **{running_col: running_sum},
    )
