"""Helpers for unpivoting, exploding and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pledgelens.functions.sql import literal, named, project, named_struct, summarise


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, str],
    label_col: str,
    value_col: str,
    sql_type: str,
) -> DataFrame:
    """Return one row per input row and labelled expression in a single scan, or no rows if ``values`` is empty."""
    if not values:
        return project(
            df.limit(0),
            *id_cols,
            **{label_col: "string(NULL)", value_col: f"CAST(NULL AS {sql_type})"},
        )
    return df.unpivot(list(id_cols), named(**values), label_col, value_col)


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Force whole-stage codegen to start a new method, leaving the data unchanged.

    Spark fuses a stage into one method, and the JVM never JIT-compiles a method above 8,000 bytes: a wide rule set
    would run in the interpreter, at half the speed. Unpivoting one constant is a no-op that ends the method.
    """
    return df.unpivot("*", named(_fence="0"), "_fence_name", "_fence").drop(
        "_fence_name", "_fence"
    )


def explode_records(
    df: DataFrame, id_cols: Sequence[str], records: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Explode each input row into one row per record of expressions. Intended for small, pre-aggregated data."""
    return df.selectExpr(
        *id_cols,
        f"inline(array({', '.join(named_struct(**fields) for fields in records)}))",
    )


def combine_single_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into a single row, without a join."""
    columns = [name for df in dfs for name in df.columns]
    return summarise(
        union_by_name(dfs), [], **{name: f"max({name})" for name in columns}
    )


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literals and a schema. It is planned in the JVM and starts no Python worker."""
    values_sql = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(schema)]
    )
    select_list = ", ".join(
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    df = spark.sql(
        f"SELECT {select_list} FROM VALUES {values_sql} AS constants({', '.join(schema)})"
    )
    return df if rows else df.limit(0)
