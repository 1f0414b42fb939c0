"""Composite row keys that identify documents despite null or duplicate ids, and helpers to apply results by key."""

from pyspark.sql import DataFrame

from pledgelens.functions.sql import project
from pledgelens.llm.bloom import with_bloom_membership

_NULL_ID_SENTINEL = 2**63 - 1

ROW_KEY_TYPE = "struct<id: long, text_hash: long>"
# Row keys sort by document id, with null ids last.
ROW_KEY = f"named_struct('id', coalesce(bigint(doc_id), {_NULL_ID_SENTINEL}), 'text_hash', xxhash64(coalesce(text, '')))"


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Project the documents to ``row_key`` and ``text``."""
    return project(documents, row_key=ROW_KEY, text="string(text)")


def extract_doc_id(row_key: str) -> str:
    """Return a SQL expression that extracts the document id from a row key, restoring null ids."""
    return f"nullif({row_key}.id, {_NULL_ID_SENTINEL})"


def split_by_membership(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on ``row_key``. A Bloom filter avoids a shuffle."""
    flagged_df = with_bloom_membership(df, keys_df, "xxhash64(row_key)", "_listed")
    return flagged_df.filter("_listed").drop("_listed"), flagged_df.filter(
        "NOT _listed"
    ).drop("_listed")


def wrapped(documents: DataFrame) -> DataFrame:
    """Return ``row_key`` and the input columns, nested in a ``row`` struct to avoid column name collisions."""
    return project(documents, row_key=ROW_KEY, row="struct(*)")
