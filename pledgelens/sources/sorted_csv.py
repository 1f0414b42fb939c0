"""Globally sorted CSV exports, so reruns are deterministic and diffs show only real changes."""

from pyspark.sql import DataFrame

from pledgelens.operators.ranking import ascending, with_row_number_by_block, range_sort
from pledgelens.sources.csv_files import CSV_OPTIONS, write_csv
from pledgelens.sources.store import Store

# Spark names files part-<task>-<job>-c<file>.csv and zero-pads the numbers to only a few digits, so sort numerically.
_FILE_ORDER = (
    r"struct(bigint(regexp_extract(_metadata.file_name, r'^part-(\d+)', 1)),"
    r" bigint(regexp_extract(_metadata.file_name, r'c(\d+)\.csv', 1)))"
)


def export_sorted(df: DataFrame, store: Store, name: str) -> str:
    """Replace an export and return its directory. Part files are numbered in global sort order.

    Rows are sorted by all columns from left to right, nulls last. ``df`` is evaluated twice.
    """
    draft = store.latest().successor()
    export_dir = draft.reserve(name, df.schema)
    write_csv(range_sort(df, ascending(*df.columns)), export_dir)
    store.commit(draft)
    return export_dir


def read_export(store: Store, name: str, *columns: str) -> DataFrame:
    """Read the latest export, or selected columns of it, with a 1-based row number in ``record_no``."""
    version = store.latest()
    schema = version.schema(name)
    export_df = (
        store.spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(version.path(name))
    )
    output_cols = columns or schema.names
    numbered_df = with_row_number_by_block(
        export_df.selectExpr(*output_cols, f"{_FILE_ORDER} AS _file"),
        "_file",
        "record_no",
    )
    return numbered_df.selectExpr("record_no", *output_cols)
