"""Loan extract ingestion."""

from pyspark.sql import DataFrame

from pledgelens.schemas import LOAN_TYPES, TABLE_SCHEMAS
from pledgelens.sources.csv_files import read_csv
from pledgelens.sources.store import Store
from pledgelens.validation.staging import cast_columns


def load_loans(extract_path: str, store: Store) -> DataFrame:
    """Load a CSV loan extract into the typed ``loans`` table. Invalid values become null; no rows are dropped."""
    draft = store.draft()
    draft.write(
        "loans",
        cast_columns(
            read_csv(store.spark, extract_path, TABLE_SCHEMAS["loans"]), LOAN_TYPES
        ),
    )
    store.commit(draft)
    return draft.read("loans")
