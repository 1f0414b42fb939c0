"""Streaming incident reporting for row-level rules, which need only the row and the lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pledgelens.schemas import build_string_schema
from pledgelens.streaming.batches import start
from pledgelens.validation.validator import INCIDENT_COLUMNS, Validator


def report_incidents(
    appraisals: DataFrame,
    validator: Validator,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends incidents under ``root``. Each row is validated as of its snapshot's end date.

    The query is stateless, and the file sink's metadata log provides exactly-once output.
    """
    incidents = validator.incidents(
        validator.judge_rows(appraisals, evidence=True), rules=validator.row_rules
    )
    return start(
        incidents.writeStream.format("parquet").option("path", f"{root}/incidents"),
        root,
        trigger_interval,
    )


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Read the incidents from all committed batches."""
    return spark.read.schema(build_string_schema(INCIDENT_COLUMNS)).parquet(
        f"{root}/incidents"
    )
