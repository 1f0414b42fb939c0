"""Read input tables by name from a folder of Parquet or CSV files."""

import json

from pyspark.sql import DataFrame, SparkSession

from pledgelens.errors import InvalidInput, MissingInput
from pledgelens.policy import Policy
from pledgelens.schemas import LOOKUP_KEYS, TABLE_SCHEMAS
from pledgelens.sources.csv_files import list_deliveries, read_csv, read_deliveries
from pledgelens.sources.files import HadoopFileSystem
from pledgelens.sources.parquet_files import read_parquet
from pledgelens.sources.scratch import spooled

# Spark does not divide a file into input splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


class InputFolder:
    """Reads ``<name>.parquet`` or ``<name>.csv`` with its declared schema; appraisals may come as deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = HadoopFileSystem(spark, folder)

    def read(self, table_name: str, prefix: str = "") -> DataFrame:
        """Read a table, with an optional file name prefix. Raise an error if a declared column is missing.

        CSV extracts are parsed once and materialized as Parquet, so later scans read only the data they need.
        """
        base_path = f"{self.folder}/{prefix}{table_name}"
        if self._files.exists(f"{base_path}.parquet"):
            return read_parquet(
                self.spark,
                f"{base_path}.parquet",
                TABLE_SCHEMAS[table_name],
                prefix + table_name,
            )
        if self._files.exists(f"{base_path}.csv"):
            df = read_csv(self.spark, f"{base_path}.csv", TABLE_SCHEMAS[table_name])
            return df if table_name in LOOKUP_KEYS else spooled(df)
        if prefix + table_name == "appraisals" and list_deliveries(
            self.spark, self.folder
        ):
            return spooled(read_deliveries(self.spark, self.folder))
        raise MissingInput(
            f"{self.folder} holds neither {prefix}{table_name}.parquet nor {prefix}{table_name}.csv"
        )

    def policy(self) -> Policy:
        """Return the default thresholds, with overrides from ``policy.json`` if it exists."""
        path = f"{self.folder}/policy.json"
        try:
            return (
                Policy(**json.loads(self._files.read(path)))
                if self._files.exists(path)
                else Policy()
            )
        except (TypeError, ValueError) as error:
            raise InvalidInput(
                f"{path} is not an object of known thresholds: {error}"
            ) from error

    def splits(self, table_name: str) -> int:
        """Estimate a table's input splits: the number of tasks that can read it in parallel."""
        base_path = f"{self.folder}/{table_name}"
        if self._files.exists(f"{base_path}.parquet"):
            file_count, size_bytes = self._files.usage(f"{base_path}.parquet")
            return max(file_count, size_bytes // _MIN_SPLIT_BYTES)
        if self._files.exists(f"{base_path}.csv"):
            return self._files.usage(f"{base_path}.csv")[0]
        return sum(
            self._files.usage(delivery.path)[0]
            for delivery in list_deliveries(self.spark, self.folder)
        )
