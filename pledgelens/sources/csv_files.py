"""Read and write CSV in a single dialect, resolving columns by header name and preserving strings verbatim.

Quoted values may contain line breaks, so files are not splittable. Deliver large extracts as multiple files.
"""

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgelens.errors import InvalidInput, MissingInput
from pledgelens.functions.sql import literal, project
from pledgelens.schemas import APPRAISAL_FIELDS, build_string_schema
from pledgelens.sources.files import FileEntry, HadoopFileSystem

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_HEADER_BYTES = 65_536
_HEADER_READERS = 16
_DELIVERY_NAME_PATTERN = re.compile(r"appraisals_([0-9]{4})_(0[1-9]|1[0-2])\.csv")


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    line_end: str


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, one per partition."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory whose headers contain the schema's columns in any order.

    Spark resolves CSV columns by position, so headers are validated first and each layout is scanned separately.
    Only empty fields are read as null; placeholders such as ``N/A`` remain strings.
    """
    fs = HadoopFileSystem(spark, path)
    file_paths = [entry.path for entry in fs.entries(path) if not entry.is_folder]
    if not file_paths:
        raise MissingInput(f"no CSV file at {path}")
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        layouts = pool.map(
            lambda file_path: _detect_layout(fs, file_path, schema), file_paths
        )
    paths_by_layout = defaultdict(list)
    for file_path, layout in zip(file_paths, layouts):
        paths_by_layout[layout].append(file_path)

    column_types = {field.name: field.dataType for field in schema}
    layout_dfs = [
        spark.read.schema(build_string_schema(layout.header, **column_types))
        .options(**{**CSV_OPTIONS, "multiLine": True, "lineSep": layout.line_end})
        .csv(layout_paths)
        .selectExpr(*schema.names)
        for layout, layout_paths in paths_by_layout.items()
    ]
    return reduce(DataFrame.union, layout_dfs)


def list_deliveries(spark: SparkSession, directory: str) -> list[FileEntry]:
    """List the files and directories matching ``appraisals_*.csv``."""
    entries = HadoopFileSystem(spark, directory).entries(directory)
    return [
        entry
        for entry in entries
        if entry.name.startswith("appraisals_") and entry.name.endswith(".csv")
    ]


def read_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    """Read every ``appraisals_YYYY_MM.csv`` in a folder into one all-text table.

    The snapshot comes from the delivery's name, as a constant, so a filter on it skips whole deliveries.
    """
    snapshot_dfs = []
    for delivery in list_deliveries(spark, directory):
        name_match = _DELIVERY_NAME_PATTERN.fullmatch(delivery.name)
        if name_match is None or name_match[1] == "0000":
            raise InvalidInput(f"the name of {delivery.path} holds no valid month")
        delivery_df = read_csv(
            spark, delivery.path, build_string_schema(APPRAISAL_FIELDS)
        )
        snapshot_dfs.append(
            project(
                delivery_df,
                f"{literal(f'{name_match[1]}-{name_match[2]}')} AS snapshot",
                *APPRAISAL_FIELDS,
            )
        )
    if not snapshot_dfs:
        raise MissingInput(f"no appraisals_YYYY_MM.csv delivery in {directory}")
    return reduce(DataFrame.union, snapshot_dfs)


def _detect_layout(fs: HadoopFileSystem, path: str, schema: StructType) -> _CsvLayout:
    header_line = (
        fs.read(path, _MAX_HEADER_BYTES)
        .partition(b"\n")[0]
        .decode("utf-8-sig", errors="replace")
    )
    header = tuple(next(csv.reader([header_line.removesuffix("\r")]), ()))
    for name in schema.names:
        if name not in header:
            raise MissingInput(f"the header of {path} lacks the field {name}")
        if header.count(name) > 1:
            raise InvalidInput(f"the header of {path} repeats the field {name}")
    normalised_header = tuple(
        name if name in schema.names else f"_extra_{position}"
        for position, name in enumerate(header)
    )
    return _CsvLayout(normalised_header, "\r\n" if header_line.endswith("\r") else "\n")
