"""Read Parquet with an explicit schema, failing on missing columns that Spark would otherwise read as null."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from pledgelens.errors import MissingInput
from pledgelens.functions.sql import with_columns, literal, project
from pledgelens.sources.files import HadoopFileSystem

MAX_FOOTERS = 256

_FOOTER_READERS = 32
# Sorts after any real value, so min/max statistics let Spark skip files that do have the column.
_MISSING_COLUMN_SENTINEL = literal("\U0010ffff this file has no such column")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, table: str
) -> DataFrame:
    """Read a file or directory, validating that each column is in every file's footer or partition path.

    Extracts with only string columns and more than ``MAX_FOOTERS`` files are checked with a distributed scan.
    """
    df = spark.read.schema(schema).parquet(path)
    fs = HadoopFileSystem(spark, path)

    def validate_columns(file_uri: str) -> None:
        file_cols = {name.lower() for name in fs.parquet_columns(file_uri)}
        for name in schema.names:
            if name not in file_cols and f"/{name}=" not in file_uri.lower():
                raise MissingInput(
                    f"the table {table} lacks the column {name} in {file_uri}"
                )

    if _get_string_columns(schema) == schema.names and fs.usage(path)[0] > MAX_FOOTERS:
        files_to_validate = [
            row.file
            for row in find_files_missing_columns(spark, path, schema)
            .orderBy("file")
            .take(1)
        ]
    else:
        files_to_validate = df.inputFiles()
    with ThreadPoolExecutor(_FOOTER_READERS) as pool:
        list(pool.map(validate_columns, files_to_validate))
    return df


def find_files_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return each ``file`` missing a string column. Files with all columns and statistics need only a footer read."""
    df = project(
        spark.read.schema(_with_sentinel_defaults(schema)).parquet(path),
        "*",
        file="_metadata.file_path",
    )
    sample_path = "".join(row.file.lower() for row in df.select("file").take(1))
    missing_column_predicates = [
        f"{name} = {_MISSING_COLUMN_SENTINEL}"
        for name in _get_string_columns(schema)
        if f"/{name}=" not in sample_path
    ]
    return (
        df.filter(" OR ".join(missing_column_predicates) or "false")
        .select("file")
        .distinct()
    )


def stream_parquet(
    reader: DataStreamReader, directory: str, schema: StructType, table: str
) -> DataFrame:
    """Stream a directory, failing the micro-batch if a file is missing a string column that the job uses.

    Future files cannot be validated up front, so missing columns default to a sentinel that is checked on read.
    """
    stream_df = reader.schema(_with_sentinel_defaults(schema)).parquet(directory)

    def build_validation_expr(name: str) -> str:
        error_message = literal(
            f"the table {table} lacks the column {name} in a file of {directory}"
        )
        return f"if({name} = {_MISSING_COLUMN_SENTINEL}, raise_error({error_message}), {name})"

    return with_columns(
        stream_df,
        **{name: build_validation_expr(name) for name in _get_string_columns(schema)},
    )


def _get_string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == StringType()]


def _with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema that reads missing string columns as the sentinel value instead of null."""
    default_metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINEL}
    sentinel_fields = {
        name: StructField(name, StringType(), metadata=default_metadata)
        for name in _get_string_columns(schema)
    }
    return StructType([sentinel_fields.get(field.name, field) for field in schema])
