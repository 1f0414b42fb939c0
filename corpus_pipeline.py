"""Clean raw documents and build a packing plan for training sequences.

Each stage consumes the full output of the previous stage. Its result is written to the shared directory as Parquet
and read back, so losing an executor only reruns tasks of the current stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pledgelens.llm import queries
from pledgelens.llm.decontamination import decontaminate
from pledgelens.llm.jaccard_join import drop_near_duplicates
from pledgelens.session import get_session
from pledgelens.sources.scratch import spooled


def keep_high_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low nearest-neighbour quality score, and those with null or blank text.

    Neighbours come from the original ``documents`` table in ``sf_dir``, because ``labels`` refers to those rows.
    """
    score = queries.quality_score(
        queries.table(spark, sf_dir, "documents"),
        queries.table(spark, sf_dir, "labels"),
    )
    return docs.filter(score >= queries.MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages or contain no letters."""
    return docs.filter(~queries.predict_language(docs)["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Documents with null text are kept."""
    return decontaminate(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2048 tokens. Null text yields only the end token."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality", keep_high_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage except the last filters rows and preserves the schema. Empty input produces empty output.
    """
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spooled(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "input",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.input).write.parquet(arguments.output)
