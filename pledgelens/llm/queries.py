"""Queries that run the operators with production parameters over a directory of ``<table>.parquet`` files."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pledgelens.errors import MissingInput
from pledgelens.functions.sql import with_columns
from pledgelens.llm import chat, html_text, packing, token_files, top_k, warc
from pledgelens.llm.decontamination import leak_report
from pledgelens.llm.jaccard_join import jaccard_join
from pledgelens.llm.language import fit_language_model
from pledgelens.llm.quality import fit_quality_model
from pledgelens.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
MIN_QUALITY = 0.7

# Holdout predicates: these documents are excluded from training so each classifier can be evaluated on them.
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInput(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each crawled page as plain text."""
    return html_text.extract_pages(table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, including the matching benchmark items."""
    return leak_report(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = table(spark, data_dir, "documents")
    prediction = predict_language(documents).alias("verdict")
    predictions = documents.select(
        "doc_id", expr(LANGUAGE_HELD_OUT).alias("held_out"), prediction
    )
    return predictions.select("doc_id", "held_out", "verdict.*")


def predict_language(documents: DataFrame) -> Column:
    """Fit a language classifier on the training split and return its prediction column for ``text``."""
    return fit_language_model(documents.filter(f"NOT ({LANGUAGE_HELD_OUT})")).classify(
        col("text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    documents = table(spark, data_dir, "documents")
    score = quality_score(documents, table(spark, data_dir, "labels")).alias("score")
    scores = documents.select("doc_id", expr(QUALITY_HELD_OUT).alias("held_out"), score)
    return with_columns(scores, predicted=f"int(score >= {MIN_QUALITY}D)")


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model on the training split and return its score column for ``text``."""
    return fit_quality_model(
        documents, labels.filter(f"NOT ({QUALITY_HELD_OUT})")
    ).score(col("text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantising components in steps of 1/256."""
    vectors = top_k.quantise_embeddings(table(spark, data_dir, "embeddings"), scale=256)
    return top_k.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are snapshots of another conversation."""
    return chat.format_conversations(table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Chunk the documents and assign sequence positions, replacing each chunk's token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        documents, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return packing.pack(_with_checksum(chunks), SEQUENCE_TOKENS)


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back to return each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, output_dir, tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return _with_checksum(token_files.read_documents(spark, output_dir))


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read them back to return each record's metadata."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        table(spark, data_dir, "pages"),
        output_dir,
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return with_columns(df, ids_crc32="crc32(ids)").drop("ids")
