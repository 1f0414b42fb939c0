"""Read and write a tokenized corpus as Arrow IPC stream files of fixed-length sequences.

Token ids are concatenated in ``doc_id`` order. Each task writes one range partition of documents to a single
file, and pads only that file's last sequence. Each row contains:

- ``input_ids``, a fixed-size list of unsigned integers;
- ``attention_mask``, a fixed-size list of booleans that are false on padding;
- ``documents``, the ``doc_id`` and the ``end`` position of each document that ends in the row.

Fixed-size lists have no offsets, so each batch is a dense matrix that a trainer can memory-map. The stream
format has no footer, so a Parquet ``_manifest`` table, written last, lists the files and their batch offsets.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from pledgelens.functions.sql import with_columns, project
from pledgelens.llm import tokens
from pledgelens.llm.task_files import (
    create_output_dir,
    open_input_file,
    part_file_name,
    published,
)
from pledgelens.llm.workers import Batches, map_batches, split_batches
from pledgelens.operators.ranking import range_sort
from pledgelens.sources.scratch import spooled

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256

_MANIFEST_SCHEMA = "file string, n_tokens long, n_sequences long, batch_sequences int, batch_offsets array<long>"
_DOCUMENT_END_TYPE = pa.struct([("doc_id", pa.int64()), ("end", pa.int32())])


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_sequences: int = BATCH_SEQUENCES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the tokens to a new directory and return the manifest.

    Null or empty text produces only ``end_id``. Each row is a separate document: rows with the same ``doc_id`` are
    ordered by text hash, and null ids sort last. Empty input produces an empty manifest and no token files.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    output_dir = create_output_dir(spark, output_dir)
    tokenizer_broadcast = tokens.broadcast_tokenizer(spark, tokenizer_path)
    dtype = tokens.get_token_id_dtype(tokenizer_broadcast.value, end_id)

    def write_partition(batches: Batches) -> Batches:
        encoder = tokens.get_cached_encoder(tokenizer_broadcast.value, end_id, dtype)
        encoded_batches = (
            (batch["doc_id"], *encoder.encode(batch["text"]))
            for batch in split_batches(batches, "text")
        )
        chunks = _rebatch_tokens(
            encoded_batches, sequence_length * batch_sequences, dtype
        )
        output_batches = (
            _build_sequence_batch(*chunk, sequence_length) for chunk in chunks
        )
        first_batch = next(output_batches, None)
        if first_batch is not None:
            yield _write_file(
                output_dir,
                first_batch.schema,
                chain([first_batch], output_batches),
                batch_sequences,
            )

    texts = project(documents, doc_id="bigint(doc_id)", text="string(text)")
    sorted_texts = range_sort(texts, [asc_nulls_last("doc_id"), xxhash64("text")])
    files = spooled(map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA))
    with_columns(
        files,
        first_token="sum(n_tokens) OVER (ORDER BY file) - n_tokens",
        first_sequence="sum(n_sequences) OVER (ORDER BY file) - n_sequences",
    ).write.parquet(f"{output_dir}/_manifest/files")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest: one row per file, with its ``location``, counts, and global token and sequence offsets."""
    manifest = spark.read.parquet(f"{input_dir}/_manifest/files")
    base_path_expr = "url_decode(replace(regexp_replace(_metadata.file_path, '_manifest/files/[^/]*$', ''), '+', '%2B'))"
    return with_columns(manifest, location=f"concat({base_path_expr}, file)")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read documents from token files as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are packed as little-endian uint32. Each task holds one batch and one partial document in memory.
    """

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input_file(entry["location"]) as source:
                yield from _iter_document_batches(
                    pa.ipc.open_stream(source), entry["first_token"]
                )

    files = read_manifest(spark, input_dir).select("location", "first_token")
    n_partitions = max(files.count(), 1)
    return map_batches(
        files.repartition(n_partitions),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenSequences:
    """A random-access reader for training without Spark. ``sequences[i]`` returns the token ids and attention mask.

    Both are Arrow arrays. For local files, they are zero-copy views of the memory-mapped file.
    """

    def __init__(self, input_dir: str, manifest: pa.Table):
        self._folder = input_dir
        self._manifest = manifest.sort_by("file")
        self._ends = np.cumsum(self._manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        (entry,) = self._manifest.slice(
            np.searchsorted(self._ends, index, side="right"), 1
        ).to_pylist()
        batch_index, row_index = divmod(
            index - entry["first_sequence"], entry["batch_sequences"]
        )
        with open_input_file(f"{self._folder}/{entry['file']}") as source:
            schema = pa.ipc.read_schema(source)
            source.seek(entry["batch_offsets"][batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )


def _rebatch_tokens(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    chunk_size: int,
    dtype: np.dtype,
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield ``chunk_size`` tokens at a time (the last may be short), with the documents ending there and their end offsets."""
    token_ids = np.empty(0, dtype)
    doc_ids = pa.array([], pa.int64())
    end_offsets = np.empty(0, np.int64)
    for batch_doc_ids, batch_token_ids, offsets in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        end_offsets = np.concatenate([end_offsets, offsets[1:] + len(token_ids)])
        token_ids = np.concatenate([token_ids, batch_token_ids])
        while len(token_ids) >= chunk_size:
            n_complete = np.searchsorted(end_offsets, chunk_size, side="right")
            yield token_ids[:chunk_size], doc_ids[:n_complete], end_offsets[:n_complete]
            token_ids = token_ids[chunk_size:]
            doc_ids = doc_ids[n_complete:]
            end_offsets = end_offsets[n_complete:] - chunk_size
    if len(token_ids):
        yield token_ids, doc_ids, end_offsets


def _build_sequence_batch(
    token_ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(token_ids, (0, -len(token_ids) % seq_len))
    rows = (ends - 1) // seq_len
    doc_ends = pa.StructArray.from_arrays(
        [doc_ids, pa.array(ends - rows * seq_len, pa.int32())],
        fields=list(_DOCUMENT_END_TYPE),
    )
    list_offsets = np.searchsorted(rows, np.arange(len(padded) // seq_len + 1))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(token_ids)), seq_len
            ),
            "documents": pa.ListArray.from_arrays(
                pa.array(list_offsets, pa.int32()), doc_ends
            ),
        }
    )


def _write_file(
    output_dir: str, schema: pa.Schema, batches: Batches, batch_sequences: int
) -> pa.RecordBatch:
    """Write the current task's part file and return its manifest entry."""
    file_name = part_file_name(".arrows")
    offsets, n_tokens, n_sequences = [], 0, 0
    with published(output_dir, file_name) as stream, pa.ipc.new_stream(
        stream, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            offsets.append(stream.tell() - pa.ipc.get_record_batch_size(batch))
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
    return pa.record_batch(
        {
            "file": [file_name],
            "n_tokens": [n_tokens],
            "n_sequences": [n_sequences],
            "batch_sequences": pa.array([batch_sequences], pa.int32()),
            "batch_offsets": [offsets],
        }
    )


def _iter_document_batches(
    batches: Iterable[pa.RecordBatch], start_offset: int
) -> Batches:
    pending_chunks: list[np.ndarray] = []
    for batch in batches:
        token_ids = batch["input_ids"].values.to_numpy()[
            : batch["attention_mask"].values.true_count
        ]
        doc_ends = batch["documents"].flatten()
        if not len(doc_ends):
            pending_chunks.append(token_ids)
            continue
        rows = batch["documents"].value_parent_indices().to_numpy()
        end_offsets = (
            rows * batch["input_ids"].type.list_size + doc_ends.field("end").to_numpy()
        )
        offsets = np.concatenate([[0], end_offsets + sum(map(len, pending_chunks))])
        token_ids = np.concatenate([*pending_chunks, token_ids])
        yield pa.record_batch(
            {
                "doc_id": doc_ends.field("doc_id"),
                "start": start_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": tokens.pack_token_ids(token_ids, offsets),
            }
        )
        start_offset += offsets[-1]
        pending_chunks = [token_ids[offsets[-1] :]]
