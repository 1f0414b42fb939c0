"""Best-fit packing of documents into training sequences (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024).

Only documents longer than a sequence are split. The chunks are hash-partitioned into shards, and each shard is packed
with best-fit decreasing. All shards have the same length distribution, so sharding wastes about half a sequence per
shard. The packing tasks receive only chunk lengths, never token ids.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pledgelens.functions.sql import with_columns, project, summarise
from pledgelens.llm import tokens
from pledgelens.llm.arrays import lengths_to_offsets, concat_ranges
from pledgelens.llm.workers import Batches, map_batches, prepare_workers, split_batches
from pledgelens.sources.scratch import spooled

SHARD_PIECES = 100_000


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). Only a document's first chunk can be shorter than ``capacity``. Null or empty text yields one chunk
    containing ``end_id``. Each row is a separate document, even if its id is null or duplicated. Other columns are
    ignored.
    """
    tokenizer_broadcast = tokens.broadcast_tokenizer(
        documents.sparkSession, tokenizer_path
    )

    def chunk_batches(batches: Batches) -> Batches:
        encoder = tokens.get_cached_encoder(
            tokenizer_broadcast.value, end_id, np.dtype("<u4")
        )
        for batch in split_batches(batches, "text"):
            token_ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_ends = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
            )
            chunk_lengths = np.minimum(chunk_ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_ends - chunk_lengths,
                    "length": chunk_lengths,
                    "ids": tokens.pack_token_ids(
                        token_ids, lengths_to_offsets(chunk_lengths)
                    ),
                }
            )

    texts = project(documents, doc_id="bigint(doc_id)", text="string(text)")
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    chunks: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    ``length`` must be between 1 and ``capacity``. Offsets are contiguous from 0, and equal-length chunks are placed
    in input order. Existing ``sequence_id`` and ``offset`` columns are overwritten, and other columns are preserved.
    Empty input returns no rows.
    """
    spark = chunks.sparkSession
    prepare_workers(spark)
    chunks = chunks.drop("sequence_id", "offset")
    numbered = spooled(
        project(
            chunks,
            size="bigint(length)",
            row="struct(*)",
            number="monotonically_increasing_id()",
        )
    )
    n_shards = max(math.ceil(numbered.count() / shard_pieces), 1)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("size", "descending"), ("number", "ascending")])
        assignments = np.array(
            list(best_fit(shard["size"].to_pylist(), capacity)), np.int64
        )
        sequence_ids = assignments[:, 0] * n_shards + key[0].as_py()
        return pa.table(
            {
                "number": shard["number"],
                "sequence_id": sequence_ids,
                "offset": assignments[:, 1],
            }
        )

    sharded = project(
        numbered, "number", "size", shard=f"pmod(xxhash64(number), {n_shards})"
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return numbered.join(assignments, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``ids``, ``length`` and ordered ``pieces``.

    A sequence cannot have more chunks than tokens, so group size is bounded by the sequence capacity.
    """
    grouped = summarise(
        packed,
        ["sequence_id"],
        length="sum(length)",
        parts="array_sort(collect_list(struct(offset, doc_id, piece, length, ids)))",
    )
    return with_columns(
        grouped,
        ids="aggregate(parts, binary(''), (ids, part) -> concat(ids, part.ids))",
        pieces="transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length))",
    ).drop("parts")


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the fullest bin it fits in, or to a new bin, and yield ``(bin_id, offset)``."""
    open_bins = _BinCapacityTree(capacity)
    n_bins = 0
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into sequences of {capacity}"
            )
        best_bin = open_bins.take_tightest(length)
        if best_bin is None:
            best_bin, n_bins = (n_bins, capacity), n_bins + 1
        bin_id, remaining = best_bin
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
        yield bin_id, capacity - remaining


class _BinCapacityTree:
    """Segment tree with one leaf per remaining capacity. Each node stores the maximum over the bins in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        if len(self._bins[remaining]) == 1:
            self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2
