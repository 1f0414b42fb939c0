"""Detect benchmark contamination by finding exact and approximate matches of benchmark items in documents.

1. Bucket items by length. Each bucket gets a CGK hash family for its window size, with enough repetitions to reach
   the target recall, and the item hashes form an index.
2. Hash the windows of all documents in one pass. A Bloom filter of the index discards nearly all of them map-side.
3. Join the remaining hashes with the index and verify each candidate by computing its exact edit distance.

Only candidate documents are materialised or shuffled, and there is no limit on the benchmark size.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from pledgelens.errors import InvalidInput
from pledgelens.functions.sql import with_columns, literals, project, summarise
from pledgelens.llm import cgk
from pledgelens.llm.arrays import lengths_to_offsets, concat_ranges
from pledgelens.llm.bloom import build_bloom_filter, probe_bloom_filter
from pledgelens.llm.folding import from_code_points, to_code_points, normalise_text
from pledgelens.llm.row_keys import (
    ROW_KEY_TYPE,
    extract_doc_id,
    select_keyed_texts,
    split_by_membership,
    wrapped,
)
from pledgelens.llm.workers import (
    Batches,
    map_batches,
    split_batches,
    decode_strings,
    make_text_udf,
)
from pledgelens.sources.scratch import spooled

_KEPT_CATEGORIES = "LMN"
_BATCH_ITEMS = 10_000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. A leak is a document substring within ``max_edit_rate * len(item)`` edits of an item.

    Case, punctuation and whitespace are normalised. Exact matches are always found. Matches with the maximum number
    of edits are found with probability ``target_recall``, measured on up to ``calibration_items`` items per length
    bucket. Items shorter than ``min_item_chars`` are ignored, as they are too short to be evidence of a leak.
    """

    max_edit_rate: float = 0.1
    target_recall: float = 0.95
    min_item_chars: int = 24
    calibration_items: int = 32

    def __post_init__(self):
        if not (
            0 <= self.max_edit_rate < 1
            and 0 < self.target_recall < 1
            and self.min_item_chars >= cgk.MIN_WINDOW
        ):
            raise InvalidInput(f"{self} is out of range")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked item, with ``row_key``, ``item_id`` and the minimum edit ``distance``.

    Null and empty texts are ignored in both inputs. Duplicate rows count once, and rows with the same id but different
    texts are treated as distinct. If either input is empty, the result is empty. Extra columns are ignored.
    """
    items = _normalise_items(benchmark, config)
    min_item_length = items.agg(F.min(length("item"))).first()[0]
    if min_item_length is None:
        return documents.sparkSession.createDataFrame(
            [], f"row_key {ROW_KEY_TYPE}, item_id long, distance int"
        )
    min_window_size = min(min_item_length, cgk.MAX_WINDOW)
    window_sizes = [
        min_window_size << power
        for power in range((cgk.MAX_WINDOW // min_window_size).bit_length())
    ]
    items = with_columns(
        items,
        size=f"array_max(filter(array({literals(window_sizes)}), size -> size <= length(item)))",
    )
    families = _build_hash_families(items, config)
    index = spooled(_index(items, families))
    candidate_docs = spooled(
        _find_candidate_documents(documents, families, build_bloom_filter(index, "key"))
    )
    hits = candidate_docs.selectExpr("row_key", "inline(hits)").join(index, "key")
    candidates = summarise(
        hits,
        ["row_key", "item_key"],
        starts="sort_array(collect_set(position - offset))",
    )
    return spooled(
        _verify_candidates(
            candidates,
            items,
            candidate_docs.drop("hits").dropDuplicates(["row_key"]),
            config,
        )
    )


def leak_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` (closest match first) for each row of ``documents``."""
    leaks = find_leaks(documents, benchmark, config)
    leaks_by_doc = spooled(
        summarise(
            leaks,
            ["row_key"],
            leaks="sort_array(collect_list(struct(distance, item_id)))",
        )
    )
    return project(
        select_keyed_texts(documents).join(leaks_by_doc, "row_key", "left"),
        doc_id=extract_doc_id("row_key"),
        contaminated="leaks IS NOT NULL",
        leaks="coalesce(leaks, array())",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Remove documents that contain a leaked benchmark item, preserving all columns."""
    leaks = find_leaks(documents, benchmark, config)
    candidate_docs, clean_docs = split_by_membership(wrapped(documents), leaks)
    return clean_docs.unionByName(
        candidate_docs.join(leaks, "row_key", "left_anti")
    ).select("row.*")


def infix_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers's bit-vector algorithm (1999). ``vp``/``vn`` and ``hp``/``hn`` mark the positive/negative vertical and
    horizontal deltas, and ``d0`` marks the zero diagonal deltas.
    """
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for index, char in enumerate(pattern):
        char_masks[char] |= 1 << index
    last_bit = len(pattern) - 1
    full_mask = (2 << last_bit) - 1
    vp, vn = full_mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        matches = char_masks[char] | vn
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp, hn = vn | full_mask & ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return min_distance


def _normalise_items(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    def normalise_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [
                from_code_points(normalise_text(text, _KEPT_CATEGORIES))
                for text in texts
            ],
            pa.string(),
        )

    normalised_text = make_text_udf(normalise_batch, "string", _BATCH_ITEMS)(
        col("text").cast("string")
    )
    items = benchmark.select(
        col("item_id").cast("long"), normalised_text.alias("item")
    ).distinct()
    items = spooled(with_columns(items, item_key="monotonically_increasing_id()"))
    return items.filter(f"length(item) >= {config.min_item_chars}")


def _build_hash_families(
    items: DataFrame, config: LeakSearchConfig
) -> list[cgk.WindowHashFamily]:
    chars_by_size = dict(
        summarise(items, ["size"], chars="sum(length(item))").collect()
    )
    sampled = with_columns(
        items, draw="row_number() OVER (PARTITION BY size ORDER BY xxhash64(item))"
    )
    sampled = sampled.filter(f"draw <= {config.calibration_items}")
    sample_rows = sorted(sampled.selectExpr("size", "left(item, size)").collect())
    families = []
    for size in sorted(chars_by_size):
        samples = [
            to_code_points(item) for item_size, item in sample_rows if item_size == size
        ]
        families.append(
            cgk.calibrate_hash_family(
                size,
                samples,
                chars_by_size[size],
                config.max_edit_rate,
                config.target_recall,
            )
        )
    return families


def _index(items: DataFrame, families: list[cgk.WindowHashFamily]) -> DataFrame:
    def hash_items(batches: Batches) -> Batches:
        for batch in split_batches(batches, "item"):
            for family in families:
                bucket = batch.filter(batch["size"].to_numpy() == family.size)
                if not (texts := decode_strings(bucket["item"])):
                    continue
                codes = to_code_points("".join(texts))
                lengths = np.array([len(text) for text in texts])
                counts = lengths - family.width + 1
                starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
                postings = {
                    "item_key": bucket["item_key"].to_numpy().repeat(counts),
                    "offset": concat_ranges(0 * counts, counts),
                }
                for repetition in range(family.repetitions):
                    yield pa.record_batch(
                        {
                            "key": family.at_every_start(codes, repetition)[starts],
                            **postings,
                        }
                    )

    return map_batches(items, hash_items, "key long, item_key long, offset long")


def _find_candidate_documents(
    documents: DataFrame, families: list[cgk.WindowHashFamily], bloom: np.ndarray
) -> DataFrame:
    """Return documents with a window that passes the Bloom filter, with their normalised text and window ``hits``."""
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(bloom)

    def scan_documents(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            texts = [
                normalise_text(text, _KEPT_CATEGORIES)
                for text in decode_strings(batch["text"])
            ]
            offsets = lengths_to_offsets([len(text) for text in texts])
            keys, positions = _find_candidate_windows(
                np.concatenate(texts), families, bloom_broadcast.value
            )
            doc_indices = np.searchsorted(offsets, positions, side="right") - 1
            candidate_indices, hit_counts = np.unique(doc_indices, return_counts=True)
            hits = pa.StructArray.from_arrays(
                [keys, positions - offsets[doc_indices]], ["key", "position"]
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(candidate_indices),
                    "text": pa.array(
                        [from_code_points(texts[index]) for index in candidate_indices],
                        pa.string(),
                    ),
                    "hits": pa.ListArray.from_arrays(
                        pa.array(lengths_to_offsets(hit_counts), pa.int32()), hits
                    ),
                }
            )

    schema = f"row_key {ROW_KEY_TYPE}, text string, hits array<struct<key: long, position: long>>"
    return map_batches(select_keyed_texts(documents), scan_documents, schema)


def _find_candidate_windows(
    codes: np.ndarray, families: list[cgk.WindowHashFamily], bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that pass the Bloom filter and their positions, sorted by position."""
    hits = []
    for family in families:
        for start, keys in family.along(codes, range(family.repetitions)):
            hit_indices = probe_bloom_filter(bloom, keys)
            hits.append(
                np.stack([keys[hit_indices], start + hit_indices * family.width])
            )
    keys, positions = np.concatenate(hits, axis=1)
    order = np.argsort(positions)
    return keys[order], positions[order]


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, texts: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Compute each candidate's exact edit distance and keep those within the allowed number of edits.

    An approximate match starts and ends within ``edits`` characters of where an exact match would.
    """

    def compute_distances(batches: Batches) -> Batches:
        for batch in split_batches(batches, "stretch"):
            rows = batch.select(["item", "stretch", "starts", "edits"]).to_pylist()
            distances = pa.array(
                [_min_edit_distance(**row) for row in rows], pa.int32()
            )
            yield batch.select(["row_key", "item_id", "edits"]).append_column(
                "distance", distances
            )

    pairs = with_columns(
        candidates.join(items, "item_key"),
        edits=f"int(length(item) * {config.max_edit_rate})",
    )
    pairs = with_columns(
        pairs.join(texts, "row_key"), first="greatest(starts[0] - edits, 0)"
    )
    substrings = project(
        pairs,
        "row_key",
        "item_id",
        "item",
        "edits",
        stretch="substring(text, first + 1, element_at(starts, -1) + length(item) + edits - first)",
        starts="transform(starts, start -> start - first)",
    )
    distances = map_batches(
        substrings,
        compute_distances,
        f"row_key {ROW_KEY_TYPE}, item_id long, edits int, distance int",
    )
    return summarise(
        distances.filter("distance <= edits"),
        ["row_key", "item_id"],
        distance="min(distance)",
    )


def _min_edit_distance(item: str, stretch: str, starts: list[int], edits: int) -> int:
    """Return the minimum edit distance over the candidate ranges, merging overlaps so no text is scanned twice."""
    min_distance = len(item)
    for run in np.split(
        starts, np.flatnonzero(np.diff(starts) > len(item) + 2 * edits) + 1
    ):
        min_distance = min(
            min_distance,
            infix_distance(
                item, stretch[max(run[0] - edits, 0) : run[-1] + len(item) + edits]
            ),
        )
        if min_distance == 0:
            break
    return min_distance
