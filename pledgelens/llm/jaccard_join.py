"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

1. Deduplicate identical shingle sets, regardless of how many documents share them.
2. Partition the forest's tries by branch, the shortest prefix that the target recall can require. Branches with
   mostly the same sets share a bucket (the ``home`` column), so a text is shuffled about once, not once per tree.
3. Prune skewed buckets without losing matches. Drop texts that only share boilerplate, and replace instances of the
   same template with one representative.
4. Build each bucket's tries in one task, match progressively shorter prefixes, and verify candidate pairs exactly.
   Buckets that are still large are split into blocks, with one task per pair of blocks (a tile).
5. Cluster the results with connected components. Tasks return link counts and a spanning forest, never all pairs.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pledgelens.functions.sql import with_columns, literal, only_if, project, summarise
from pledgelens.llm.arrays import mix64
from pledgelens.llm.forest import LSHForest
from pledgelens.llm.row_keys import (
    ROW_KEY_TYPE,
    extract_doc_id,
    select_keyed_texts,
    split_by_membership,
    wrapped,
)
from pledgelens.llm.workers import Batches, map_batches, split_batches, decode_strings
from pledgelens.operators.components import connected_components
from pledgelens.operators.reshape import union_by_name
from pledgelens.sources.scratch import spooled

BLOCK_SETS = 1000
BLOCK_SHINGLES = 500_000

_HOPS_TO_HOME = 2
# A set's 128-bit fingerprint is the XOR of its shingle hashes, so a shingle can be removed by XORing it again.
_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
_TILE_COLUMNS = ("home", "earlier_homes", "row_key", "copies", "size", "text")


def jaccard_join(documents: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other matching rows) for each row.

    A cluster is a connected component of the similarity graph, and ``class_id`` is its smallest document id. Exact
    duplicates, including duplicate rows, match each other and everything their text matches. A null text, or any
    text without words, matches no other document. Rows with the same id but different texts are separate documents,
    and null ids sort last. Empty input returns no rows, and other columns are ignored.
    """
    clustered = _cluster_rows(documents, forest)
    return project(
        clustered,
        doc_id=extract_doc_id("row_key"),
        class_id=extract_doc_id("first_row"),
        n_links="n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` cluster, preserving all columns."""
    linked = spooled(_cluster_rows(documents, forest).filter("n_links > 0"))
    candidates, unmatched = split_by_membership(wrapped(documents), linked)
    deduped = candidates.dropDuplicates(["row_key"]).join(
        linked.filter("row_key != first_row"), "row_key", "left_anti"
    )
    return unmatched.unionByName(deduped).select("row.*")


def _cluster_rows(documents: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each row's ``row_key``, the smallest row key in its cluster (``first_row``), and ``n_links``."""
    texts = select_keyed_texts(documents)
    sketches = spooled(_compute_sketches(texts, forest))
    sets = summarise(
        sketches,
        _FINGERPRINT_COLUMNS,
        row_key="min(row_key)",
        copies="count(*)",
        size="first(size)",
        branches="first(branches)",
    )
    sets = spooled(with_columns(sets, number="monotonically_increasing_id()"))
    links = _find_links(texts, spooled(_assign_buckets(sets)), forest)
    components = connected_components(
        project(links.filter("hub < row_key"), "hub", node="row_key").distinct()
    )
    links_and_components = union_by_name(
        [links.drop("hub"), project(components, "hub", row_key="node")]
    )
    totals = summarise(
        links_and_components, ["row_key"], partners="sum(partners)", hub="min(hub)"
    )
    set_clusters = project(
        sets.join(totals, "row_key", "left"),
        *_FINGERPRINT_COLUMNS,
        first_row="coalesce(hub, row_key)",
        n_links="copies - 1 + coalesce(partners, 0)",
    )
    clustered = sketches.join(
        spooled(set_clusters.filter("n_links > 0")), _FINGERPRINT_COLUMNS, "left"
    )
    return project(
        clustered,
        "row_key",
        first_row="coalesce(first_row, row_key)",
        n_links="coalesce(n_links, 0)",
    )


def _compute_sketches(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute the fingerprint, ``size`` and ``branches`` of each row's shingle set.

    Empty sets are fingerprinted by document id to keep them distinct.
    """

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            sets = [forest.shingles(text) for text in decode_strings(batch["text"])]
            fingerprints = np.array(
                [np.bitwise_xor.reduce(_fingerprint_shingles(s), axis=1) for s in sets]
            )
            sizes = np.array([len(s) for s in sets])
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "print_high": fingerprints[:, 0],
                    "print_low": np.where(
                        sizes > 0, fingerprints[:, 1], batch["row_key"].field("id")
                    ),
                    "size": sizes,
                    "branches": pa.array(
                        map(forest.branches, sets), pa.list_(pa.int64())
                    ),
                }
            )

    schema = f"row_key {ROW_KEY_TYPE}, print_high long, print_low long, size long, branches array<long>"
    return map_batches(texts, sketch_batches, schema)


def _fingerprint_shingles(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's contribution to the high and low halves of a fingerprint."""
    return mix64(np.stack([shingles, ~shingles])).view(np.int64)


def _assign_buckets(sets: DataFrame) -> DataFrame:
    """Return one row per set and bucket (``home``), with the set's lower-numbered buckets in ``earlier_homes``.

    Only branches shared by multiple sets get a bucket. A branch's ``hub`` is its smallest set id, and its bucket is
    found by a few hops from there, each to the current set's smallest ``hub``. Limiting the hops groups near
    duplicates together without chaining the whole corpus into one bucket.
    """
    leaves = project(sets, "number", branch="explode(branches)")
    shared_branches = summarise(
        leaves, ["branch"], hub="min(number)", leaves="count(*)"
    ).filter("leaves > 1")
    members = spooled(
        leaves.join(spooled(shared_branches.drop("leaves")), "branch")
        .select("number", "hub")
        .distinct()
    )
    parents = spooled(
        project(
            summarise(members, ["number"], onward="min(hub)"), "onward", hub="number"
        )
    )
    for _ in range(_HOPS_TO_HOME):
        members = project(members.join(parents, "hub"), "number", hub="onward")
    buckets = summarise(members, ["number"], homes="sort_array(collect_set(hub))").join(
        sets.drop("branches"), "number"
    )
    return with_columns(
        with_columns(buckets, home="explode(homes)"),
        earlier_homes="filter(homes, own -> own < home)",
    ).drop("homes")


def _find_links(
    texts: DataFrame, assignments: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return partial link counts (``partners``) for each matched set, each with a ``hub`` in the same component.

    A set's partial counts sum to its total number of links.
    """
    candidates, _ = split_by_membership(texts, assignments)
    members = candidates.dropDuplicates(["row_key"]).join(assignments, "row_key")
    skewed = spooled(
        summarise(assignments, ["home"], is_crowded=f"count(*) > {BLOCK_SETS}").filter(
            "is_crowded"
        )
    )
    if skewed.isEmpty():
        return spooled(_matched(members, assignments, forest))

    members = spooled(members.join(skewed, "home", "left"))
    equivalent_sets = spooled(
        _assign_representatives(members.filter("is_crowded"), forest)
    )
    representatives = with_columns(
        equivalent_sets.filter("row_key = delegate"), copies="twin_rows"
    )
    pruned = union_by_name([members.filter("is_crowded IS NULL"), representatives])
    links = spooled(_matched(pruned, pruned, forest))
    link_counts = spooled(
        summarise(
            with_columns(links, delegate="row_key"),
            ["home", "delegate"],
            won="sum(partners)",
        )
    )
    propagated_links = project(
        equivalent_sets.join(link_counts, ["home", "delegate"], "left"),
        "row_key",
        partners="if(row_key = delegate, 0, coalesce(won, 0)) + if(twins_link, twin_rows - copies, 0)",
        hub="delegate",
    )
    return union_by_name([links, spooled(propagated_links.filter("partners > 0"))])


def _assign_representatives(members: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the sets that could match within their bucket, each with its representative (``delegate``).

    A shingle unique to one set contributes to no intersection, so a set with too many unique shingles cannot match.
    Equal-sized sets that differ only in unique shingles are equivalent: they are equally similar to one another and
    to any other set, so only their representative needs to be compared.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            sets = [forest.shingles(text) for text in decode_strings(batch["text"])]
            keys = batch.drop_columns("text").take(
                np.repeat(np.arange(len(sets)), list(map(len, sets)))
            )
            yield pa.record_batch(
                [*keys.columns, *_fingerprint_shingles(np.concatenate(sets))],
                ["home", "number", *_FINGERPRINT_COLUMNS],
            )

    schema = "home long, number long, print_high long, print_low long"
    shingles = map_batches(
        members.select("home", "number", "text"), explode_shingles, schema
    )
    unique = summarise(
        shingles, ["home", *_FINGERPRINT_COLUMNS], number="min(number)", sets="count(*)"
    ).filter("sets = 1")
    xor_aggs = {
        f"private_{column}": f"bit_xor({column})" for column in _FINGERPRINT_COLUMNS
    }
    reduced_sets = with_columns(
        members.join(
            summarise(unique, ["home", "number"], private="count(*)", **xor_aggs),
            ["home", "number"],
            "left",
        ),
        core="size - coalesce(private, 0)",
        **{
            column: f"{column} ^ coalesce(private_{column}, 0)"
            for column in _FINGERPRINT_COLUMNS
        },
    )
    reduced_sets = spooled(
        reduced_sets.filter(f"core / size >= {literal(forest.threshold)}")
    )
    group_keys = ["home", "earlier_homes", "size", *_FINGERPRINT_COLUMNS]
    groups = spooled(
        summarise(
            reduced_sets, group_keys, delegate="min(row_key)", twin_rows="sum(copies)"
        )
    )
    match_expr = f"size(earlier_homes) = 0 AND core / (2 * size - core) >= {literal(forest.threshold)}"
    return with_columns(
        reduced_sets.join(groups, group_keys),
        twins_link=match_expr,
        text=only_if("row_key = delegate", "text"),
    )


def _matched(members: DataFrame, sizes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the bucket (``home``), link count (``partners``) and component root (``hub``) per tile and matched set.

    ``sizes`` provides ``home`` and ``size`` for the same rows as ``members`` and is cheaper to read.
    """
    blocks_expr = f"int(ceil(greatest(count(*) / {BLOCK_SETS}, least(sum(size) / {BLOCK_SHINGLES}, count(*)))))"
    large_buckets = spooled(
        summarise(sizes, ["home"], blocks=blocks_expr).filter("blocks > 1")
    )
    members = (
        members.select(*_TILE_COLUMNS)
        .join(large_buckets, "home", "left")
        .fillna(1, "blocks")
    )
    members = with_columns(
        members,
        block="pmod(hash(row_key, 1), blocks)",
        other="explode(sequence(0, blocks - 1))",
    )
    tiles = with_columns(
        members, low="least(block, other)", high="greatest(block, other)"
    ).drop("other", "blocks")

    def match_tile(tile: pa.Table) -> pa.Table:
        keys = (
            tile["row_key"]
            .combine_chunks()
            .cast(pa.struct({"id": pa.int64(), "text_hash": pa.int64()}))
        )
        order = np.lexsort([keys.field("text_hash"), keys.field("id")])
        tile, keys = tile.take(order), keys.take(order)
        left, right = forest.links(
            [forest.shingles(text) for text in decode_strings(tile["text"])],
            _pairs_owned_by_tile(tile),
        )
        row_counts = tile["copies"].to_numpy()
        link_counts = np.bincount(left, row_counts[right], len(tile)) + np.bincount(
            right, row_counts[left], len(tile)
        )
        root_keys = keys.take(_connected_components(len(tile), left, right))
        result = {
            "home": tile["home"],
            "row_key": keys,
            "partners": link_counts.astype(np.int64),
            "hub": root_keys,
        }
        return pa.table(result).filter(link_counts > 0)

    schema = f"home long, row_key {ROW_KEY_TYPE}, partners long, hub {ROW_KEY_TYPE}"
    return tiles.groupBy("home", "low", "high").applyInArrow(match_tile, schema)


def _pairs_owned_by_tile(tile: pa.Table) -> np.ndarray:
    """Return a boolean mask of the pairs this tile should compare.

    Each pair is assigned to exactly one tile: the one for its two blocks in the first bucket that both sets share.
    """
    blocks = tile["block"].to_numpy()
    mask = (blocks[:, None] != blocks) | (tile["low"][0] == tile["high"][0])
    earlier_buckets = tile["earlier_homes"].to_pylist()
    members_by_bucket = {bucket: [] for bucket in chain.from_iterable(earlier_buckets)}
    for member, buckets in enumerate(earlier_buckets):
        for bucket in buckets:
            members_by_bucket[bucket].append(member)
    for members in members_by_bucket.values():
        mask[np.ix_(members, members)] = False
    return mask


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
