"""Test the generic operators against brute-force results on data with hot keys, ties and nulls."""

import random
from collections import Counter

import numpy as np
import pytest

from pledgelens.errors import InvalidInput
from pledgelens.functions.draws import uniform
from pledgelens.operators import constraints, lookups, ranking, skew
from pledgelens.operators.components import connected_components, build_edges
from pledgelens.operators.geometric_median import compute_geometric_medians
from pledgelens.operators.lookups import Lookup
from pledgelens.operators.reshape import create_literal_df
from pledgelens.operators.sampling import with_sample_position, split_by_sizes
from pledgelens.operators.skew import get_hot_key_sizes, salted_join, with_group_size
from tests.comparing import assert_same_rows, count_shuffled_rows


def max_partition_size(df) -> int:
    return max(
        row[1]
        for row in df.selectExpr("*", "spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )


@pytest.fixture
def skewed(spark):
    """9,000 rows in 16 partitions: a third share a hot key, a third have a null key, and the rest have 3 per key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id div 9) END"
    return spark.range(0, 9000, 1, 16).selectExpr(
        "id", "'month' AS within", f"{key_expr} AS key"
    )


@pytest.mark.parametrize("distinct", [None, "id % 100"])
def test_group_sizes_are_exact_and_hot_keys_span_partitions(skewed, at_scale, distinct):
    hot_key_sizes = get_hot_key_sizes(
        skewed, ["within", "key"], "key IS NOT NULL", distinct
    )
    sized_df = with_group_size(
        skewed, hot_key_sizes, ["within", "key"], "key IS NOT NULL", "size", distinct
    )
    rows = sized_df.collect()
    sizes = Counter(
        key
        for key, _ in {(row.key, row.id % 100 if distinct else row.id) for row in rows}
    )
    assert len(rows) == 9000 and all(
        row.size == (sizes[row.key] if row.key else None) for row in rows
    )
    assert max_partition_size(sized_df.filter("size IS NULL OR size > 0")) < 3000


def test_group_sizes_are_exact_when_sampling_misses_hot_keys(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 100)
    df = spark.range(0, 8000, 1, 7).selectExpr("id % 40 AS key")
    rows = with_group_size(
        df, get_hot_key_sizes(df, ["key"], "true"), ["key"], "true", "size"
    ).collect()
    assert len(rows) == 8000 and {row.size for row in rows} == {200}
    routing_key_counts = Counter(
        key for key, _ in {(row.key, row[skew.ROUTING_KEY_COLUMN]) for row in rows}
    )
    assert set(routing_key_counts.values()) == {1, 7}


def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, skewed, at_scale):
    lookup = {"hot": 1, None: 2, "7": 3, "unused": 4}
    joined_df = salted_join(
        skewed,
        create_literal_df(spark, {"key": "STRING", "value": "INT"}, lookup.items()),
        ["key"],
    )
    assert_same_rows(
        joined_df.collect(), [(*row, lookup.get(row.key)) for row in skewed.collect()]
    )
    assert max_partition_size(joined_df.filter("value IS NULL OR value > 0")) < 3000


def test_lookup_too_large_to_broadcast_returns_same_rows(
    spark, skewed, at_scale, monkeypatch
):
    lookup_df = create_literal_df(
        spark, {"key": "STRING", "value": "INT"}, [("hot", 1), (None, 2), ("7", 3)]
    )
    small = Lookup.checked("table", lookup_df, ["key"])
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 2)
    large = Lookup.checked("table", lookup_df, ["key"])
    assert small.small and not large.small
    assert_same_rows(
        *(
            lookup.attach(skewed, "value").select("id", "value").collect()
            for lookup in (small, large)
        )
    )
    with pytest.raises(InvalidInput, match="repeats"):
        Lookup.checked("table", lookup_df.union(lookup_df), ["key"])


def test_global_row_numbers_are_consecutive_and_ordered_and_ties_span_partitions(
    skewed, at_scale
):
    order = ranking.descending("key")
    rows = sorted(
        ranking.with_global_row_number(skewed, order, "rank").collect(),
        key=lambda row: row.rank,
    )
    assert [row.rank for row in rows] == list(range(1, 9001))
    assert [row.key for row in rows] == sorted(
        (row.key for row in rows), key=lambda key: key or "", reverse=True
    )
    assert max_partition_size(ranking.range_sort(skewed, order)) < 3000


def test_running_totals_accumulate_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "POSITIONS_PER_BLOCK", 4)
    df = spark.range(1, 20).selectExpr(
        "id", "if(id BETWEEN 4 AND 7 OR id = 1, NULL, id) AS value"
    )
    totals_df = ranking.with_running_total(
        df, "id", "value", "so_far", "in_all"
    ).select("id", "so_far", "in_all")
    values = [row.value or 0 for row in df.collect()]
    assert_same_rows(
        totals_df.collect(), [(n, sum(values[:n]), sum(values)) for n in range(1, 20)]
    )


def test_sample_position_matches_sort_by_random_draw(spark):
    df = (
        spark.range(60_000)
        .selectExpr("id", "id % 3 AS part")
        .selectExpr("*", f"{uniform(1, 'test', 'id')} AS draw")
    )
    sorted_rows = sorted(df.collect(), key=lambda row: row.draw)
    expected = [
        (row.id, n)
        for part in range(3)
        for n, row in enumerate((r for r in sorted_rows if r.part == part), 1)
    ]
    assert_same_rows(
        with_sample_position(df, ["part"], "id", "draw")
        .select("id", "position")
        .collect(),
        expected,
    )
    sample_df = with_sample_position(
        df, ["part"], "id", "draw", first="group_size div 10"
    ).select("id", "position")
    assert_same_rows(
        sample_df.collect(), [(key, n) for key, n in expected if n <= 2000]
    )


def test_split_sizes_are_exact_with_tied_draws(spark):
    df = spark.range(300).selectExpr(
        "if(id < 200, 'large', 'small') AS pool", "id", "id % 7 / 6D AS draw"
    )
    sizes_by_pool = {("large",): [0, 57, 0, 1, 141], ("small",): [1, 99, 5]}
    sorted_rows = sorted(df.collect(), key=lambda row: (row.draw, row.id))
    expected = []
    for (pool,), sizes in sizes_by_pool.items():
        splits = [
            split
            for split, size in enumerate([*sizes, len(sorted_rows)])
            for _ in range(size)
        ]
        expected += [
            (*row, split)
            for row, split in zip(
                (row for row in sorted_rows if row.pool == pool), splits
            )
        ]
    assert_same_rows(
        split_by_sizes(df, ["pool"], "id", "draw", sizes_by_pool).collect(), expected
    )


def test_connected_components_of_long_chain_hub_and_random_links(spark, at_scale):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    node_links = [
        (node, f"chain {position + step}")
        for position, node in enumerate(chain)
        for step in (0, 1)
    ]
    node_links += [(node, "hub") for node in range(300, 400)] + [
        (1000, f"busy {n}") for n in range(30)
    ]
    node_links += [(400 + n, f"busy {n}") for n in range(30)]
    node_links += {
        (rng.randrange(500, 700), f"random {rng.randrange(200)}") for _ in range(280)
    }

    components = {node: {node} for node, _ in node_links}
    first_node_by_link = {}
    for node, link in node_links:
        merged = (
            components[node] | components[first_node_by_link.setdefault(link, node)]
        )
        components.update(dict.fromkeys(merged, merged))

    links_df = create_literal_df(
        spark, {"id": "INT", "link": "STRING"}, node_links
    ).repartition(5)
    result_df = connected_components(build_edges(links_df, "id", "link"))
    assert_same_rows(
        result_df.collect(),
        [(node, min(ids)) for node, ids in components.items() if node != min(ids)],
    )


def min_mean_distance(points: np.ndarray) -> float:
    """Minimize the mean distance to the points by coarse-to-fine grid search, relying on its convexity."""
    centre = points.mean(axis=0)
    radius = np.ptp(points) + 1e-9
    for _ in range(60):
        grid = centre + radius * np.stack(
            np.meshgrid(*[np.linspace(-1, 1, 21)] * 2), axis=-1
        ).reshape(-1, 2)
        grid = np.vstack([grid, points])
        mean_distances = np.linalg.norm(grid[:, None] - points, axis=2).mean(axis=1)
        centre = grid[mean_distances.argmin()]
        radius = radius * 0.7
    return mean_distances.min()


def test_geometric_medians_converge_on_edge_case_shapes(spark):
    rng = np.random.default_rng(5)
    shapes = [
        np.array([[1.0, 1.0]]),
        np.array([[0.0, 0.0], [10.0, 0.1], [-10.0, 0.1]]),
        np.array([[0.0, 0.0], [1.0, 2.0], [2.0, 4.0], [50.0, 100.0]]),
        np.vstack([rng.normal(size=(60, 2)), rng.normal(size=(25, 2)) + 90]),
        np.vstack([rng.normal(size=(3, 2)) * 1e-4, rng.normal(size=(4, 2)) * 5]),
        *(rng.normal(size=(size, 2)) * [5, 0.3] for size in (3, 3, 4, 4, 5, 6)),
    ]
    rows = [
        (shape_id, float(x), float(y))
        for shape_id, points in enumerate(shapes)
        for x, y in points
    ]
    points = create_literal_df(
        spark, {"shape": "INT", "x": "DOUBLE", "y": "DOUBLE"}, rows
    )
    medians = compute_geometric_medians(
        points,
        Lookup.checked("shapes", points.select("shape").distinct(), ["shape"]),
        1e-3,
    ).collect()
    assert sorted(row.shape for row in medians) == list(range(len(shapes)))
    for row in medians:
        assert row.mean_distance == pytest.approx(
            np.linalg.norm(shapes[row.shape] - [row.x, row.y], axis=1).mean()
        )
        assert row.mean_distance <= 1.001 * min_mean_distance(shapes[row.shape])


def test_duplicate_keys_are_counted_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(constraints, "KEYS_PER_TASK", 200)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    key = "CASE WHEN id < 4000 THEN id div 2 WHEN id < 5000 THEN id WHEN id < 7000 THEN -1 END"
    df = spark.range(0, 10_000, 1, 4).selectExpr(
        "id < 7000 AS early", f"string({key}) AS key"
    )
    duplicates_df = constraints.repeated_keys(df, df.columns).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    expected = [
        (*key, count) for key, count in Counter(df.collect()).items() if count > 1
    ]
    assert_same_rows([row[:-1] for row in duplicates_df.collect()], expected)
    assert max(Counter(row.task for row in duplicates_df.collect()).values()) <= 200
    assert count_shuffled_rows(duplicates_df) < 5100
