"""Tests for decontamination, using synthetic benchmark items and randomly edited copies."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgelens.errors import InvalidInput
from pledgelens.llm import cgk, queries
from pledgelens.llm.arrays import mix64
from pledgelens.llm.decontamination import (
    LeakSearchConfig,
    decontaminate,
    infix_distance,
    leak_report,
)
from pledgelens.llm.folding import from_code_points, normalise_text
from tests.llm.corpora import with_conflicting_columns, documents, prose


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def plain(text):
    return " ".join(
        "".join(char if char.isalnum() else " " for char in text.casefold()).split()
    )


def reference_edit_distance(pattern, text):
    """Compute infix edit distance by dynamic programming. Skipping a prefix or suffix of ``text`` has no cost."""
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def apply_random_edits(rng, text, edit_count):
    for _ in range(edit_count):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "y" + text[position]])
            + text[position + 1 :]
        )
    return text


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_normalisation_keeps_letters_digits_and_single_spaces():
    texts = ["  Straße,\n\tÉ-12 😀 ", "", "?!"]
    assert [from_code_points(normalise_text(text, "LMN")) for text in texts] == [
        "strasse é 12",
        "",
        "",
    ]


def test_lookup_table_hashes_match_reference_cgk_embedding():
    hash_family = cgk.WindowHashFamily(size=90, samples=9, repetitions=3)
    codes = np.random.default_rng(1).integers(32, size=400)
    for repetition, (start, keys) in enumerate(hash_family.along(codes, range(3))):
        moves, values = cgk.random_walk(
            hash_family.width, hash_family.samples, repetition
        )
        sums = []
        for window in np.lib.stride_tricks.sliding_window_view(
            codes, hash_family.width
        ):
            position, total = 0, 0
            for step in range(len(moves)):
                if position < len(window):
                    total += int(values[step, window[position]])
                    position += moves[step, window[position]]
            sums.append(total % 2**46)
        expected = mix64(np.array(sums, np.uint64)).view(np.int64)
        assert (
            hash_family.at_every_start(codes, repetition).tolist() == expected.tolist()
        )
        assert keys[:12].tolist() == expected[start :: hash_family.width][:12].tolist()


def test_detects_near_duplicates_with_target_recall_and_exact_distance(spark):
    rng = random.Random(2)
    items = [plain(prose(rng, rng.randint(12, 90))) for _ in range(40)]
    rows, expected_leaks = [], {}
    for doc_id in range(600):
        item = items[doc_id % 40]
        edit_rate = (0, 0.1, 0.1, 0.1, 0.14, 0.3)[doc_id // 100]
        edited_item = apply_random_edits(rng, item, int(edit_rate * len(item)))
        rows.append(
            (
                doc_id,
                f"{prose(rng, rng.randint(0, 30))} {edited_item} {prose(rng, rng.randint(0, 30))}",
            )
        )
        if (distance := reference_edit_distance(item, plain(rows[-1][1]))) <= len(
            item
        ) // 10:
            expected_leaks[doc_id] = [(distance, doc_id % 40)]
    rows += [(doc_id, prose(rng, 200)) for doc_id in range(600, 900)]
    report = leak_report(
        documents(spark, rows), benchmark(spark, list(enumerate(items)))
    ).collect()
    detected_leaks = {
        row.doc_id: list(map(tuple, row.leaks)) for row in report if row.contaminated
    }
    assert len(report) == len(rows)
    assert detected_leaks.items() <= expected_leaks.items()
    assert detected_leaks.keys() >= set(range(100))
    assert len(detected_leaks) - 100 >= 0.95 * (len(expected_leaks) - 100)


def test_handles_edge_case_documents_and_benchmark_items(spark, many_partitions):
    rng = random.Random(3)
    short_text = prose(rng, 8)
    long_text = prose(rng, 400)
    items = [
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (None, long_text),
        (3, None),
        (4, ""),
        (5, "ka"),
    ]
    contaminated_rows = [
        (1, short_text.upper().replace(" ", " ,\n")),
        (1, short_text),
        (None, f"{prose(rng, 100_000)} {long_text}"),
        (2, short_text),
    ]
    clean_rows = [
        (1, prose(rng, 50)),
        (3, None),
        (4, ""),
        (None, "ka"),
        (5, long_text[:900]),
        (5, long_text[:900]),
    ]
    df = with_conflicting_columns(
        documents(spark, [*contaminated_rows, contaminated_rows[3], *clean_rows]),
        "row_key",
        "row",
        "leaks",
        "_listed",
        "_word",
    )
    report = leak_report(
        df, with_conflicting_columns(benchmark(spark, items), "item", "size")
    ).collect()
    assert Counter(
        (row.doc_id, *(leak.item_id for leak in row.leaks)) for row in report
    ) == Counter(
        [
            (1, 1, 2),
            (1, 1, 2),
            (None, None),
            (2, 1, 2),
            (2, 1, 2),
            *((doc_id,) for doc_id, _ in clean_rows),
        ]
    )
    clean_df = decontaminate(df, benchmark(spark, items))
    assert clean_df.columns == df.columns
    assert Counter(tuple(row)[:2] for row in clean_df.collect()) == Counter(clean_rows)


def test_empty_inputs_produce_no_leaks(spark):
    text = prose(random.Random(4), 20)
    assert (
        leak_report(documents(spark, []), benchmark(spark, [(1, text)])).collect() == []
    )
    assert (
        decontaminate(documents(spark, [(1, text)]), benchmark(spark, [])).count() == 1
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    items = [
        plain(row.text)
        for row in queries.table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: plain(row.text)
        for row in queries.table(spark, sample_dir, "documents").collect()
    }
    actual = {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())


def test_rejects_out_of_range_parameters():
    with pytest.raises(InvalidInput):
        LeakSearchConfig(target_recall=1)
