import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pledgelens.errors import InvalidInput
from pledgelens.llm import queries, token_files
from tests.llm.corpora import with_conflicting_columns, documents, prose
from tests.llm.test_tokens import reference_token_ids, load_reference_tokenizer

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    rows = [
        (rng.randint(-500, 500), prose(rng, rng.randint(1, 30))) for _ in range(300)
    ]
    return [
        *rows,
        rows[0],
        (600, None),
        (601, ""),
        (None, "no id"),
        (7, prose(rng, 20_000)),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a+b 100%"
    docs_df = with_conflicting_columns(
        documents(spark, rows), "start", "ids", "_origin"
    )
    token_files.write_token_files(
        docs_df, str(path), queries.tokenizer_path(TOKENIZER), 1, 16, batch_sequences=4
    )
    return path


def test_documents_round_trip_in_doc_id_order(spark, rows, folder):
    actual = sorted(
        token_files.read_documents(spark, str(folder)).collect(),
        key=lambda row: row.start,
    )
    tokenizer = load_reference_tokenizer(TOKENIZER)
    expected = [
        (doc_id, np.array(reference_token_ids(tokenizer, text, 1), "<u4").tobytes())
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual[:-1]]
    ).tolist()


def test_random_access_is_zero_copy_and_matches_stream(spark, folder):
    sequences = token_files.TokenSequences(
        str(folder), token_files.read_manifest(spark, str(folder)).toArrow()
    )
    tables = [
        pa.ipc.open_stream(path.read_bytes()).read_all()
        for path in sorted(folder.glob("*.arrows"))
    ]
    stream = pa.concat_tables(tables)
    assert stream.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
    assert len(sequences) == len(stream)
    allocated_before = pa.total_allocated_bytes()
    sampled_sequences = {
        index: sequences[index]
        for index in [0, len(stream) - 1, *range(1, len(stream), 97)]
    }
    assert pa.total_allocated_bytes() <= allocated_before
    for index, (ids, mask) in sampled_sequences.items():
        assert (ids, mask) == (
            stream["input_ids"][index].values,
            stream["attention_mask"][index].values,
        )
    with pytest.raises(IndexError):
        sequences[len(stream)]


def test_rejects_non_empty_output_directory(spark, folder):
    with pytest.raises(InvalidInput, match="not empty"):
        token_files.write_token_files(
            documents(spark, []), str(folder), queries.tokenizer_path(TOKENIZER), 1
        )


def test_empty_input_round_trips(spark, tmp_path):
    manifest_df = token_files.write_token_files(
        documents(spark, []), str(tmp_path), queries.tokenizer_path(TOKENIZER), 1
    )
    assert len(token_files.TokenSequences(str(tmp_path), manifest_df.toArrow())) == 0
    assert token_files.read_documents(spark, str(tmp_path)).collect() == []


def test_offsets_are_contiguous_across_files(spark, sample_dir, many_partitions):
    tokenizer = load_reference_tokenizer(TOKENIZER)
    expected, start = [], 0
    for row in sorted(queries.table(spark, sample_dir, "documents").collect()):
        ids = np.array(reference_token_ids(tokenizer, row.text, 1), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_stream(spark, sample_dir).collect()))
        == expected
    )
