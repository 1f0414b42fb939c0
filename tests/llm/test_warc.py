import base64
import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from pledgelens.llm import queries, warc, warc_format
from pledgelens.llm.task_files import published
from tests.llm.corpora import with_conflicting_columns, prose

DATE = "2026-05-01T00:00:00Z"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": DATE,
    "WARC-Target-URI": "urn:x:a",
}
VALID_RECORD = warc_format.serialise_record(FIELDS, b"hello")


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def read(*frames):
    return list(warc_format.read_archive(io.BytesIO(b"".join(frames))))


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = (
            len(payload) >= 100 and page_id is not None and page_id > original_id
        )
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def test_edge_case_pages_round_trip(spark, tmp_path, many_partitions):
    rng = random.Random(8)
    duplicate_html = f"<p>{prose(rng, 50)}</p>"
    rows = [
        (
            n,
            f"http://example.org/{n}",
            duplicate_html if n % 3 == 1 else f"<p>{prose(rng, 80)}</p>",
        )
        for n in range(600)
    ]
    rows += [
        (600 + n, None, html)
        for n, html in enumerate(["é" * 50, "é" * 50, "a" * 99, "a" * 99, None, ""])
    ]
    rows += [
        rows[1],
        rows[4],
        (None, "", duplicate_html),
        (-1, "http://example.org/a b\r\nX: ñ", VALID_RECORD.decode() * 2),
    ]
    rows += [(700, "http://example.org/long", prose(rng, 300_000))]
    output_dir = tmp_path / "a b%"
    pages_df = with_conflicting_columns(
        pages(spark, rows), "digest", "original", "payload"
    )
    files = warc.write_archives(pages_df, str(output_dir), DATE).collect()
    assert sum(file.n_records for file in files) == len(rows)
    assert any(
        (output_dir / file.file).read_bytes()[:4] == struct.pack("<I", 0x184D2A5D)
        for file in files
    )

    records = warc.read_archives(spark, str(output_dir)).collect()
    actual = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert Counter(actual) == Counter(expected_records(rows))
    payloads = {record.record_id: record.payload for record in records}
    restored = [
        (r.page_id, payloads[r.refers_to_record or r.record_id].decode())
        for r in records
    ]
    assert Counter(restored) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )


def test_every_sample_page_has_warc_record(spark, sample_dir):
    rows = queries.table(spark, sample_dir, "pages").collect()
    assert sorted(
        map(tuple, queries.warc_records(spark, sample_dir).collect())
    ) == sorted(expected_records(rows))


def test_failed_and_retried_writes_leave_one_complete_archive(spark, tmp_path):
    with pytest.raises(InterruptedError), published(
        str(tmp_path), "part.warc.zst"
    ) as stream:
        stream.write(b"half a frame")
        raise InterruptedError
    for _ in range(2):
        with published(str(tmp_path), "part.warc.zst") as stream:
            warc_format.write_archive(stream, [VALID_RECORD], None)
    assert [
        record.payload for record in warc.read_archives(spark, str(tmp_path)).collect()
    ] == [b"hello"]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path), DATE).collect() == []
    assert warc.read_archives(spark, str(tmp_path)).collect() == []


# The next three tests use synthetically corrupted data.
@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"WARC/1.1", b"WARC/9.9", "no WARC version"),
        (b"WARC-Date", b"WARC-Day", "missing field warc-date"),
        (b"WARC-Target-URI", b"X-Target", "missing field warc-target-uri"),
        (b"WARC-Type:", b"WARC-Type", "malformed header"),
        (b"2026-05-01T", b"yesterday T", "malformed warc-date"),
        (b"Content-Length: 5", b"Content-Length: 4", "content-length is 4"),
        (b"hello\r\n\r\n", b"hello", "does not end"),
        (b"hello", b"jello", "does not match its digest"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, problem):
    corrupt_record, valid_record = read(
        zstandard.compress(VALID_RECORD.replace(old, new)),
        zstandard.compress(VALID_RECORD),
    )
    assert problem in corrupt_record.problem
    assert (valid_record.problem, valid_record.block) == (None, b"hello")


def test_reading_resumes_after_invalid_frame():
    frame = zstandard.compress(VALID_RECORD)
    assert [
        record.problem is None for record in read(frame, b"rubbish", frame, frame[:-3])
    ] == [True, False] * 2


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        zstandard.compress(VALID_RECORD) + zstandard.compress(VALID_RECORD)[:-3]
    )
    valid_record, truncated_record = warc.read_archives(
        spark, str(tmp_path), strict=False
    ).collect()
    assert (
        valid_record.payload == b"hello"
        and "ends within a frame" in truncated_record.problem
    )
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reads_archives_from_third_party_writers():
    rng = random.Random(2)
    dictionary = zstandard.train_dictionary(
        2000, [prose(rng, 40).encode() for _ in range(200)]
    )
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID:\r\n  <urn:x:2>\r\nWARC-Date: 2026-05-01\r\n"
        b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(record)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    records = read(dictionary_frame, frame, extension_frame, frame)
    assert [(r.problem, r.fields["warc-record-id"], r.block) for r in records] == [
        (None, "<urn:x:2>", b"hello")
    ] * 2
    assert "undecodable" in read(frame)[0].problem
