"""Read and write web pages as Zstandard-compressed WARC archives, with payload deduplication."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from pledgelens.functions.sql import with_columns, only_if, project, summarise
from pledgelens.llm import warc_format
from pledgelens.llm.task_files import (
    create_output_dir,
    open_input_file,
    part_file_name,
    published,
)
from pledgelens.llm.workers import (
    TARGET_BATCH_BYTES,
    Batches,
    map_batches,
    split_batches,
)
from pledgelens.sources.scratch import spooled

MIN_REVISIT_BYTES = 100
DICTIONARY_SAMPLE_BYTES = 1 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response record and the rest as revisit records that refer to it. Rows tied for the smallest id and rows
    with a null id are written as responses. Null HTML becomes an empty payload, and a missing URL becomes
    ``about:blank``. Empty input produces no files, and other columns are ignored. Each task writes one file, using
    a compression dictionary trained on its first records.

    Returns one row per output file, with columns ``file`` and ``n_records``.
    """
    output_dir = create_output_dir(pages.sparkSession, output_dir)
    payloads = project(
        pages,
        page_id="bigint(page_id)",
        url="string(url)",
        payload="binary(coalesce(html, ''))",
    )
    payloads = with_columns(payloads, digest="sha2(payload, 256)")
    digest_groups = summarise(
        payloads.where(
            f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
        ),
        ["digest"],
        original="min(struct(page_id, url))",
        copies="count(*)",
    )
    # Materialise so Spark knows the size: it can broadcast a small table, or else split the skewed join partitions.
    originals = spooled(digest_groups.where("copies > 1").drop("copies"))
    captures = payloads.join(originals, "digest", "left")
    captures = with_columns(
        captures, original=only_if("page_id > original.page_id", "original")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        records = (_serialise_capture(captured_at, **row) for row in rows)
        if samples := list(_take_until_limit(records, DICTIONARY_SAMPLE_BYTES)):
            file_name = part_file_name(".warc.zst")
            dictionary = warc_format.train_dictionary(samples)
            with published(output_dir, file_name) as stream:
                record_count = warc_format.write_archive(
                    stream, chain(samples, records), dictionary
                )
            yield pa.record_batch({"file": [file_name], "n_records": [record_count]})

    return spooled(
        map_batches(captures, write_partition, "file string, n_records long")
    )


def read_archives(
    spark: SparkSession, input_dir: str, strict: bool = True
) -> DataFrame:
    """Read all ``*.warc.zst`` files in a directory into one row per record. Tasks stream one file at a time.

    ``payload`` is the body for HTTP messages, the whole block for other content, and null for revisit records.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload; for revisits they come from
    the headers. An invalid record fails the job if ``strict`` is set; otherwise the error is reported in ``problem``.
    """

    def read_partition(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_input_file(unquote(path)) as stream:
                records = warc_format.read_archive(stream)
                while rows := [
                    _record_to_row(path, record, strict)
                    for record in _take_until_limit(
                        records, TARGET_BATCH_BYTES, _estimate_record_size
                    )
                ]:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(input_dir)
    )
    return map_batches(
        project(files, path="_metadata.file_path"),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def _take_until_limit(items: Iterable, limit: int, size_func=len) -> Iterator:
    """Yield items until their cumulative size reaches ``limit``, leaving the rest of the iterator unconsumed."""
    total = 0
    for item in items:
        yield item
        total += size_func(item)
        if total >= limit:
            return


def _estimate_record_size(record: warc_format.Record) -> int:
    return len(record.block) + 512


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _make_record_id(digest: str, page_id: int | None, url: str | None) -> str:
    """Build a deterministic record id, so revisits can reference their response and task retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>"


def _serialise_capture(
    date: str,
    digest: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return warc_format.serialise_record(
        fields, http_header if original else http_header + payload
    )


def _record_to_row(path: str, record: warc_format.Record, strict: bool) -> dict:
    fields = record.fields
    row = {
        "file": path,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
    }
    row |= (
        {"problem": record.problem}
        if record.problem
        else _extract_payload_columns(record)
    )
    if strict and row.get("problem"):
        raise ValueError(f"{path} at byte {record.offset}: {row['problem']}")
    return row


def _extract_payload_columns(record: warc_format.Record) -> dict:
    headers, payload = [], record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        _, headers, payload = warc_format.split_message(record.block)
    digest_field = record.fields.get("warc-payload-digest", "")
    if record.fields["warc-type"] == "revisit":
        algorithm, digest = warc_format.parse_digest(digest_field) or (None, b"")
        return {
            "payload_bytes": _parse_int64(dict(headers).get("content-length")),
            "payload_digest": digest.hex() if algorithm == "sha256" else None,
        }
    if payload is None:
        return {"problem": "the HTTP header does not end"}
    if "warc-truncated" not in record.fields and warc_format.has_digest_mismatch(
        digest_field, payload
    ):
        return {"problem": "the payload does not match its digest"}
    return {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def _parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the value is missing, invalid or out of range."""
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None
