"""Write pages to WARC 1.1 archives with deduplicated payloads, and read the archives back.

Every record is a separate gzip member, so an index can address it by offset and length. Tasks stream records to
and from shared storage, one record at a time.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastetrail.llm.files import resolve_filesystem
from tastetrail.llm.texts import sanitize_text
from tastetrail.operators.skew import broadcast_if_small, skew_safe_lookup_join
from tastetrail.workspace import materialize_as_parquet, get_compute_heavy_partitions

# Defaults for the required date and URL fields.
EPOCH = datetime(1970, 1, 1)
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Roll over to a new archive at the size recommended by the WARC standard.
ARCHIVE_BYTES = 10**9
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression: int = 3,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; return each ``archive`` with ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes
    the response record and the others become revisit records. Null ids sort lowest, and ties go to the larger record
    id. Rows that match in all fields are each written, with the same record id and type. A null ``html`` is written
    as empty, and long payloads are not truncated. A null URL or time defaults to ``UNKNOWN_URL`` or ``EPOCH``; spaces
    and control characters in URLs are percent-encoded. Other columns are ignored, and empty input writes no archives.

    An archive is renamed to its final name, which includes a content digest, only once it is complete. The result
    lists only archives from task attempts that Spark accepted, so executor loss causes no missing or duplicate records.
    """
    seconds = F.zeroifnull(F.unix_seconds(time_column)) if time_column else F.lit(0)
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.coalesce("url", F.lit(UNKNOWN_URL))).alias("url"),
        seconds.alias("seconds"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    captures = captures.withColumn(
        "own_id", F.md5(F.to_json(F.struct("page_id", "url", "seconds", "digest")))
    )

    # Only duplicated payloads need a lookup entry, and partial aggregation handles skew from very common ones.
    by_payload = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    payload_counts = by_payload.agg(
        F.expr("max(struct(page_id, own_id)).own_id AS response_id"),
        F.count("*").alias("n"),
    )
    response_ids = broadcast_if_small(
        materialize_as_parquet(payload_counts.where("n > 1").drop("n"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        members = (
            zlib.compress(_build_capture_record(**row), compression, _GZIP)
            for row in rows
        )
        for archive_index, first_member in enumerate(members):
            stem = f"part-{TaskContext.get().partitionId():05d}-{archive_index:03d}"
            name, n_records = _write_archive(
                chain([first_member], members), output_dir, stem, archive_bytes
            )
            yield pa.record_batch(
                {"archive": [f"{output_dir}/{name}"], "n_records": [n_records]}
            )

    captures_to_write = captures.join(response_ids, "digest", "left")
    return materialize_as_parquet(
        captures_to_write.mapInArrow(write_partition, "archive string, n_records long")
    )


def read_records(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read each distinct, non-null ``archive`` path as a gzipped WARC file, returning ``RECORD_SCHEMA`` rows.

    ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) are computed from the bytes read, excluding any HTTP
    header. A revisit record has its declared digest and no payload; see :func:`resolve_revisits`. A corrupt or
    truncated archive raises an error with the file and offset.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for offset, length, record in _members(archive):
                row = {
                    "archive": archive,
                    "offset": offset,
                    "length": length,
                    **_parse_record(record, f"{archive}:{offset}"),
                }
                rows.append(row if with_payloads else {**row, "payload": None})
                buffered_bytes += len(record)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(get_compute_heavy_partitions(archives.sparkSession), "archive")
    )
    return paths.distinct().mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits in materialized ``records``, filling in each revisit from its response.

    A revisit gets the response's payload, size and digest, plus its ``page_id`` as ``refers_to``. If the response is
    in none of the archives, the revisit keeps its declared digest and the other fields are null.
    """
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    original = F.struct("page_id", *payload_columns).alias("original")
    originals = responses.select(F.col("record_id").alias("refers_to_record"), original)
    resolved = skew_safe_lookup_join(
        revisits,
        originals.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        "left",
    ).withColumns(
        {
            "refers_to": F.col("original.page_id"),
            **{name: F.coalesce(f"original.{name}", name) for name in payload_columns},
        }
    )
    return responses.unionByName(resolved.drop("original"), allowMissingColumns=True)


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _format_record_id(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _build_capture_record(
    page_id: int | None,
    url: str,
    seconds: int,
    payload: bytes,
    digest: bytes,
    own_id: str,
    response_id: str | None,
) -> bytes:
    is_revisit = response_id not in (None, own_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(own_id),
        "WARC-Date": f"{(EPOCH + timedelta(seconds=seconds)).isoformat()}Z",
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _format_record_id(response_id) if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _serialize_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _write_archive(
    members: Iterable[bytes], output_dir: str, stem: str, archive_bytes: int
) -> tuple[str, int]:
    """Write gzip members until they are exhausted or the archive is full; return the file name and record count."""
    file_system, directory = resolve_filesystem(output_dir)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha1()
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for member in members:
            file.write(member)
            content_hash.update(member)
            n_records += 1
            if file.tell() >= archive_bytes:
                break
    name = f"{stem}-{content_hash.hexdigest()[:16]}.warc.gz"
    file_system.move(temp_path, f"{directory}/{name}")
    return name, n_records


def _members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    file_system, path = resolve_filesystem(archive)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(_READ_BYTES):
            decompressor, parts, length = zlib.decompressobj(_GZIP), [], 0
            while not decompressor.eof:
                if not (chunk := pending or file.read(_READ_BYTES)):
                    raise ValueError(f"{archive}:{offset} is truncated")
                try:
                    parts.append(decompressor.decompress(chunk))
                except zlib.error as error:
                    raise ValueError(
                        f"{archive}:{offset} is damaged: {error}"
                    ) from error
                pending = decompressor.unused_data
                length += len(chunk) - len(pending)
            yield offset, length, b"".join(parts)
            offset += length


def _parse_record(record: bytes, location: str) -> dict[str, object]:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(b"\r\n\r\n")
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise ValueError(f"{location} is not one WARC record")
    page_id = fields.get("warc-page-id", "")
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
    }
    if row["record_type"] == "revisit":
        return {
            **row,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None,
        }
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        **row,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }
