"""Read and write WARC records (ISO 28500) and store them losslessly in a content-addressed archive.

A record is represented as two binary columns. ``head`` is everything before the payload: the WARC header and,
for HTTP messages, the HTTP header. ``payload`` is the rest of the record's block. The archive is two Parquet
tables: ``heads`` stores every head verbatim, and ``payloads`` stores the payloads deduplicated by SHA-256.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import named, quoted
from loanloom.llm.frames import join_lookup
from loanloom.session import scan_with_settings
from loanloom.staging import store
from loanloom.workers import configure_worker_pythonpath

# A revisit record is itself a few hundred bytes long, so smaller payloads are not worth deduplicating.
MIN_REVISIT_BYTES = 1000

LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:\s*(\d+)", re.IGNORECASE)
_BATCH_BYTES = 8 << 20
_TASK_BYTES = 128 << 20
# Delimiter between records. It can also occur in a payload, so it is only used to split files into manageable chunks.
_RECORD_BOUNDARY = BLANK_LINE + b"WARC/"
_PAGE_URN = "urn:page:"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def build_page_records(
    pages_df: DataFrame,
    captured_at: str = _UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one WARC record (``head`` and ``payload``) per row, with the UTF-8 page as its payload.

    Among duplicate payloads of at least ``min_revisit_bytes``, the page with the largest id is the response and
    the others are revisits of it. Null HTML and null URLs are treated as empty, and line breaks in a URL are
    percent-encoded. A page with a null id is always a response. Duplicate rows produce duplicate records,
    long pages are never split, and empty input produces no records.
    """
    hashed_df = pages_df.selectExpr(
        f"bigint({quoted(id_col)}) AS page_id",
        f"replace(replace(nvl(string({quoted(url_col)}), ''), '\\r', '%0D'), '\\n', '%0A') AS url",
        f"binary(nvl({quoted(html_col)}, '')) AS body",
    ).selectExpr("*", "unhex(sha2(body, 256)) AS digest")
    large_by_digest = hashed_df.filter(F.length("body") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = (
        large_by_digest.agg(*named(response_id="max(page_id)", copies="count(1)"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = join_lookup(hashed_df, store(duplicates_df, "responses"), ["digest"])

    is_revisit = F.nvl(F.col("page_id") != F.col("response_id"), F.lit(False))
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("body"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("body"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": captured_at,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("body")),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("response_id"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    return joined_df.select(
        F.concat(_build_header("WARC/1.1", fields), http_header).alias("head"),
        payload.alias("payload"),
    )


def write_archive(records_df: DataFrame, path: str) -> None:
    """Write the ``head`` and ``payload`` of all records to a new archive. Fails if the archive already exists.

    Nulls are stored as empty bytes. Payloads are deduplicated within each task before the shuffle. The write
    fails if two payloads with the same SHA-256 differ in a second, independent hash.
    """
    hashed_df = records_df.selectExpr(
        "nvl(head, X'') AS head", "nvl(payload, X'') AS payload"
    )
    hashed_df = hashed_df.withColumn("digest", _content_hash(F.col("payload")))
    deduplicated_df = hashed_df.groupBy("digest").agg(
        *named(
            payload="first(payload)",
            agree="min(xxhash64(payload)) = max(xxhash64(payload))",
        )
    )
    verified_payload = _value_or_raise(
        F.col("agree"), F.col("payload"), "different payloads have the digest "
    )
    deduplicated_df.select("digest", verified_payload.alias("payload")).write.parquet(
        f"{path}/payloads", compression="zstd"
    )
    # Write the heads last so that a partially written archive cannot be read as a complete one.
    hashed_df.select("head", "digest").write.parquet(
        f"{path}/heads", compression="zstd"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``head`` and ``payload`` of every archived record. Fails on a missing payload or a digest mismatch."""
    heads_df = spark.read.parquet(f"{path}/heads")
    payloads_df = spark.read.parquet(f"{path}/payloads")
    # All revisit records have an empty payload, so they can skip the join.
    is_empty = F.col("digest") == _content_hash(F.lit(b""))
    joined_df = join_lookup(heads_df.filter(~is_empty), payloads_df, ["digest"])
    verified_payload = _value_or_raise(
        _content_hash(F.col("payload")) == F.col("digest"),
        F.col("payload"),
        "missing or damaged payload ",
    )
    return joined_df.select("head", verified_payload.alias("payload")).union(
        heads_df.filter(is_empty).select("head", F.lit(b""))
    )


def describe_pages(records_df: DataFrame) -> DataFrame:
    """Parse ``build_page_records`` output into ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``record_type``, ``refers_to`` and ``url``. A response's size and digest are computed from its payload.
    """
    head = F.col("head").cast("string")

    def extract_field(pattern: str) -> Column:
        return F.regexp_extract(head, pattern, 1)

    def extract_page_id(field_name: str) -> Column:
        return extract_field(rf"\r\n{field_name}: <{_PAGE_URN}(-?\d+)>").try_cast(
            "long"
        )

    record_type = extract_field(r"\r\nWARC-Type: (\w+)")
    is_revisit = record_type == "revisit"
    declared_bytes = extract_field(r"\r\nContent-Length: (\d+)\r\n\r\n\z").try_cast(
        "long"
    )
    declared_digest = extract_field(r"\r\nWARC-Payload-Digest: sha1:(\w+)")
    return records_df.select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        extract_field(r"\r\nWARC-Target-URI: ([^\r]*)").alias("url"),
    )


def serialize_record(head: Column, payload: Column) -> Column:
    """Serialize a complete record in WARC file format."""
    return F.concat(head, payload, F.lit(BLANK_LINE))


def split_records(records_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Split complete records from any crawler into ``head`` and ``payload``; the inverse of ``serialize_record``.

    Headers are not parsed beyond finding their end, so their order, case and spacing are preserved. Null records
    are dropped, and malformed records raise an error.
    """
    record = F.col("record")
    blank_line = F.lit(BLANK_LINE.decode())
    # Latin-1 uses one byte per character, so positions in this text are byte offsets in the record.
    text = F.decode(
        F.substring(record, 1, F.length(record) - len(BLANK_LINE)), "ISO-8859-1"
    )
    warc_end = F.position(blank_line, text) + len(BLANK_LINE) - 1
    is_http = F.left(text, warc_end).rlike(r"(?i)\r\nContent-Type:\s*application/http")
    http_blank_pos = F.position(blank_line, text, warc_end + 1)
    is_well_formed = (
        text.startswith("WARC/")
        & F.contains(text, blank_line)
        & F.endswith(record, F.lit(BLANK_LINE))
    )
    head_bytes = (
        F.when(~is_well_formed, F.raise_error(F.lit("not a WARC record")))
        .when(is_http & (http_blank_pos > 0), http_blank_pos + len(BLANK_LINE) - 1)
        .otherwise(warc_end)
    )
    non_null_df = records_df.selectExpr(
        f"binary({quoted(record_col)}) AS record"
    ).filter(record.isNotNull())
    return non_null_df.withColumn("n", head_bytes).selectExpr(
        "substring(record, 1, n) AS head",
        f"substring(record, n + 1, length(record) - n - {len(BLANK_LINE)}) AS payload",
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``head`` and ``payload`` columns. Fails on a malformed record.

    Each file is streamed through one task in batches of records, so it may be of any size. Only a gzipped file without
    a ``.gz`` extension is loaded fully into memory, in compressed form. An empty file yields no records.
    """
    configure_worker_pythonpath(spark)

    def read_chunks(session: SparkSession) -> DataFrame:
        return session.read.text(path, lineSep=_RECORD_BOUNDARY.decode()).selectExpr(
            "_metadata.file_path", "binary(value)"
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        rows = (row for batch in batches for row in zip(*batch.columns))
        for file_path, file_rows in groupby(rows, lambda row: row[0].as_py()):
            for record in _iter_records(
                file_path,
                io.BufferedReader(
                    _ReassembledStream(chunk.as_py() for _, chunk in file_rows)
                ),
            ):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    # Files are not splittable: only following Content-Length from the start tells real records from embedded ones.
    max_file_bytes = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("nvl(max(length), 0)")
        .first()[0]
    )
    no_split_conf = {
        "spark.sql.files.maxPartitionBytes": max(max_file_bytes, _TASK_BYTES),
        "spark.sql.files.minPartitionNum": 1,
    }
    return split_records(
        scan_with_settings(spark, no_split_conf, read_chunks).mapInArrow(
            parse_partition, "record binary"
        )
    )


def write_warc_files(
    records_df: DataFrame, path: str, max_records_per_file: int = 20_000
) -> None:
    """Write ``head`` and ``payload`` as gzipped WARC files to a new directory, for use by other WARC tools."""
    blocks_df = records_df.selectExpr(
        "string(concat(head, nvl(payload, X'')))"
    ).dropna()
    writer = blocks_df.write.option("maxRecordsPerFile", max_records_per_file)
    writer.text(path, compression="gzip", lineSep=BLANK_LINE.decode())


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles a file by reinserting the record delimiter between its chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (n_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(_RECORD_BOUNDARY + chunk)
        return n_read


def _iter_records(file_path: str, reader: io.BufferedReader) -> Iterator[bytes]:
    stream = gzip.open(reader) if reader.peek().startswith(_GZIP_MAGIC) else reader
    while header := stream.readline():
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        body = (
            stream.read(int(length_match[1]) + len(BLANK_LINE)) if length_match else b""
        )
        if not length_match or body[int(length_match[1]) :] != BLANK_LINE:
            raise ValueError(f"{file_path} has a broken record")
        yield header + body


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block, including its terminating blank line. Fields with null values are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(LINE_END, F.lit(first_line), *lines).cast("binary"),
        F.lit(BLANK_LINE),
    )


def _record_id(page_id: Column) -> Column:
    return F.concat_ws("", F.lit(f"<{_PAGE_URN}"), page_id.cast("string"), F.lit(">"))


def _content_hash(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _value_or_raise(condition: Column, value: Column, message: str) -> Column:
    return F.when(condition, value).otherwise(
        F.raise_error(F.concat(F.lit(message), F.hex("digest")))
    )
