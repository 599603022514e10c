"""Round-trip tests for the WARC archive. All pages and records are synthetic."""

import gzip
import hashlib
import io
import random
from collections import Counter
from itertools import chain, islice, repeat

import pytest
from pyspark.sql import functions as F

from loanloom.llm import warc

PAGE_SCHEMA = "page_id long, url string, html string"


def record(headers: bytes, block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\n"
        + headers
        + b"\r\nContent-Length: %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


def whole(records_df) -> Counter:
    serialized_df = records_df.select(
        warc.serialize_record(F.col("head"), F.col("payload"))
    )
    return Counter(bytes(row[0]) for row in serialized_df.collect())


def test_large_duplicate_payloads_become_revisit_records(
    spark, frame, tmp_path, without_broadcasts
):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 30_000
    pages = {
        -1: large,
        2: large,
        7: large,
        3: small,
        4: small,
        5: None,
        6: "",
        8: warc_like,
        None: large,
    }
    url = "http://a/\r\nWARC-Type: x"
    rows = [
        (n, None if n == 5 else url, text, "clash")
        for n, text in [*pages.items(), (2, large)]
    ]
    records_df = warc.build_page_records(frame(rows, f"{PAGE_SCHEMA}, digest string"))
    warc.write_archive(records_df, str(tmp_path))
    archived_df = warc.read_archive(spark, str(tmp_path))

    assert whole(archived_df) == whole(records_df)
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 4
    for raw_record in whole(archived_df):
        header, _, rest = raw_record.partition(b"\r\n\r\n")
        assert (
            header.endswith(b"\r\nContent-Length: %d" % (len(rest) - 4))
            and header.count(b"\nWARC-Type") == 1
        )
    expected = [
        (
            n,
            len(body),
            hashlib.sha1(body).hexdigest(),
            *(("revisit", 7) if n in (-1, 2) else ("response", None)),
        )
        for n, body in ((row[0], (row[2] or "").encode()) for row in rows)
    ]
    assert Counter(
        row[:5] for row in warc.describe_pages(archived_df).collect()
    ) == Counter(expected)


def test_external_records_round_trip_byte_for_byte(spark, frame, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n"
    irregular_headers = b"content-type:application/http\r\nX-Odd:  caf\xe9\r\n folded"
    records = [
        record(irregular_headers, b"HTTP/1.0 200 OK\r\nA: 1\r\n\r\n" + image),
        record(b"Content-Type: application/http", b"HTTP/1.1 304 cut off"),
        record(b"WARC-Type: resource", image),
        record(b"WARC-Type: resource", image),
        record(b"WARC-Type: warcinfo", b""),
    ]
    warc.write_archive(
        warc.split_records(
            frame([(raw,) for raw in [*records, None]], "record binary")
        ),
        str(tmp_path),
    )
    assert whole(warc.read_archive(spark, str(tmp_path))) == Counter(records)
    payloads = spark.read.parquet(str(tmp_path / "payloads")).collect()
    assert sorted(row.payload for row in payloads) == [
        b"",
        image,
        b"HTTP/1.1 304 cut off",
    ]
    with pytest.raises(Exception, match="not a WARC record"):
        warc.split_records(frame([(b"junk",)], "record binary")).collect()


def test_warc_files_round_trip_through_archive(spark, tmp_path):
    records = [
        record(b"WARC-Type: resource", block)
        for block in (b"\xff\r\n\r\nWARC/1.0\r\n", b"", b"x" * 3_000_000)
    ]
    crawl_dir, archive_dir, export_dir = (
        tmp_path / name for name in ("crawl", "archive", "export")
    )
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (crawl_dir / "b.warc").write_bytes(records[0])
    warc.write_archive(warc.read_warc_files(spark, str(crawl_dir)), str(archive_dir))
    warc.write_warc_files(warc.read_archive(spark, str(archive_dir)), str(export_dir))
    assert whole(warc.read_warc_files(spark, str(export_dir))) == Counter(
        [*records, records[0]]
    )
    (crawl_dir / "b.warc").write_bytes(records[0][:-9])
    with pytest.raises(Exception, match="b.warc has a broken record"):
        warc.read_warc_files(spark, str(crawl_dir)).collect()


def test_records_embedded_in_payloads_are_not_split_out_at_any_block_size(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", "20000")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(0)
    embedded_record = record(b"WARC-Type: resource", b"inner")
    fragments = [
        embedded_record,
        b"\r\n",
        b"\r\n\r\n",
        b"\r",
        b"WARC/",
        b"WAR",
        b"\xff\x00",
    ]
    records = [
        record(b"WARC-Type: resource", b"".join(rng.choices(fragments, k=n % 60)))
        for n in range(600)
    ]
    content = b"".join(records)
    files = {
        "a.warc": content,
        "b.warc.gz": gzip.compress(content),
        "misnamed.warc": gzip.compress(content),
        "c": b"",
    }
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    assert whole(warc.read_warc_files(spark, str(tmp_path))) == Counter(records * 3)


def test_streams_records_before_end_of_file():
    raw_record = record(b"WARC-Type: resource", b"again")
    infinite_stream = io.BufferedReader(
        warc._ReassembledStream(chain([raw_record[:-4]], repeat(raw_record[5:-4])))
    )
    assert (
        list(islice(warc._iter_records("endless.warc", infinite_stream), 3))
        == [raw_record] * 3
    )


@pytest.mark.parametrize("damage", ["X'00'", "binary(NULL)"])
def test_corrupt_or_missing_payload_raises(spark, frame, tmp_path, damage):
    valid_dir = str(tmp_path / "good")
    corrupt_dir = str(tmp_path / "bad")
    warc.write_archive(
        warc.build_page_records(frame([(1, "u", "page")], PAGE_SCHEMA)), valid_dir
    )
    spark.read.parquet(f"{valid_dir}/heads").write.parquet(f"{corrupt_dir}/heads")
    spark.read.parquet(f"{valid_dir}/payloads").withColumn(
        "payload", F.expr(damage)
    ).write.parquet(f"{corrupt_dir}/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        warc.read_archive(spark, corrupt_dir).collect()


def test_empty_archive_is_not_overwritten(spark, frame, tmp_path):
    records_df = warc.build_page_records(frame([], PAGE_SCHEMA))
    warc.write_archive(records_df, str(tmp_path))
    assert warc.describe_pages(warc.read_archive(spark, str(tmp_path))).collect() == []
    with pytest.raises(Exception, match="already exists"):
        warc.write_archive(records_df, str(tmp_path))
