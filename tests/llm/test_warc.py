"""Tests for WARC round trips, partitioning-independent output, file rollover and commits."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm import corpus
from watchlake.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_ARCHIVE_SETTINGS = warc.ArchiveSettings(shard_bytes=40_000, file_bytes=8_000)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (i, f"https://example.org/{i}", corpus.random_text(i * (i % 3), 200))
        for i in range(120)
    ]
    rows += [
        (7, "https://example.org/", corpus.random_text(7, 200)),
        (500, None, corpus.random_text(1, 9_000)),
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def read_archive_files(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz*"))
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    # The third page is synthetic content that mimics a WARC record boundary.
    htmls = [None, "", "é🙂\r\n\r\nWARC/1.1\r\n\0", "x" * 3_000_000, "same", "same"]
    urls = ["https://example.org/ä b\r\nWARC-Type: revisit", None, "", "u", "u", "u"]
    rows = [*zip(range(6), urls, htmls), (5, "u", "same"), (None, "u", "no id")]
    input_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"shard": F.lit(1), "sha": F.lit("x")}
    )
    archive_dir = str(tmp_path / "an archive 100%")
    warc.write_archives(input_df, archive_dir)

    payloads = [(html or "").encode() for html in htmls]
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    expected_revisits = {1: ("revisit", 0), 5: ("revisit", 4)}
    records_df = warc.read_archives(spark, archive_dir)
    assert collect_sorted_rows(warc.resolve_revisits(records_df).drop("file")) == [
        (i, len(payloads[i]), digests[i], *expected_revisits.get(i, ("response", None)))
        for i in (*range(6), 5)
    ]
    responses = collect_sorted_rows(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    )
    assert responses == [(i, payloads[i]) for i in (0, 2, 3, 4)]


def test_files_are_deterministic_sorted_rolled_over_and_match_manifest(
    pages, tmp_path, configure
):
    manifest = collect_sorted_rows(
        warc.write_archives(pages, str(tmp_path / "one"), SMALL_ARCHIVE_SETTINGS)
    )
    configure(
        {"shuffle.partitions": "5", "adaptive.coalescePartitions.enabled": "false"}
    )
    warc.write_archives(
        pages.repartition(7).orderBy(F.rand(1)),
        str(tmp_path / "two"),
        SMALL_ARCHIVE_SETTINGS,
    )
    archive_files = read_archive_files(tmp_path / "one")
    assert archive_files == read_archive_files(tmp_path / "two")

    assert len({name[:12] for name in archive_files}) > 3 and any(
        "-0002." in name for name in archive_files
    )
    assert [entry[0] for entry in manifest] == list(archive_files)
    page_ids = []
    for name, first_id, last_id, record_count, size, checksum in manifest:
        text = gzip.decompress(archive_files[name]).decode()
        page_ids += (
            file_page_ids := [
                int(raw_id) for raw_id in re.findall(r"WARC-Page-ID: (\d+)", text)
            ]
        )
        assert text.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert (
            file_page_ids[0],
            file_page_ids[-1],
            len(file_page_ids),
            len(archive_files[name]),
        ) == (first_id, last_id, record_count, size)
        assert checksum == hashlib.sha256(archive_files[name]).hexdigest()
        assert size <= SMALL_ARCHIVE_SETTINGS.file_bytes or record_count == 1
    assert page_ids == [page_id for (page_id,) in collect_sorted_rows(pages, "page_id")]


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    input_df = spark.createDataFrame(
        [(i, "u", "x" * (i // 2)) for i in range(6)], PAGES_SCHEMA
    )
    warc.write_archives(input_df, str(tmp_path), warc.ArchiveSettings(revisit_bytes=2))
    records_df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(5,)]


def test_failed_write_is_not_committed_and_can_be_retried(spark, pages, tmp_path):
    conflicting_dir = tmp_path / "part-0000002-0001.warc.gz"
    conflicting_dir.mkdir()
    with pytest.raises(Exception, match="part-0000002-0001"):
        warc.write_archives(pages, str(tmp_path), SMALL_ARCHIVE_SETTINGS)
    with pytest.raises(FileNotFoundError):
        warc.read_archives(spark, str(tmp_path))
    conflicting_dir.rmdir()
    warc.write_archives(pages, str(tmp_path), SMALL_ARCHIVE_SETTINGS)
    assert collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)), "page_id"
    ) == collect_sorted_rows(pages, "page_id")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path), SMALL_ARCHIVE_SETTINGS)


def test_read_raises_on_corrupted_payload(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame([(1, "u", "sound")], PAGES_SCHEMA), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.warc.gz")
    # The payload is corrupted on purpose.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"sound", b"wrong"))
    )
    with pytest.raises(PythonException, match="does not match"):
        warc.read_archives(spark, str(tmp_path)).collect()
