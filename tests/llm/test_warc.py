"""Test WARC round trips and fake records embedded in payloads. All pages are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from playmart.llm import jobs
from playmart.llm.warc_reader import index_captures, read_archives
from playmart.llm.warc_writer import write_archives
from playmart.sources.literals import create_arrow_dataframe
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import assert_rows, rows_of

PAGE_SCHEMA = "page_id long, url string, html string"


def record(payload: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def build_expected_capture(
    page_id, html, record_type="response", refers_to=None
) -> tuple:
    payload = (html or "").encode()
    digest = b32encode(sha1(payload).digest()).decode()
    return page_id, len(payload), digest, record_type, refers_to, True


def test_sample_pages_round_trip(spark, samples):
    pages = read_sample_rows(samples / "sf0.01", "pages")
    index = jobs.archive_pages(spark, str(samples / "sf0.01"))
    assert_rows(
        index, [build_expected_capture(page["page_id"], page["html"]) for page in pages]
    )


def test_duplicates_become_revisits_of_max_id_and_edge_case_rows_round_trip(
    spark, tmp_path
):
    embedded_records = record(b"inner").decode() * 3
    long_text = "é" * 1_500_000
    rows = [
        (1, "u", "same"),
        (3, None, "same"),
        (None, "u", "same"),
        (4, "u", None),
        (5, "", ""),
    ]
    rows += [
        (6, "u\r\nWARC-Type: x\r\n\r\n", embedded_records),
        (7, "u", long_text),
        *[(8, "u", "twice")] * 2,
    ]
    output_dir = str(tmp_path / "with space")
    write_archives(
        with_clashing_columns(create_arrow_dataframe(spark, rows, PAGE_SCHEMA)),
        output_dir,
    )

    expected = [
        build_expected_capture(page_id, "same", "revisit", 3) for page_id in (1, None)
    ]
    expected += [
        build_expected_capture(3, "same"),
        build_expected_capture(4, "", "revisit", 5),
        build_expected_capture(5, ""),
    ]
    expected += [
        build_expected_capture(6, embedded_records),
        build_expected_capture(7, long_text),
        *[build_expected_capture(8, "twice")] * 2,
    ]
    assert_rows(
        index_captures(read_archives(spark, output_dir, split_bytes=2**21)), expected
    )


def test_payloads_below_min_revisit_bytes_are_written_as_responses(spark, tmp_path):
    pages = create_arrow_dataframe(
        spark, [(1, "u", "a"), (2, "u", "a"), (3, "u", "é"), (4, "u", "é")], PAGE_SCHEMA
    )
    write_archives(pages, str(tmp_path / "out"), min_revisit_bytes=2)
    written = b"".join(path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    assert (
        written.count(b"Type: response\r\n"),
        written.count(b"Type: revisit\r\n"),
    ) == (3, 1)


def test_reads_only_records_reachable_from_file_start(spark, tmp_path):
    fake_record = record(b"forged")
    # The last two payloads embed a record that ends at the same offset as the enclosing one, so both lead to the same next record.
    payloads = [
        b"",
        fake_record * 30,
        record(fake_record),
        gzip.compress(fake_record) * 9,
        *[fake_record[:-4]] * 2,
    ] * 3
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, payloads)))
    members = (gzip.compress(record(payload), compresslevel=0) for payload in payloads)
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()
    records = read_archives(spark, str(tmp_path), split_bytes=777)
    assert_rows(records.select("payload"), zip(payloads * 2))


def test_truncated_record_raises_unless_allow_damage_is_set(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(b"cut off on purpose")[:-9]
    )
    assert rows_of(
        read_archives(spark, str(tmp_path), allow_damage=True), "offset"
    ) == [(0,)]
    with pytest.raises(
        Exception, match=f"no WARC record at offset {len(record(b'whole'))}"
    ):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(
        create_arrow_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path / "out")
    )
    assert index_captures(read_archives(spark, str(tmp_path / "out"))).collect() == []
