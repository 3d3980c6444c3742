"""Test WARC archives against an independent parser, and check round trips.

All pages and corrupt files are synthetic.
"""

import gzip
import hashlib
import zlib

import pytest

from salesfloor.llm import warc
from salesfloor.llm.captures import archive_pages, assemble_captures, read_pages
from salesfloor.session import create_local_df
from tests.llm.made_up import sort_rows
from tests.plans import written_frames

PAYLOAD_WITH_WARC_MARKERS = (
    "<p>é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nWWARC/1.WARC/1." * 3
)
PAGES = [
    (9, "https://u@a.example/x?q=WARC/1.0#top", PAYLOAD_WITH_WARC_MARKERS),
    (4, "https://b.example", PAYLOAD_WITH_WARC_MARKERS),
    (None, "https://c.example/", PAYLOAD_WITH_WARC_MARKERS),
    *((n, f"https://d.example/{n}", "é" * 50) for n in (10, 11)),
    *((n, f"https://d.example/{n}", "x" * 99) for n in (12, 13)),
    (14, None, None),
    (15, "https://e.example/a b\r\nWARC-Type: revisit", ""),
    (16, "https://f.example/", "long page " * 500_000),
]
ORIGINAL_ID_BY_DUPLICATE = {9: 4, None: 4, 11: 10}


def record(warc_type, record_id, *concurrent_ids, block=b"", length=None):
    fields = [
        f"warc-type: {warc_type}",
        *[f"WARC-Record-ID:\r\n <{record_id}>"] * bool(record_id),
    ]
    fields += [
        *(f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids),
        f"Content-Length: {length or len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archives") / "new"
    pages_df = create_local_df(
        spark, [*PAGES, *PAGES[:2]], "page_id long, url string, html string"
    )
    archive_pages(
        pages_df.selectExpr("*", "1 AS payload", "2 AS digest", "3 AS original"),
        str(output_dir),
    )
    return output_dir


def test_every_gzip_member_is_one_well_formed_record(archives):
    members = [
        member
        for file in archives.glob("*.warc.gz")
        for member in iter_gzip_members(file.read_bytes())
    ]
    assert len(members) == 3 * (len(PAGES) + 2)
    records = {}
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records[fields["WARC-Record-ID"]] = fields
    for fields in records.values():
        if fields["WARC-Type"] == "revisit":
            original = records[fields["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response"
            assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
        elif fields["WARC-Type"] != "response":
            assert (
                records[fields["WARC-Concurrent-To"]]["WARC-Target-URI"]
                == fields["WARC-Target-URI"]
            )


def test_pages_round_trip_with_revisits_resolved(spark, archives):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        warc_type = "revisit" if page_id in ORIGINAL_ID_BY_DUPLICATE else "response"
        content = (len(payload), hashlib.sha256(payload).digest(), html or "")
        expected.append(
            (page_id, warc_type, ORIGINAL_ID_BY_DUPLICATE.get(page_id), *content)
        )
    assert sort_rows(
        read_pages(spark, str(archives)).drop("url").collect()
    ) == sort_rows(expected)


def test_read_pages_does_not_materialize_header_columns(spark, archives):
    with written_frames() as written_dfs:
        read_pages(spark, str(archives), with_html=False)
    written_columns = {name for df in written_dfs for name in df.columns}
    assert "record_id" in written_columns and not written_columns & {
        "other_fields",
        "http_head",
    }
    assert {"other_fields", "http_head"} <= set(
        warc.read_records(spark, str(archives)).columns
    )


def test_gzip_member_over_16_mib_is_valid_once_terminated():
    large_payload = bytes(2**24)
    assert (
        gzip.decompress(warc._compress_unterminated_member(large_payload, 1) + b"\0")
        == large_payload
    )


@pytest.mark.parametrize("block_bytes", [1, 5, 7, 64])
def test_uncompressed_file_splitting_is_independent_of_block_size(
    tmp_path, block_bytes
):
    content = (
        record("resource", "a", block=PAYLOAD_WITH_WARC_MARKERS.encode()) * 3
        + b"WARC/1"
    )
    file = tmp_path / "plain.warc"
    file.write_bytes(content)
    assert list(warc._stream_file_parts(file.as_uri(), block_bytes)) == content.split(
        b"WARC/1."
    )


def test_reads_uncompressed_file_exceeding_binary_file_max_length(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    records = (
        record("resource", f"r{n}", block=PAYLOAD_WITH_WARC_MARKERS.encode())
        for n in range(100)
    )
    (tmp_path / "100% large é.warc").write_bytes(b"".join(records))
    actual = (
        warc.read_records(session, str(tmp_path))
        .select("record_id", "payload")
        .collect()
    )
    assert dict(actual) == {
        f"<r{n}>": PAYLOAD_WITH_WARC_MARKERS.encode() for n in range(100)
    }


def test_resolves_concurrent_to_links_in_both_directions_across_files(spark, tmp_path):
    plain_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m1", "q1"),
    ]
    plain_records += [
        record("response", "r2"),
        record("metadata", "m3", "m2"),
        record("request", "q9", "lost"),
    ]
    gzip_records = [
        record("response", "r1", "q1"),
        record("request", "q2", "r2"),
        record("metadata", "m2", "q2"),
    ]
    gzip_records += [
        record("metadata", "both", "r2", "r1", "a"),
        record("metadata", "m9", "lost"),
        plain_records[1],
    ]
    gzip_records += [
        record("conversion", "c", "r2"),
        record("resource", None, block=b"no id"),
    ]
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "first.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))

    actual = {}
    for capture in assemble_captures(warc.read_records(spark, str(tmp_path))).collect():
        record_groups = (capture.requests, capture.metadata, capture.others)
        record_ids = [
            " ".join(member.record_id.strip("<>") for member in members)
            for members in record_groups
        ]
        actual[capture.capture_id.strip("<>")[:10]] = (
            capture.response is not None,
            *record_ids,
        )
    assert actual == {
        "r1": (True, "q1", "both m1", ""),
        "r2": (True, "q2", "m2 m3", "c"),
        "lost": (False, "q9", "m9", ""),
        "info": (False, "", "", "info"),
        "urn:sha256": (True, "", "", ""),
    }


def test_large_capture_is_split_across_rows(spark, tmp_path):
    records = [
        record("response", "r"),
        *(record("metadata", f"m{n}", "r") for n in range(500)),
    ]
    (tmp_path / "crowded.warc").write_bytes(b"".join(records))
    parts = assemble_captures(
        warc.read_records(spark, str(tmp_path)), records_per_row=100
    ).collect()
    assert [part.part for part in parts if part.response] == [0]
    assert len(parts) == 5 and sum(len(part.metadata) for part in parts) == 500


def test_reports_corrupt_records_without_affecting_valid_records(spark, tmp_path):
    records = [
        record("resource", "sound", block=b"abc"),
        record("resource", "unmeasured", block=b"abc", length="many"),
        record("resource", "overlong", block=b"abcdef", length=2),
        record("resource", "cut", block=b"abc", length=999),
    ]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"junk" + b"".join(records)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record("resource", "next file")))
    assert dict(
        warc.read_records(spark, str(tmp_path)).select("record_id", "error").collect()
    ) == {
        None: "not a record",
        "<sound>": None,
        "<unmeasured>": "no valid length",
        "<overlong>": "stray bytes after the block",
        "<cut>": "cut short",
        "<next file>": None,
    }
