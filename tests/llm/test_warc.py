"""Round-trip tests for WARC archives. All pages and records, including the truncated one, are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from mastline.errors import InputError
from mastline.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import collect_by_id, make_df

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n"


def make_external_record(
    record_type, name, payload, day=1, head=HTTP_HEADER, encode=base64.b32encode
):
    digest = encode(hashlib.sha1(payload).digest()).decode()
    block = head + (payload if record_type == "response" else b"")
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2020-01-0{day}T00:00:00Z\r\n"
        f"WARC-Target-URI: http://{name}.example/\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def test_payloads_are_deduplicated_and_resolved_for_every_page(spark, tmp_path, salted):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "http://a.example/ü\r\nX: y", edge_case_html),
        (3, None, edge_case_html),
        (2, "b", edge_case_html),
    ]
    pages += [(4, "c", None), (5, "d", "")]
    write_archives(
        make_df(spark, "pages", pages),
        str(tmp_path),
        captured_at=datetime(2020, 1, 2, tzinfo=UTC),
    )
    rows_by_id = collect_by_id(
        resolve_revisits(read_archives(spark, str(tmp_path))), "page_id"
    )
    assert all(
        rows_by_id[page_id]["payload"].decode() == (html or "")
        for page_id, _, html in pages
    )
    assert {page_id: row["refers_to"] for page_id, row in rows_by_id.items()} == {
        1: 3,
        2: 3,
        3: None,
        4: 5,
        5: None,
    }
    assert rows_by_id[1]["refers_to_record"] == rows_by_id[3]["record_id"]
    assert (rows_by_id[1]["url"], rows_by_id[1]["date"]) == (
        "http://a.example/%C3%BC%0D%0AX:%20y",
        "2020-01-02T00:00:00Z",
    )

    file_contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for content in file_contents
    )
    assert sum(content.count(edge_case_html.encode()) for content in file_contents) == 1


def test_small_payloads_and_max_id_ties_remain_response_records(spark, tmp_path):
    pages = [
        (1, "a", "x"),
        (2, "b", "x"),
        (4, "c", "long"),
        (4, "c", "long"),
        (3, "d", "long"),
        (None, "e", "long"),
    ]
    write_archives(make_df(spark, "pages", pages), str(tmp_path), min_revisit_bytes=2)
    records = read_archives(spark, str(tmp_path), payloads=False).collect()
    assert len(records) == len(pages)
    assert sorted(row.url for row in records if row.record_type == "revisit") == [
        "d",
        "e",
    ]


def test_deduplicates_external_archives_and_preserves_captures(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "output")
    image = b"\x89PNG\xff\x00"
    source_dir.mkdir()
    (source_dir / "a.warc").write_bytes(
        make_external_record("response", "a", image)
        + make_external_record("request", "r", b"")
    )
    later_records = make_external_record(
        "response", "b", image, day=2
    ), make_external_record("revisit", "c", image, day=3)
    (source_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, later_records)))
    records_df = read_archives(spark, str(source_dir))
    with pytest.raises(InputError, match="c.example"):
        deduplicate_archives(records_df.where("record_type = 'revisit'"), output_dir)

    deduplicate_archives(records_df, output_dir)
    output_rows = sorted(
        resolve_revisits(read_archives(spark, output_dir)).collect(),
        key=lambda row: row.url,
    )
    assert sorted(row.record_type for row in output_rows) == [
        "response",
        "revisit",
        "revisit",
    ]
    assert [(row.date[:10], row.http_head, row.payload) for row in output_rows] == [
        (f"2020-01-0{day}", HTTP_HEADER, image) for day in (1, 2, 3)
    ]


def test_resolves_revisits_across_subfolders_and_format_variants(spark, tmp_path):
    payload = b"first\r\n\r\nsecond"
    segment_dir = tmp_path / "segments" / "1"
    segment_dir.mkdir(parents=True)
    (segment_dir / "a.warc").write_bytes(
        make_external_record(
            "response", "a", payload, head=HTTP_HEADER.replace(b"\r", b"")
        )
    )
    revisit = make_external_record("revisit", "b", payload, encode=base64.b16encode)
    (tmp_path / "b.warc").write_bytes(
        revisit.replace(b"http://b.example/", b"<http://b.example/>")
    )
    rows_by_url = collect_by_id(
        resolve_revisits(read_archives(spark, str(tmp_path))), "url"
    )
    assert set(rows_by_url) == {"http://a.example/", "http://b.example/"}
    assert [row["payload"] for row in rows_by_url.values()] == [payload, payload]


def test_ignores_files_without_warc_extension(spark, tmp_path):
    for name in ("a.warc.gz.open", "a.warc.cdx"):
        (tmp_path / name).write_bytes(make_external_record("response", "a", b"payload"))
    with pytest.raises(FileNotFoundError, match="no web archive"):
        read_archives(spark, str(tmp_path))


def test_truncated_record_fails_read(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_external_record("response", "a", b"payload")[:-9]
    )
    with pytest.raises(PythonException, match="a.warc has a record that is cut short"):
        read_archives(spark, str(tmp_path)).collect()
