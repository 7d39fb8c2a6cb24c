"""Test incremental tailing of growing files. All lines are synthetic and all failures are simulated."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from mastline.streaming.following import deliver_new_lines, follow_raw_files
from mastline.streaming.ingest import ingest_raw
from mastline.streaming.store import read_stored
from mastline.tuning import BLOCK_BYTES
from tests.builders import (
    snapshot_folder,
    dying_before,
    tuned,
    write_bytes,
    write_parquet,
)
from tests.compare import column

PROGRESS_COLUMNS = (
    "machine",
    "poll_no",
    "start_byte",
    "end_byte",
    "held_bytes",
    "new_lines",
    "new_samples",
)


@pytest.fixture
def poll(spark, tmp_path):
    def write_and_poll(**files):
        folder = write_bytes(
            tmp_path / "raw", {f"{name}.csv": data for name, data in files.items()}
        )
        return sorted(
            follow_raw_files(spark, folder, str(tmp_path / "store"))
            .select(*PROGRESS_COLUMNS)
            .collect()
        )

    return write_and_poll


@pytest.fixture
def logger_numbers(spark, tmp_path):
    return lambda: sorted(
        read_stored(spark, str(tmp_path / "store"), "samples")
        .select("seq", "fffid")
        .collect()
    )


def test_partial_lines_are_deferred_and_consumed_bytes_are_not_reread(
    spark, tmp_path, poll, logger_numbers
):
    with tuned(spark, {BLOCK_BYTES.key: 3}):
        assert poll(m=b"one\n\nStra\xc3", waiting=b"no end") == [
            ("m", 1, 0, 5, 5, 2, 1)
        ]
        # Overwrite the first line with newlines, which would shift every line number if they were reread.
        progress = poll(m=b"\n\n\n\n\nStra\xc3\x9fe\r\nfour\n")
    assert progress[1:] == [("m", 2, 5, 19, 0, 2, 2)]
    assert logger_numbers() == [(1, "one"), (3, "Straße"), (4, "four")]

    snapshot = snapshot_folder(tmp_path / "store")
    assert poll(waiting=b"\n" * 6) == progress
    assert snapshot_folder(tmp_path / "store") == snapshot


@pytest.mark.parametrize(
    ("marker", "polls"), [("committed", [1]), ("published", [1, 2])]
)
def test_growing_file_is_ingested_exactly_once_after_failed_poll(
    poll, logger_numbers, marker, polls
):
    with dying_before(marker):
        poll(m=b"a\nb")
    assert [entry.poll_no for entry in poll(m=b"a\nb\nc\n")] == polls
    assert logger_numbers() == [(1, "a"), (2, "b"), (3, "c")]


def test_replaced_file_is_read_from_start(poll, logger_numbers):
    poll(m=b"first\nsecond\n")
    poll(m=b"new\n")
    assert logger_numbers() == [(1, "first"), (2, "second"), (3, "new")]


def test_longer_replacement_file_is_detected_by_missing_newline(poll, logger_numbers):
    poll(m=b"a\nb\n")
    poll(m=b"first\nsecond\n")
    assert logger_numbers() == [(1, "a"), (2, "b"), (3, "first"), (4, "second")]


def test_larger_seam_bytes_detects_replacement_file_with_same_line_lengths(
    spark, tmp_path, logger_numbers
):
    for data in (b"a\n", b"a\nb\n", b"c\nd\ne\n"):
        follow_raw_files(
            spark,
            write_bytes(tmp_path / "raw", {"m.csv": data}),
            str(tmp_path / "store"),
            seam_bytes=3,
        )
    assert logger_numbers() == list(enumerate("abcde", 1))


def test_polling_continues_until_streaming_query_is_stopped(
    spark, tmp_path, logger_numbers
):
    folder = write_bytes(tmp_path / "raw", {"m.csv": b"a\n"})
    store = tmp_path / "store"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            follow_raw_files, spark, folder, str(store), poll_seconds=1
        )
        deadline = time.time() + 120
        for poll_no in (1, 2):
            while not (
                any(store.glob(f"_journal/*{poll_no}-finished.json"))
                or future.done()
                or time.time() > deadline
            ):
                time.sleep(0.1)
            if poll_no == 1:
                with open(f"{folder}/m.csv", "ab") as log_file:
                    log_file.write(b"b\n")
        for query in spark.streams.active:
            query.stop()
    assert logger_numbers() == [(1, "a"), (2, "b")]


def test_complete_lines_are_appended_to_streaming_source_table(spark, tmp_path):
    lines_dir = tmp_path / "lines"
    file_path = "real_data/m.csv"
    write_parquet(
        lines_dir / "old.parquet",
        "raw_lines",
        [{"file_path": file_path, "seq": 1, "line_text": "a", "commit_no": 0}],
    )
    for commit_no, data, expected_lines in (
        (1, b"a\nb\nc", ["b"]),
        (2, b"a\nb\ncd\n", ["cd"]),
        (3, b"a\nb\ncd\n", []),
    ):
        uploads_dir = write_bytes(tmp_path / "uploads", {file_path: data})
        assert (
            column(
                deliver_new_lines(spark, uploads_dir, str(lines_dir), commit_no),
                "line_text",
            )
            == expected_lines
        )
    assert column(
        ingest_raw(spark, str(lines_dir), str(tmp_path / "store")), "commit_no", "seq"
    ) == [0, 1, 2]
