"""Executor-side functions that compute block statistics for text files and read their lines or CSV records.

A block holds the lines that start within a byte range. A task cannot tell whether its block begins inside a
quoted cell, so it computes statistics for both cases; a running sum over the preceding blocks then selects
the correct one. A quote opens a cell only at the cell's start, as in ``"a, b"`` but not in ``5" pipe``.
"""

from __future__ import annotations

import codecs
import string
import sys
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from mastline.sources.text_files import resolve_filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block statistics for one initial quote state: outside or inside a quoted cell.
_QUOTE_CASE_TYPE = pa.struct(
    {
        "ends_inside": pa.bool_(),
        # Byte offset of the first record (null if none starts in the block) and the number of lines before it.
        "first_record": pa.int64(),
        "skipped_lines": pa.int64(),
        "records": pa.int64(),
        # Byte offset of the first quote that closes a multiline cell but is followed by more text.
        "stray_quote": pa.int64(),
    }
)
BLOCK_STATS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "lines": pa.int64(),
        "line_end": pa.string(),
        "byte_order_mark": pa.binary(),
        "first_text": pa.int64(),
        "bad_byte": pa.int64(),
        "outside": _QUOTE_CASE_TYPE,
        "inside": _QUOTE_CASE_TYPE,
    }
)

# Used for files that are not valid UTF-8. It maps every byte to a character and round-trips losslessly.
FALLBACK_ENCODING = "ISO-8859-1"

_PROBE_BYTES = 64 << 10
_IS_DELIMITER = np.isin(np.arange(256), list(b",\r\n"))
_IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(string.whitespace.encode()))


def survey(
    folder: str, quoted: bool, growing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a :data:`BLOCK_STATS_SCHEMA` row for each byte range in which a line starts.

    Input rows have ``file_path``, ``start``, ``stop`` and ``size``. The line terminator is LF, or CR if the
    head of the file contains CR but no LF. If ``growing`` is set, a final line without an LF is skipped.
    """
    fs, root = resolve_filesystem(folder)
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            with fs.open_input_file(f"{root}/{block['file_path']}") as stream:
                head = b"" if growing else stream.read_at(_PROBE_BYTES, 0)
                line_sep = b"\r" if b"\r" in head[:-1] and b"\n" not in head else b"\n"
                start, content = _read_whole_lines(
                    stream, block["start"], block["stop"], block["size"], line_sep
                )
            bom = (
                codecs.BOM_UTF8
                if start == 0 and content.startswith(codecs.BOM_UTF8)
                else b""
            )
            start = start + len(bom)
            content = content[
                len(bom) : content.rfind(line_sep) + 1 if growing else None
            ]
            if content:
                first_line = content[: content.find(line_sep) + 1]
                stats = {
                    "file_path": block["file_path"],
                    "start": start,
                    "stop": start + len(content),
                    "lines": content.count(line_sep),
                    "line_end": (
                        "\r\n" if first_line.endswith(b"\r\n") else line_sep.decode()
                    ),
                    "byte_order_mark": bom,
                }
                rows.append(
                    stats | _compute_csv_stats(content, start, line_sep)
                    if quoted
                    else stats
                )
        yield pa.RecordBatch.from_pylist(rows, BLOCK_STATS_SCHEMA)


def read_spans(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines (CSV records if ``quoted``) between each ``start`` and ``stop``, without line terminators.

    ``seq`` is the line number on which each one begins, and ``record_no`` numbers the non-blank ones.
    """
    fs, root = resolve_filesystem(folder)
    for span in (span for batch in batches for span in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{span['file_path']}") as stream:
            content = stream.read_at(span["stop"] - span["start"], span["start"])
        if len(content) < span["stop"] - span["start"]:
            raise OSError(f"{span['file_path']} has become shorter since it was listed")
        data = np.frombuffer(
            (
                content.decode(FALLBACK_ENCODING).encode()
                if span["encoding"] == FALLBACK_ENCODING
                else content
            ),
            np.uint8,
        )
        starts = _line_start_offsets(data, span["line_end"][-1])
        line_indices = (
            np.flatnonzero(~_scan_quotes(data, starts, False)[0])
            if span["quoted"]
            else np.arange(len(starts))
        )
        starts = starts[line_indices]
        stops = np.r_[starts[1:], len(data)]
        for eol_byte in b"\n\r":
            stops -= (stops > starts) & (data[stops - 1] == eol_byte)
        buffers = [
            None,
            pa.py_buffer(np.column_stack([starts, stops]).ravel()),
            pa.py_buffer(data),
        ]
        lines_and_terminators = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(starts) - 1, buffers
        )
        columns = {
            "file_path": pa.repeat(span["file_path"], len(starts)),
            "seq": span["lines_before"] + line_indices + 1,
            "record_no": span["records_before"]
            + np.cumsum(np.logical_or.reduceat(_IS_NON_WHITESPACE[data], starts))
            - 1,
            "line_text": lines_and_terminators.take(2 * np.arange(len(starts))).cast(
                pa.binary()
            ),
        }
        yield pa.record_batch(columns)


def read_before(
    folder: str, paths: pa.Array, places: pa.Array, counts: pa.Array
) -> pa.Array:
    """Read up to ``counts`` bytes before each byte offset in ``places``. Zero-length reads do not open the file."""
    fs, root = resolve_filesystem(folder)

    def read_preceding_bytes(path: str, offset: int, num_bytes: int | None) -> bytes:
        if not (num_bytes := min(num_bytes or 0, offset)):
            return b""
        with fs.open_input_file(f"{root}/{path}") as stream:
            return stream.read_at(num_bytes, offset - num_bytes)

    return pa.array(
        map(
            read_preceding_bytes,
            paths.to_pylist(),
            places.to_pylist(),
            counts.to_pylist(),
        ),
        pa.binary(),
    )


def _read_whole_lines(
    stream: pa.NativeFile, start: int, stop: int, size: int, line_sep: bytes
) -> tuple[int, bytes]:
    """Return the offset and content of the lines that start in a byte range, reading no further than ``size``."""
    lookbehind = min(start, 1)
    content = stream.read_at(stop - start + lookbehind, start - lookbehind)
    if lookbehind:
        content = content.partition(line_sep)[2]
    chunks, position = [content], stop
    while chunks[-1] and not chunks[-1].endswith(line_sep) and position < size:
        chunks.append(
            b"".join(
                stream.read_at(min(_PROBE_BYTES, size - position), position).partition(
                    line_sep
                )[:2]
            )
        )
        position += len(chunks[-1])
    return stop - len(content), b"".join(chunks)


def _line_start_offsets(data: np.ndarray, line_sep: bytes | str) -> np.ndarray:
    return np.r_[0, np.flatnonzero(data[:-1] == ord(line_sep)) + 1]


def _compute_csv_stats(content: bytes, offset: int, line_sep: bytes) -> dict[str, Any]:
    data = np.frombuffer(content, np.uint8)
    starts = _line_start_offsets(data, line_sep)
    is_non_blank = np.logical_or.reduceat(_IS_NON_WHITESPACE[data], starts)

    def first_file_offset(places: np.ndarray) -> int | None:
        return offset + int(places[0]) if len(places) else None

    def compute_quote_case(starts_in_quotes: bool) -> dict[str, Any]:
        in_quotes, stray_quotes = _scan_quotes(
            data, np.r_[starts, len(data)], starts_in_quotes
        )
        is_record_start = ~in_quotes[:-1]
        return {
            "ends_inside": bool(in_quotes[-1]),
            "first_record": first_file_offset(starts[is_record_start]),
            "skipped_lines": int(is_record_start.argmax()),
            "records": int((is_record_start & is_non_blank).sum()),
            "stray_quote": first_file_offset(
                stray_quotes[
                    in_quotes[np.searchsorted(starts, stray_quotes, "right") - 1]
                ]
            ),
        }

    stats = {
        "first_text": first_file_offset(starts[is_non_blank]),
        "outside": compute_quote_case(False),
        "inside": compute_quote_case(True),
    }
    try:
        content.decode()
    except UnicodeDecodeError as error:
        stats["bad_byte"] = offset + error.start
    return stats


def _scan_quotes(
    data: np.ndarray, places: np.ndarray, starts_in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each offset in ``places`` is inside a quoted cell, and the offsets of stray quotes.

    A stray quote is a closing quote that is not followed by a delimiter. An even-length run of quotes leaves
    the state unchanged. An odd-length run closes an open cell, or else opens one if it is at a cell's start.
    The state is therefore the parity of the odd runs at cell starts since the last odd run anywhere else.
    """
    quotes = np.flatnonzero(data == ord('"'))
    run_starts = quotes[np.diff(quotes, prepend=-2) > 1]
    run_ends = quotes[np.diff(quotes, append=len(data) + 1) > 1]
    is_odd = (run_ends - run_starts) % 2 == 0
    at_cell_start = (run_starts == 0) | _IS_DELIMITER[data[run_starts - 1]]
    toggle_count = np.cumsum(np.r_[starts_in_quotes, is_odd & at_cell_start])
    count_at_last_reset = np.maximum.accumulate(
        np.where(np.r_[False, is_odd & ~at_cell_start], toggle_count, 0)
    )
    in_quotes = (toggle_count - count_at_last_reset) % 2 == 1
    closing_quotes = run_ends[
        ~in_quotes[1:] & (in_quotes[:-1] | at_cell_start) & (run_ends + 1 < len(data))
    ]
    return (
        in_quotes[np.searchsorted(run_starts, places)],
        closing_quotes[~_IS_DELIMITER[data[closing_quotes + 1]]],
    )
