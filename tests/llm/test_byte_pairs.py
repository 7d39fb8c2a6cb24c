"""Test BPE prefix tables against tiktoken. The small vocabularies and all texts are synthetic."""

import base64
import sys
import time
import unicodedata
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mastline.errors import InputError
from mastline.llm.byte_pairs import (
    BpeEncoding,
    append_texts,
    build_prefix_tables,
    decode_documents,
    edit_texts,
    encode_documents,
    read_token_ids,
    replace_spans,
)
from mastline.llm.prefix_tables import Vocabulary
from mastline.llm.queries import MULTILINGUAL_RANKS
from mastline.llm.tokenizing import resolve_tokenizer_path
from mastline.sources.tables import from_records
from tests.llm.brute_force import pack_token_ids, byte_pair_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    token_boundary_texts,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def code():
    return BpeEncoding.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))


def make_irregular_bpe(seed):
    """Build an encoding that training could not produce: tokens rank before their parts, and some are unreachable by merging."""
    multibyte_tokens = [
        "".join(letters).encode()
        for length in range(2, 6)
        for letters in product("ab", repeat=length)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *Random(seed).sample(multibyte_tokens, 35),
    ]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), 2 * rank)
        for rank, token in enumerate(tokens)
    )
    return BpeEncoding(b"".join(lines), r"(?s).+")


def assert_token_ids_match(encoded_df, texts, code):
    rows_by_id = collect_by_id(encoded_df)
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = byte_pair_ids(text, code)
        assert (rows_by_id[doc_id]["n_tokens"], rows_by_id[doc_id]["token_ids"]) == (
            len(ids),
            pack_token_ids(ids),
        ), repr(text)[:99]


def test_token_ids_match_tiktoken_and_round_trip(spark, code):
    texts = [
        *EDGE_CASE_TEXTS,
        *token_boundary_texts(5000),
        *(random_text(1, 300, language) for language in ("north", "east")),
    ]
    decoded_df = decode_documents(
        encode_documents(
            with_clashing_columns(make_documents(spark, enumerate(texts))), code
        ),
        code,
    )
    assert_token_ids_match(decoded_df, texts, code)
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        (text or "").encode() for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(spark, code):
    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "".join(f"  {char}'s" for char in assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    assert_token_ids_match(
        encode_documents(make_documents(spark, enumerate(texts)), code), texts, code
    )


@pytest.mark.parametrize("seed", range(4))
def test_irregular_ranks_match_tiktoken(spark, seed):
    rng, code = Random(seed), make_irregular_bpe(seed)
    texts = [
        "".join(rng.choices("aab", k=length)) for length in [*range(40)] * 20 + [3000]
    ]
    assert_token_ids_match(
        encode_documents(make_documents(spark, enumerate(texts)).coalesce(1), code),
        texts,
        code,
    )


def test_prefix_table_encodes_every_prefix(code):
    text = random_text(5, 30).replace(" ", "")
    vocabulary = Vocabulary(code.ranks())
    data = np.frombuffer(text.encode(), np.uint8)
    table = vocabulary.table_of(data, np.array([0, len(data)]))
    for length in range(len(text) + 1):
        assert vocabulary.read_off(table[:length], data[:length])[
            0
        ].tolist() == byte_pair_ids(text[:length], code)


def test_very_long_pretoken_encodes_in_linear_time(code):
    data = np.frombuffer(b"ab" * 500_000, np.uint8)
    vocabulary = Vocabulary(code.ranks())
    start = time.process_time()
    ids, _ = vocabulary.read_off(
        vocabulary.table_of(data, np.array([0, len(data)])), data
    )
    assert time.process_time() - start < 30
    assert b"".join(vocabulary.tokens.take(ids).to_pylist()) == data.tobytes()


def apply_edits(spark, code, texts, edits):
    rows = [
        dict(zip(("doc_id", "start", "end", "new"), (doc_id, *edit)))
        for doc_id, edit in enumerate(edits)
    ]
    edits_df = from_records(
        spark, rows, "doc_id long, start long, end long, new string"
    )
    tables_df = build_prefix_tables(make_documents(spark, enumerate(texts)), code).join(
        edits_df, "doc_id"
    )
    return edit_texts(tables_df, code, F.col("start"), F.col("end"), F.col("new"))


@pytest.mark.parametrize("ranks", ["trained", "disorderly"])
def test_incremental_edit_matches_full_rebuild(spark, code, ranks):
    rng, texts = Random(2), token_boundary_texts(3000) + [
        random_text(seed, 20).replace(" ", "") for seed in range(200)
    ]
    if ranks == "disorderly":
        code, texts = make_irregular_bpe(9), [
            "".join(rng.choices("ab", k=rng.randrange(60))) for _ in texts
        ]
    offsets = (sorted(rng.choices(range(len(text) + 1), k=2)) for text in texts)
    edits = [
        (start, end, rng.choice(texts)[: rng.randrange(4)]) for start, end in offsets
    ]
    expected = [
        text[:start] + replacement + text[end:]
        for text, (start, end, replacement) in zip(texts, edits)
    ]
    result = apply_edits(spark, code, texts, edits).drop("computed_entries")
    assert collect_by_id(result) == collect_by_id(
        build_prefix_tables(make_documents(spark, enumerate(expected)), code)
    )
    assert_token_ids_match(read_token_ids(result, code), expected, code)


def test_edits_and_appends_recompute_only_nearby_entries(spark, code):
    texts = [random_text(1, 5000), random_text(2, 5000).replace(" ", "")]
    edited_df = apply_edits(spark, code, texts, [(9000, 9003, "xyz")] * 2)
    appended_df = append_texts(edited_df, code, F.lit("more"))
    assert max(row.computed_entries for row in edited_df.collect()) < 60
    assert [row.computed_entries for row in appended_df.collect()] == [4, 4]
    assert_token_ids_match(
        read_token_ids(appended_df, code),
        [f"{text[:9000]}xyz{text[9003:]}more" for text in texts],
        code,
    )


def test_edits_handle_nulls_and_out_of_range_offsets(spark, code):
    edits = [
        (None, None, "!"),
        (1, None, "é"),
        (1, 2, None),
        (-5, 99, ""),
        (2, 1, "-"),
        (0, 0, "new"),
    ]
    rows = sorted(apply_edits(spark, code, ["abc"] * 5 + [None], edits).collect())
    assert [row.text for row in rows] == ["abc!", "aébc", "ac", "", "ab-c", "new"]


def with_spans_replaced(spark, code, texts, span_lists):
    def to_records(spans):
        return spans and [
            span and dict(zip(("start", "end", "replacement"), span)) for span in spans
        ]

    rows = [
        {"doc_id": doc_id, "spans": to_records(spans)}
        for doc_id, spans in enumerate(span_lists)
    ]
    spans_df = from_records(
        spark,
        rows,
        "doc_id long, spans array<struct<start int, end int, replacement string>>",
    )
    tables_df = build_prefix_tables(make_documents(spark, enumerate(texts)), code).join(
        spans_df, "doc_id"
    )
    return replace_spans(tables_df, code, F.col("spans"))


@pytest.mark.parametrize("ranks", ["trained", "disorderly"])
def test_replacing_multiple_spans_matches_full_rebuild(spark, code, ranks):
    rng = Random(3)
    fragments = token_boundary_texts(1000)
    texts = ["".join(rng.choices(fragments, k=3)) for _ in range(2000)]
    if ranks == "disorderly":
        code, texts = make_irregular_bpe(5), [
            "".join(rng.choices("ab", k=rng.randrange(80))) for _ in texts
        ]
    span_lists, expected = [], []
    for text in texts:
        offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(6)))
        spans = [
            (start, end, rng.choice(texts)[: rng.randrange(4)])
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        for start, end, replacement in reversed(spans):
            text = text[:start] + replacement + text[end:]
        span_lists.append(spans)
        expected.append(text)
    result = with_spans_replaced(spark, code, texts, span_lists).drop(
        "computed_entries"
    )
    assert collect_by_id(result) == collect_by_id(
        build_prefix_tables(make_documents(spark, enumerate(expected)), code)
    )
    assert_token_ids_match(read_token_ids(result, code), expected, code)


def test_handles_missing_unordered_tied_and_overlapping_spans(spark, code):
    unordered = [(4, 5, "E"), None, (0, 1, "A")]
    tied = [(2, 2, "y"), (2, 2, "x")]
    span_lists = [None, [], unordered, tied, [(1, 4, "["), (2, 3, "|"), (3, 5, "]")]]
    rows = sorted(
        with_spans_replaced(spark, code, ["abçdef"] * 5, span_lists).collect()
    )
    assert [row.text for row in rows] == [
        "abçdef",
        "abçdef",
        "AbçdEf",
        "abyxçdef",
        "a[|]f",
    ]
    assert [row.computed_entries for row in rows[:2]] == [0, 0]


def test_entries_between_distant_edits_are_not_recomputed(spark, code):
    spans = [(start, start + 20, "[EMAIL]") for start in (100, 9000, 18_000)]
    assert (
        with_spans_replaced(spark, code, [random_text(1, 5000)], [spans])
        .first()
        .computed_entries
        < 3 * 30
    )


def test_decodes_invalid_ids_to_null_and_partial_utf8_to_raw_bytes(spark, code):
    lead_byte_id = code.ranks()[b"\xc3"]
    ids = [
        None,
        b"",
        b"\1\0\0",
        pack_token_ids([lead_byte_id, 1 << 31]),
        pack_token_ids([lead_byte_id]),
    ]
    df = from_records(
        spark,
        [{"doc_id": 1, "token_ids": packed_ids} for packed_ids in ids],
        "doc_id long, token_ids binary",
    )
    assert [row.decoded for row in decode_documents(df, code).collect()] == [
        None,
        b"",
        None,
        None,
        b"\xc3",
    ]


def test_rejects_ranks_missing_a_byte_token(tmp_path):
    (tmp_path / "ranks").write_bytes(
        make_irregular_bpe(0).rank_lines.partition(b"\n")[2]
    )
    with pytest.raises(InputError, match="not byte-level"):
        BpeEncoding.from_file(str(tmp_path / "ranks"))
