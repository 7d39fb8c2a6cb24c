"""Test tokenization, packing and token files against the tokenizer's own output. Corrupted files are synthetic."""

import json
import struct
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from mastline.llm.packing import pack_sequences
from mastline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from mastline.llm.rans import RansCoder, scale_counts
from mastline.llm.token_files import read_token_files, write_token_files
from mastline.llm.tokenizing import resolve_tokenizer_path, supports_word_cache
from tests.builders import tuned
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    token_boundary_texts,
)

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.mark.parametrize("tokenizer", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_files_round_trip_tokenizer_ids(spark, tmp_path, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *token_boundary_texts(5000)]
    write_token_files(
        make_documents(spark, enumerate(texts)),
        str(tmp_path),
        resolve_tokenizer_path(tokenizer),
        end_id=1,
    )
    rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    start = 0
    for (doc_id, text), row in zip(enumerate(texts), rows, strict=True):
        ids = token_ids(text, tokenizer, 1)
        assert row == (doc_id, start, len(ids), pack_token_ids(ids)), repr(text)
        start += len(ids)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_multi_word_added_token_bypasses_word_cache(spark, tmp_path, name):
    tokenizer, path, text = (
        Tokenizer.from_file(resolve_tokenizer_path(name)),
        str(tmp_path / "own.json"),
        "### Human: hi",
    )
    assert supports_word_cache(json.loads(tokenizer.to_str()))
    # The role marker and the text are synthetic.
    tokenizer.add_tokens(["### Human:"])
    tokenizer.save(path)
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert pack_sequences(make_documents(spark, [(1, text)]), path, 3).select(
        "token_ids"
    ).collect() == [(pack_token_ids(ids),)]


@pytest.mark.parametrize("length", [1, 7, 4096])
def test_packs_fixed_length_sequences_regardless_of_partitioning(spark, length):
    docs = [
        (None, "no id"),
        (0, None),
        (1, ""),
        *((n, random_text(n, n * n % 37)) for n in range(2, 30)),
        *[(30, "x")] * 2,
    ]
    shuffled_df = make_documents(spark, Random(1).sample(docs, len(docs)))
    with tuned(spark, SMALL_BATCH_CONF):
        packed_df = pack_sequences(
            shuffled_df,
            resolve_tokenizer_path(BYTE_TOKENIZER),
            length,
            pad_id=9,
            by_doc_id=True,
        )
        sequences = sorted(packed_df.collect())
    ids_per_doc = [token_ids(text, BYTE_TOKENIZER, 0) for _, text in docs]
    stream = [token for ids in ids_per_doc for token in ids]
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert b"".join(row.token_ids for row in sequences) == pack_token_ids(
        stream + [9] * (-len(stream) % length)
    )
    assert sum(row.n_tokens for row in sequences) == len(stream)
    actual_origins = [
        (
            row.sequence_id * length + segment.offset + i,
            (segment.doc_id, segment.start + i, segment.doc_tokens),
        )
        for row in sequences
        for segment in row.boundaries
        for i in range(segment.length)
    ]
    expected_origins = [
        (doc_id, position, len(ids))
        for (doc_id, _), ids in zip(docs, ids_per_doc)
        for position in range(len(ids))
    ]
    assert actual_origins == list(enumerate(expected_origins))


def test_rows_with_null_ids_are_written_in_order_by_multiple_tasks(spark, tmp_path):
    texts = [random_text(seed, 20) for seed in range(200)]
    folder = str(tmp_path)
    docs_df = make_documents(spark, [(None, text) for text in texts])
    with tuned(spark, SMALL_BATCH_CONF):
        index_df = write_token_files(
            docs_df, folder, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
        )
    tokens_per_file = [
        total for _, total in index_df.groupBy("file").sum("n_tokens").collect()
    ]
    assert max(tokens_per_file) < 0.4 * sum(tokens_per_file)
    written_ids = [
        row.token_ids
        for row in read_token_files(spark, folder).orderBy("start").collect()
    ]
    assert written_ids == [
        pack_token_ids(token_ids(text, WORD_TOKENIZER, 1)) for text in sorted(texts)
    ]


@pytest.mark.parametrize("count", [0, 1, 511, 1025, 300_001])
@pytest.mark.parametrize("alphabet", [1, 3, 70_000])
def test_rans_coder_is_lossless_and_near_entropy_bound(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    coder = RansCoder(scale_counts(counts))
    states, words = coder.encode(symbols)
    assert np.array_equal(coder.decode(states, words, count), symbols)
    assert 32 * len(words) <= 1.02 * -np.log2(counts[symbols] / max(count, 1)).sum()


def test_rans_coder_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError):
        RansCoder(scale_counts(np.array([5, 0]))).encode(np.array([1]))


def test_checkpoints_allow_range_read_when_another_frame_is_corrupt(spark, tmp_path):
    docs_df = make_documents(spark, [(n, random_text(n, 40)) for n in range(40)])
    folder = str(tmp_path)
    with tuned(spark, SMALL_BATCH_CONF):
        index_df = write_token_files(
            docs_df,
            folder,
            resolve_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
            file_bytes=1000,
        )
    first_frame = index_df.orderBy("first_token").first()
    with (tmp_path / first_frame.file).open("r+b") as token_file:
        token_file.seek(first_frame.byte_offset + first_frame.byte_count // 2)
        token_file.write(struct.pack("<Q", 12345))

    assert sorted(
        row.doc_id
        for row in read_token_files(spark, folder, between=(20, 22)).collect()
    ) == [20, 21, 22]
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, folder).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, folder, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
        )
