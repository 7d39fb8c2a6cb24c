"""Test each corpus query on full tables against brute force or held-out labels, and on edge-case and empty tables."""

import base64
import hashlib
import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path

import duckdb
import pytest

from mastline.llm import queries, queries_sql
from mastline.llm.byte_pairs import BpeEncoding
from mastline.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, random_text, read_rows, write_tables

ROW_WISE_QUERIES = [
    (queries.host_quality, "documents"),
    (queries.token_file_contents, "documents"),
    (queries.benchmark_overlap, "documents"),
    (queries.document_languages, "documents"),
    (queries.near_duplicate_groups, "documents"),
    (queries.toxicity_scores, "documents"),
    (queries.personal_data_spans, "documents"),
    (queries.archived_pages, "pages"),
    (queries.page_articles, "pages"),
    (queries.byte_pair_round_trip, "documents"),
]


@pytest.fixture(scope="module")
def docs(data_dir):
    return sorted(read_rows(data_dir, "documents"), key=itemgetter("doc_id"))


def values(df, *columns, key="doc_id"):
    return {
        row_id: itemgetter(*columns)(row)
        for row_id, row in collect_by_id(df, key).items()
    }


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def hash_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(("query", "table"), ROW_WISE_QUERIES)
def test_preserves_every_edge_case_row(spark, odd_dir, query, table):
    result = query(spark, odd_dir).toArrow()
    key = result.schema.names[0]
    assert sorted(map(str, result[key].to_pylist())) == sorted(
        str(row[key]) for row in read_rows(odd_dir, table)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.embedding_clusters,
        queries.source_divergence,
        *dict(ROW_WISE_QUERIES),
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_edge_case_rows_match_brute_force(spark, odd_dir):
    """One document is too long for the brute-force reference, so it is only included in the row count check."""
    docs = [
        doc
        for doc in read_rows(odd_dir, "documents")
        if len(doc["text"] or "") < 1_000_000
    ]
    items = [
        (item["item_id"], item["text"]) for item in read_rows(odd_dir, "benchmark")
    ]
    encoding = BpeEncoding.from_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))

    def get_first_chunks(spark, input_dir):
        return queries.packed_pieces(spark, input_dir).where("start = 0")

    def make_token_counter(tokenizer):
        return lambda text: len(brute_force.token_ids(text, tokenizer, 0))

    for query, column, reference_fn in [
        (
            queries.host_quality,
            "n_repeat_words",
            lambda text: brute_force.quality_counts(text)[4],
        ),
        (get_first_chunks, "doc_tokens", make_token_counter(queries.BYTE_TOKENIZER)),
        (
            queries.token_file_contents,
            "n_tokens",
            make_token_counter(queries.WORD_TOKENIZER),
        ),
        (
            queries.benchmark_overlap,
            "n_hit",
            lambda text: next(brute_force.contamination([text], items))[1],
        ),
        (
            queries.near_duplicate_groups,
            "n_shingles",
            lambda text: len(brute_force.shingles(text, 3)),
        ),
        (
            queries.byte_pair_round_trip,
            "n_tokens",
            lambda text: len(brute_force.byte_pair_ids(text, encoding)),
        ),
    ]:
        actual = Counter(
            map(tuple, query(spark, odd_dir).select("doc_id", column).collect())
        )
        expected = Counter((doc["doc_id"], reference_fn(doc["text"])) for doc in docs)
        assert actual > expected and actual.total() == len(docs) + 1, column


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(corrupt_labels):
        languages = {
            n: (
                "north"
                if corrupt_labels and hash_fold(n, 4) == 2
                else ("south", "west")[n % 2]
            )
            for n in range(80)
        }
        docs = [
            (
                n,
                random_text(n, 40, ("south", "west")[n % 2]) + " blorg" * (n < 20),
                languages[n],
            )
            for n in languages
        ]
        labels = [
            (n, int((n < 20) != (corrupt_labels and hash_fold(n, 5) == 0)))
            for n in languages
        ]
        input_dir = write_tables(
            spark, tmp_path / str(corrupt_labels), documents=docs, labels=labels
        )
        classifiers = queries.document_languages, queries.toxicity_scores
        return [values(query(spark, input_dir), "score") for query in classifiers]

    assert compute_scores(corrupt_labels=True) == list(
        map(pytest.approx, compute_scores(corrupt_labels=False))
    )


def test_host_quality_matches_brute_force_and_labels(spark, data_dir, docs):
    actual = collect_by_id(queries.host_quality(spark, data_dir))
    for doc in docs:
        row, counts = actual[doc["doc_id"]], brute_force.quality_counts(doc["text"])
        assert (
            itemgetter(
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
            )(row)
            == counts
        )
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row["base_failed"] and row["kept"])
    labeled_rows = [
        (actual[label["doc_id"]], label["quality"])
        for label in read_rows(data_dir, "labels")
    ]
    is_correct = [
        row["kept"] == bool(quality)
        for row, quality in labeled_rows
        if not row["base_failed"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_packed_chunks_cover_every_document_and_fill_every_sequence(
    spark, data_dir, docs
):
    chunks = queries.packed_pieces(spark, data_dir).toArrow().to_pylist()
    chunks_by_doc = groupby(
        sorted(chunks, key=itemgetter("doc_id", "start")), itemgetter("doc_id")
    )
    for doc, (doc_id, doc_chunks) in zip(docs, chunks_by_doc, strict=True):
        ids = brute_force.token_ids(doc["text"], queries.BYTE_TOKENIZER, 0)
        offset = 0
        for chunk in doc_chunks:
            assert (doc_id, chunk["start"], chunk["doc_tokens"]) == (
                doc["doc_id"],
                offset,
                len(ids),
            )
            assert chunk["ids_crc32"] == brute_force.ids_crc32(
                ids[offset : (offset := offset + chunk["length"])]
            )
        assert offset == len(ids)
    global_offsets, lengths = zip(
        *sorted(
            (1024 * chunk["sequence_id"] + chunk["offset"], chunk["length"])
            for chunk in chunks
        )
    )
    assert list(global_offsets) == [0, *accumulate(lengths[:-1])]
    assert all(chunk["offset"] + chunk["length"] <= 1024 for chunk in chunks)


def test_token_files_contain_every_document_in_order(spark, data_dir, docs):
    ids = [
        brute_force.token_ids(doc["text"], queries.WORD_TOKENIZER, 1) for doc in docs
    ]
    expected = zip(
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(brute_force.ids_crc32, ids),
    )
    actual = values(
        queries.token_file_contents(spark, data_dir), "start", "n_tokens", "ids_crc32"
    )
    assert actual == {doc["doc_id"]: row for doc, row in zip(docs, expected)}


def test_benchmark_overlap_matches_brute_force(spark, data_dir, docs):
    items = [
        (item["item_id"], item["text"]) for item in read_rows(data_dir, "benchmark")
    ]
    expected = {
        doc["doc_id"]: (n_words, n_hit, len(item_ids), sha256(item_ids), n_hit > 0)
        for doc, (n_words, n_hit, item_ids) in zip(
            docs, brute_force.contamination((doc["text"] for doc in docs), items)
        )
    }
    result_df = queries.benchmark_overlap(spark, data_dir)
    assert (
        values(result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
        == expected
    )
    assert any(row[-1] for row in expected.values())


def test_language_accuracy_on_held_out_documents(spark, data_dir, docs):
    predictions = collect_by_id(queries.document_languages(spark, data_dir))
    assert all(
        row["held_out"] == (hash_fold(doc_id, 4) == 2)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    is_correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_near_duplicate_groups_match_brute_force(spark, data_dir, docs):
    expected = brute_force.near_duplicate_groups(
        [(doc["doc_id"], doc["text"]) for doc in docs], 3, 85
    )
    assert values(
        queries.near_duplicate_groups(spark, data_dir),
        "n_shingles",
        "component_id",
        "kept",
    ) == {
        doc_id: (n_shingles, root, root == doc_id)
        for doc_id, (n_shingles, root) in expected.items()
    }


def test_toxicity_f1_on_held_out_documents(spark, data_dir):
    # The default dataset holds out only six toxic documents, too few for a reliable F1 score.
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    predictions = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (hash_fold(doc_id, 5) == 0)
        for doc_id, row in predictions.items()
    )
    assert all(
        row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1
        for row in predictions.values()
    )
    labels = [
        label
        for label in read_rows(data_dir, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    outcomes = [
        (label["toxic"], predictions[label["doc_id"]]["predicted"]) for label in labels
    ]
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.85


def test_pii_spans_include_all_strict_matches(spark, data_dir, docs):
    actual = collect_by_id(queries.personal_data_spans(spark, data_dir))
    for doc in docs:
        row, spans = actual[doc["doc_id"]], brute_force.find_strict_pii(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(serialized_spans)
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)


def test_archived_pages_store_duplicate_payloads_as_revisit_records(spark, data_dir):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in read_rows(data_dir, "pages")
    }
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}

    def build_expected_record(page_id, payload):
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        return (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    columns = "payload_bytes", "payload_digest", "record_type", "refers_to"
    actual = values(queries.archived_pages(spark, data_dir), *columns, key="page_id")
    assert actual == {
        page_id: build_expected_record(page_id, payload)
        for page_id, payload in payloads.items()
    }


def test_page_articles_match_article_element_text(spark, data_dir):
    articles = {
        page["page_id"]: brute_force.article_text(page["html"])
        for page in read_rows(data_dir, "pages")
    }
    actual = values(
        queries.page_articles(spark, data_dir), "text", "n_chars", key="page_id"
    )
    assert actual == {page_id: (text, len(text)) for page_id, text in articles.items()}


def test_bpe_ids_match_reference_library_and_round_trip(spark, data_dir, docs):
    encoding = BpeEncoding.from_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
    actual = values(
        queries.byte_pair_round_trip(spark, data_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    for doc in docs:
        ids = brute_force.byte_pair_ids(doc["text"], encoding)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (brute_force.pack_token_ids(ids), doc["text"].encode())
        )
        assert actual[doc["doc_id"]] == (len(ids), *digests)


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.embedding_clusters, "embeddings", queries_sql.EMBEDDING_CLUSTERS_SQL),
        (queries.source_divergence, "documents", queries_sql.SOURCE_DIVERGENCE_SQL),
    ],
    ids=["clusters", "divergence"],
)
def test_query_matches_reference_sql(spark, data_dir, query, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
