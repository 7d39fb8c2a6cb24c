"""Queries that run each corpus operator on a full table in a data directory and summarize the result.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``toxic``), ``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and
``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.checkpoints import new_scratch_path
from mastline.llm.byte_pairs import BpeEncoding, decode_documents, encode_documents
from mastline.llm.clustering import cluster_embeddings
from mastline.llm.decontamination import build_index, measure_contamination
from mastline.llm.divergence import audit_sources
from mastline.llm.host_quality import apply_quality_rules
from mastline.llm.language_id import fit_language_model, identify_languages
from mastline.llm.main_text import extract_main_text
from mastline.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from mastline.llm.packing import pack_sequences, unpack_sequences
from mastline.llm.personal_data import find_personal_data
from mastline.llm.tables import in_fold
from mastline.llm.token_files import read_token_files, write_token_files
from mastline.llm.tokenizing import resolve_tokenizer_path
from mastline.llm.toxicity import fit_toxicity_model, score_toxicity
from mastline.llm.warc import read_archives, resolve_revisits, write_archives
from mastline.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality metrics and document and host filter flags. ``base_failed`` means too short or too repetitive."""
    quality_df = apply_quality_rules(read_corpus_table(spark, sf_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = (F.col("too_short") | F.col("repetitive")).alias("base_failed")
    return quality_df.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and token id checksum."""
    sequences = pack_sequences(
        read_corpus_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return unpack_sequences(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, sf_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    index = build_index(read_corpus_table(spark, sf_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% Jaccard similarity on three-word shingles."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return find_near_duplicates(
        docs, SimilaritySettings(shingle_words=3, min_jaccard_pct=85)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the 20% marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(0, 5)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_corpus_table(spark, sf_dir, "labels").where(~held_out)
        ),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of those marked ``certain``."""
    certain_findings = F.filter("findings", lambda finding: finding["certain"])

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(certain_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_personal_data(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_kind, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read them back and resolve revisit records."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, sf_dir, "pages"), output_dir)
    records = resolve_revisits(read_archives(spark, output_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    articles = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with a BPE ranks file, returning digests of the token ids and decoded bytes."""
    encoding = BpeEncoding.from_file(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    decoded = decode_documents(
        encode_documents(read_corpus_table(spark, sf_dir, "documents"), encoding),
        encoding,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means (k=16, three iterations) on valid embeddings and return assignments, distances and inertia."""
    clustering = cluster_embeddings(read_corpus_table(spark, sf_dir, "embeddings"))
    digest = F.sha2(
        F.concat_ws(",", F.col("centroid").cast("array<string>")), 256
    ).alias("centroid_sha256")
    clusters = clustering.clusters.select(
        "cluster", "cluster_inertia", "inertia", digest
    )
    members = clustering.members.join(F.broadcast(clusters), "cluster")
    return members.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise source divergence and each source's ten most overrepresented terms, per language."""
    return audit_sources(read_corpus_table(spark, sf_dir, "documents"))
