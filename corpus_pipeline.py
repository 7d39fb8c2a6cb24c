"""Build packed training sequences from a table of documents.

Each stage consumes the output of the previous one. Stage outputs are written as Parquet to shared
storage and read back, so losing an executor recomputes at most part of one stage. With
``--work-folder`` they are stored in that folder, and an interrupted run resumes after the last completed stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline import files
from mastline.checkpoints import new_scratch_path
from mastline.errors import InputError
from mastline.llm.decontamination import drop_contaminated
from mastline.llm.language_id import fit_language_model, filter_identified_documents
from mastline.llm.near_duplicates import drop_near_duplicates
from mastline.llm.packing import pack_sequences
from mastline.llm.personal_data import redact_personal_data
from mastline.llm.queries import BYTE_TOKENIZER, read_corpus_table
from mastline.llm.tables import stored
from mastline.llm.tokenizing import resolve_tokenizer_path
from mastline.session import get_session


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents whose language is ambiguous or unknown.

    Texts that are null or contain no letters are also dropped. Duplicate rows are kept or dropped together.
    If no row has a language label, all rows are kept. Empty input produces empty output.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by 80% overlap of five-word shingles.

    Null and blank texts are kept, and rows that share an id are deduplicated. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ten-word n-gram from a ``benchmark`` item, or an entire shorter item.

    Null texts are kept, and rows that share an id are kept or dropped together. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for non-null texts. No rows are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences with boundary metadata. A null text yields only the EOS token."""
    return pack_sequences(docs, resolve_tokenizer_path(BYTE_TOKENIZER)).withColumn(
        "doc_ids", F.col("boundaries.doc_id")
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequences (none for an empty table)."""
    return run_resumable_pipeline(spark, sf_dir, new_scratch_path(spark, "pipeline"))


def run_resumable_pipeline(
    spark: SparkSession, sf_dir: str, work_folder: str
) -> DataFrame:
    """Like :func:`run_pipeline`, but persist stage outputs in a shared folder so that a later attempt can resume.

    Each completed stage writes a ``<name>.json`` manifest with its table name and row count to the work folder,
    and is skipped on later attempts. The tables must therefore not change between attempts. Every attempt writes
    to a new table, so partial output from a failed attempt is never read.
    """
    source_path = files.qualify_path(spark, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        manifest_path = f"{work_folder}/{stage_name}.json"
        if not files.exists(spark, manifest_path):
            table_name = f"{stage_name}-{uuid.uuid4().hex}"
            row_count = stored(
                stage(spark, docs, sf_dir), f"{work_folder}/{table_name}"
            ).count()
            files.write_json(
                spark,
                manifest_path,
                {"source": source_path, "table": table_name, "rows": row_count},
            )
        manifest = files.read_json(spark, manifest_path)
        if manifest["source"] != source_path:
            raise InputError(
                f"{work_folder} holds the stages of {manifest['source']}, not of {source_path}"
            )
        docs = spark.read.parquet(f"{work_folder}/{manifest['table']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_folder", help="a new folder for the sequences")
    parser.add_argument(
        "--work-folder", help="a shared folder for the stages; give it again to resume"
    )
    arguments = parser.parse_args()
    session = get_session("corpus pipeline")
    stage_folder = arguments.work_folder or new_scratch_path(session, "pipeline")
    stored(
        run_resumable_pipeline(session, arguments.data_folder, stage_folder),
        arguments.output_folder,
    )
