"""From raw documents to packed training sequences, in five stages of ``tastetrail.llm``.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
the input schema. Null text is treated as empty, so the first stage filters it out. Long texts are scored without
truncation. Nulls in other columns and extra columns of any name pass through. Duplicate rows are treated identically
until near-deduplication keeps one of them, and empty input produces empty output.

Run it as ``python corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.llm import language, mixing, near_duplicates, packing, quality
from tastetrail.llm.queries import is_language_holdout, trusted_documents
from tastetrail.llm.tables import read_corpus_table, list_table_files
from tastetrail.llm.tokenizing import Vocabulary
from tastetrail.session import build_session
from tastetrail.sources.models import fingerprint
from tastetrail.sources.versions import (
    require_latest_version,
    find_latest_version,
    publish,
)
from tastetrail.workspace import resolve_job_folder, temporary_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as a language found in ``lang``."""
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs.filter(~is_language_holdout()))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the trusted set. Keep all if none is trusted."""
    features_df = quality.extract_document_features(
        docs, trusted_documents(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, quality.fit_quality_model(features_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the lowest-id row of each group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, following the schedule for the target source weights."""
    return mixing.plan_mixture(docs).unordered_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, returning each chunk's token ids and position in a packed sequence."""
    chunks_df = packing.chunk_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packing.pack_pieces(chunks_df, packing.compute_group_count(docs))


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, checkpointing each result to ``output_dir`` as Parquet.

    A stage is skipped if its published result came from the same input, so an interrupted run resumes after its last
    completed stage and changed input files trigger a full rerun. Temporary tables are dropped after each stage.
    """
    job_dir = resolve_job_folder(spark, "pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_version = fingerprint(
        list_table_files(spark, sf_dir, ["documents", "labels"])
    )
    for name, stage in STAGES:
        version = find_latest_version(spark, f"{job_dir}/{name}")
        if version is None or version.notes.get("origin") != input_version:
            with temporary_tables():
                publish(
                    stage(spark, docs, sf_dir),
                    name,
                    f"{job_dir}/{name}",
                    origin=input_version,
                )
            version = require_latest_version(spark, f"{job_dir}/{name}")
        docs = version.table(name)
        input_version = version.path
    return docs


def main() -> None:
    """Run the pipeline and print the sequence and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the result of every stage")
    args = parser.parse_args()
    packed_df = run(build_session("corpus-pipeline"), args.tables, args.output)
    packed_df.selectExpr(
        "count_if(offset = 0) AS sequences", "sum(length) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
