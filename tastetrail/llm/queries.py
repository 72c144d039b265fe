"""Queries that run the corpus operators, with their production settings, on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.llm import capture_index, language, packing, quality, warc
from tastetrail.llm.learned_index import build_index
from tastetrail.llm.licenses import scan_licenses
from tastetrail.llm.mixing import plan_mixture
from tastetrail.llm.near_duplicates import cluster_near_duplicates
from tastetrail.llm.tables import fold, read_corpus_table
from tastetrail.llm.tokenizing import Vocabulary
from tastetrail.llm.vector_duplicates import find_duplicate_vectors
from tastetrail.workspace import resolve_job_folder, materialize_as_parquet

QUERY_EVERY, NEAREST = 20, 20


def is_quality_holdout() -> Column:
    """Return a predicate for the fifth of the documents whose quality labels are held out for evaluation."""
    return fold(5).eqNullSafe(0)


def is_language_holdout() -> Column:
    """Return a predicate for the third of the documents whose language labels are held out for evaluation."""
    return fold(3).eqNullSafe(1)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled good and not held out. Negative labels are never used."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~is_quality_holdout()).select(
        "doc_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's text quality with a model trained on the trusted documents and the unlabelled corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_documents(docs, trusted_documents(spark, data_dir))
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the document to keep in each cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a data mixture whose source weights cycle through 5, 2, 1."""
    return plan_mixture(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    ).usage()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product matches of each one whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEAREST
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions and highest detection confidence."""

    def build_labels_expr(detections_col: str) -> str:
        return f"array_join(array_sort(array_distinct({detections_col}.label)), ',')"

    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(detections, found -> found.protected)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{build_labels_expr('base')} AS base_labels",
        f"{build_labels_expr('detections')} AS labels",
        "coalesce(array_max(detections.confidence), 0D) AS score",
    )


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and merge the records into ordered capture histories."""
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        resolve_job_folder(spark, "warc", output_dir),
    )
    records = materialize_as_parquet(warc.read_records(archives, with_payloads=False))
    histories = capture_index.add_capture_history(
        capture_index.merge_index(warc.resolve_revisits(records))
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return histories.select(
        *record_cols, "url_key", "timestamp", "position", "capture_number", "n_captures"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label links (cosine similarity >= 0.98), connected component and keep flag."""
    return find_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, Vocabulary.load(tokenizer_file, specials_as_text=False)
    )
    checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksums, packing.compute_group_count(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and span count, training on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_language_holdout()))
    )
    return predictions.select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("spans").alias("n_spans"),
    )
