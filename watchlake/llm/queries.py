"""Queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm import (
    contamination,
    jaccard,
    labelers,
    language,
    mixing,
    neighbours,
    passages,
    personal_data,
    secrets,
    toxicity,
    warc,
)
from watchlake.llm.spans import build_span_report
from watchlake.sources.inputs import get_table_path
from watchlake.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_COPIES = 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles) and count links."""
    return jaccard.find_groups_with_link_counts(
        read_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    cleaned = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.withColumn("source_doc_ids", F.array_distinct("passages.source_id"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the credentials in every document."""
    docs = read_table(spark, data_dir, "documents")
    spans = secrets.find_secrets(docs)
    return build_span_report(
        docs, spans, secrets.KINDS, secrets.PATTERN_KINDS, by_kind=False
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search_neighbours(
        vectors, F.col("vec_id") % 20 == 0, 20
    ).neighbours


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 13-gram overlap with the benchmark items."""
    report = contamination.contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data (PII) spans in every document."""
    docs = read_table(spark, data_dir, "documents")
    spans = personal_data.find_personal_data(docs)
    return build_span_report(
        docs,
        spans,
        list(labelers.ENTITY_TYPES),
        labelers.HIGH_CONFIDENCE_TYPES,
        by_kind=True,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files in shared scratch storage and resolve revisits."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the production mix."""
    plan = production_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    lexicon = toxicity.fit_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, lexicon)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


QUERIES = (
    near_duplicate_groups,
    repeated_passages,
    secret_scan,
    document_languages,
    embedding_neighbours,
    benchmark_contamination,
    personal_data_scan,
    archived_pages,
    source_mix,
    toxicity_scores,
)


def production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with at most two copies of each document."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_SCALE, MIX_MAX_COPIES)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
