"""Report and redact sensitive text spans: rows of ``doc_id``, ``kind``, ``start`` and ``end``.

Offsets are zero-based code point indices, and ``end`` is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.llm.documents import drop_null_ids, unique_column_name


def build_span_report(
    docs: DataFrame,
    spans: DataFrame,
    kinds: Sequence[str],
    base_kinds: Sequence[str],
    by_kind: bool,
) -> DataFrame:
    """Report ``n_<kind>`` for each of ``base_kinds``, ``base_sha256`` and ``spans`` per document.

    ``spans`` is a comma-separated list of ``kind:start:end``, sorted by start and then by position
    in ``kinds``; ``by_kind`` sorts by kind first. ``base_sha256`` hashes the same list restricted
    to ``base_kinds``.
    """
    rank = F.array_position(F.lit(list(kinds)), F.col("kind")).alias("rank")
    sort_keys = [rank, "start"] if by_kind else ["start", rank]
    span = F.struct(*sort_keys, F.concat_ws(":", "kind", "start", "end").alias("label"))

    def format_spans(selected_kinds: Sequence[str]) -> Column:
        selected_spans = F.collect_list(
            F.when(F.col("kind").isin(*selected_kinds), span)
        )
        return F.array_join(F.sort_array(selected_spans)["label"], ",")

    summary = spans.groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in base_kinds],
        format_spans(base_kinds).alias("base"),
        format_spans(kinds).alias("spans"),
    )
    doc_ids = drop_null_ids(docs).select(F.col("doc_id").cast("long"))
    return doc_ids.join(summary, "doc_id", "left").select(
        "doc_id",
        *[F.zeroifnull(kind).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def redact(docs: DataFrame, spans: DataFrame, placeholder: str) -> DataFrame:
    """Replace spans in ``text`` with ``placeholder``, merging overlapping or adjacent spans.

    Other columns and texts without spans, including null texts, are unchanged.
    """
    segments_col = unique_column_name(docs, "kept")
    segments = _uncovered_segments(spans).toDF("doc_id", segments_col)
    substrings = F.transform(
        segments_col,
        lambda segment: F.substr("text", segment["start"] + 1, segment["length"]),
    )
    redacted_text = F.coalesce(F.array_join(substrings, placeholder), "text")
    joined = drop_null_ids(docs).join(segments, "doc_id", "left")
    return joined.withColumn("text", redacted_text).to(docs.schema)


def _uncovered_segments(spans: DataFrame) -> DataFrame:
    """Return the ordered segments before, between and after each document's spans."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_start = F.zeroifnull("reached")
    gap = F.struct(
        gap_start.alias("start"), (F.col("start") - gap_start).alias("length")
    )
    is_new_interval = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    tail = F.struct(F.max("end").alias("start"), F.lit(2**31 - 1).alias("length"))
    return (
        spans.withColumn("reached", prev_max_end)
        .groupBy("doc_id")
        .agg(
            F.array_append(
                F.sort_array(F.collect_list(F.when(is_new_interval, gap))), tail
            )
        )
    )
