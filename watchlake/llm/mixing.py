"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document first gets the whole number of copies guaranteed by its source's target. The
remaining word budget is filled by sampling without replacement, with inclusion probabilities
proportional to a size measure: documents are selected in order of their random odds divided by
their inclusion odds. Targets are word counts, so the sample size is fixed in words, not documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.llm.documents import drop_null_ids, texts, unique_column_name
from watchlake.llm.sampling import uniform_draw
from watchlake.operators.lookups import lookup_table
from watchlake.operators.matching import skew_safe_join
from watchlake.operators.ranking import first_per_group, with_global_index
from watchlake.operators.running import BlockedOrder
from watchlake.sources.scratch import materialize, materialize_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, in code point order with nulls last."""
    sources = drop_null_ids(docs).select("source").distinct()
    ranked = with_global_index(sources, [F.asc_nulls_last("source")], "rank")
    weight = F.lit([float(value) for value in weight_cycle])[
        (F.col("rank") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float,
    max_copies: int,
    size_power: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each ``doc_id`` with ``size``, ``source``, ``source_size``, ``target`` and ``copies``.

    Sizes count words split on ASCII whitespace. A budget of ``scale`` times the total word count is
    allocated to sources by ``weight``. ``weights`` must have one row per ``source``; null is a valid
    source, and unlisted sources have zero weight. Targets are capped at ``max_copies`` times the
    source size, with the excess redistributed to other sources. Each source's sampled word count
    differs from its target by at most half the size of its longest document.

    The size measure is the word count raised to ``size_power``; 0 samples uniformly within a source.
    Documents with no words get only the guaranteed copies, or none if their source has no words.
    Random draws depend only on ``seed`` and the document ID, so results are reproducible.
    """
    size = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = materialize(texts(docs, "source").select("doc_id", "source", size))
    doc_sizes = doc_sizes.withColumn(
        "measure", F.pow("size", size_power) * F.sign("size")
    )
    # Integer sums are order-independent, which keeps the ranks deterministic across runs.
    moment = F.ceil(F.col("measure") * F.col("size")).cast("decimal(28)")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(moment).cast("double").alias("moment"),
        F.count("*").alias("documents"),
    )
    weighted_sources = skew_safe_join(
        sources, weights.select("source", "weight"), ["source"], "left"
    )
    targets = lookup_table(
        _with_targets(weighted_sources.fillna(0, "weight"), scale, max_copies)
    )
    sampled = _sample_copies(
        skew_safe_join(doc_sizes, targets, ["source"], "inner"), seed
    )
    return sampled.select("doc_id", "size", "source", "source_size", "target", "copies")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents per ``plan``, numbered from 1 in ``copy`` (``copy_`` on a name collision).

    Rows with the same ``doc_id`` are deduplicated and their planned copy counts are summed.
    """
    copy_counts = plan.groupBy("doc_id").agg(
        F.sum("copies").cast("int").alias("copies")
    )
    packed = drop_null_ids(docs).select("doc_id", F.struct("*").alias("row"))
    deduplicated = first_per_group(
        packed, ["doc_id"], [F.xxhash64("row.text", "row.source")]
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies")).alias(
        unique_column_name(docs, "copy")
    )
    return deduplicated.join(copy_counts.filter(F.col("copies") > 0), "doc_id").select(
        "row.*", copy_number
    )


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add ``target``, iteratively redistributing excess budget from capped to uncapped sources."""
    sources, metrics = materialize_with_metrics(
        sources, words=F.zeroifnull(F.sum("source_size"))
    )
    limit = F.col("source_size") * max_copies
    weight = F.col("weight").cast("decimal(38, 18)")
    words_per_weight = 0.0
    while True:
        is_capped = limit <= words_per_weight * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, limit))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (scale * metrics["words"] - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(limit, words_per_weight * F.col("weight"))
            )
        words_per_weight = next_estimate


def _sample_copies(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``, partitioning the running sum by rank so no task sorts an entire source."""
    guaranteed_copies = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
    remaining_words = F.col("target") - F.col("certain") * F.col("source_size")
    inclusion_prob = F.zeroifnull(
        F.try_divide(F.col("rest") * F.col("measure"), "moment")
    )
    ranked = (
        docs.withColumn("certain", guaranteed_copies)
        .withColumn("rest", remaining_words)
        .withColumns(
            {"inclusion": inclusion_prob, "draw": uniform_draw("doc_id", F.lit(seed))}
        )
        .withColumns({"rank": _pareto_rank(), "group": F.to_json(F.array("source"))})
    )
    block = F.floor(F.col("rank") * F.sqrt("documents"))
    rank_order = BlockedOrder(["group"], ["rank", "doc_id", "size"], block)
    running_totals = rank_order.sum_before(materialize(ranked), before=F.col("size"))
    is_sampled = (F.col("inclusion") > 0) & (
        F.col("before") + F.col("size") / 2 <= F.col("rest")
    )
    return running_totals.withColumn(
        "copies", F.col("certain") + is_sampled.cast("long")
    )


def _pareto_rank() -> Column:
    """Return the random-to-inclusion odds ratio, mapped monotonically to be near uniform on [0, 1].

    Documents with guaranteed inclusion get a negative rank. Those that cannot be sampled, because
    they have no words or their source has no remaining budget, get a uniform random rank.
    """
    draw = F.col("draw")
    inclusion_prob = F.col("inclusion")
    odds_ratio = draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob
    baseline_ratio = (F.col("source_size") - F.col("rest")) / F.col("rest")
    return (
        F.when(inclusion_prob >= 1, draw - 1)
        .when(inclusion_prob > 0, odds_ratio / (odds_ratio + baseline_ratio))
        .otherwise(draw)
    )
