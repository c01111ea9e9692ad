"""Approximate audience metrics from sketches whose size is bounded regardless of event volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.features.daily import USER_DAY_KEY
from watchlake.functions.columns import all_not_null, alias_columns, sum_columns
from watchlake.functions.events import event_date
from watchlake.functions.times import week_start

QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers: at most 8 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Top-level capacity (k) of the KLL sketch. Keeps the rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4000
# Enough counters to keep a frequent item's count error below 0.05% of the total row count.
_MAX_ITEMS_TRACKED = 10_000
_MERGE_GROUPS = 1000


def build_viewer_sketches(silver_df: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of ``viewers`` for each title and day."""
    # Hash the ID first because the sketch ignores empty strings.
    viewer_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K)
    return (
        silver_df.filter(all_not_null("user_id", "content_id", "event_ts"))
        .groupBy("content_id", event_date())
        .agg(viewer_sketch.alias("viewers"))
    )


def estimate_title_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate each title's distinct viewers per week and for all time (null ``week_start``)."""
    grouping_sets = [["content_id", "week_start"], ["content_id"]]
    return (
        sketches_df.withColumn("week_start", week_start("event_date"))
        .groupingSets(grouping_sets, "content_id", "week_start")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"),
        )
    )


def estimate_watch_time_quantiles(daily_df: DataFrame) -> DataFrame:
    """Estimate quantiles of users' daily watch time per date and overall (null ``event_date``)."""
    valid_df = daily_df.filter(all_not_null(*USER_DAY_KEY, "total_watch_seconds"))
    # The KLL sketch preserves 64-bit values, whereas ``percentile_approx`` rounds them to doubles.
    sketch = F.kll_sketch_agg_bigint("total_watch_seconds", _QUANTILE_SKETCH_SIZE)
    value_count = F.count("*")
    estimates = {
        name: F.when(
            value_count > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank))
        )
        for name, rank in QUANTILES.items()
    }
    measures = alias_columns({"value_count": value_count, **estimates})
    by_date_df = valid_df.groupBy("event_date").agg(*measures)
    return by_date_df.unionByName(valid_df.agg(*measures), allowMissingColumns=True)


def find_heavy_hitters(
    df: DataFrame,
    columns: tuple[str, ...] = ("user_id", "content_id"),
    min_share: float = 0.004,
) -> DataFrame:
    """Find each column's values with an estimated frequency of at least ``min_share``, in one pass.

    Each scan task builds a partial sketch. These are merged in two stages because a large table
    produces too many for a single task.
    """
    top_k = math.ceil(1 / min_share) + 1
    max_items = max(_MAX_ITEMS_TRACKED, top_k)
    sketches = {
        name: F.expr(f"approx_top_k_accumulate({name}, {max_items})")
        for name in columns
    }
    merged_sketches = {
        name: F.expr(f"approx_top_k_combine({name}, {max_items})") for name in columns
    }
    frequent_items = {
        name: F.expr(f"approx_top_k_estimate({name}, {top_k})") for name in columns
    }
    return (
        df.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(F.count("*").alias("total_rows"), *alias_columns(sketches))
        # Group by a constant so empty input yields no rows; merging zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(*sum_columns("total_rows"), *alias_columns(merged_sketches))
        .withColumns(frequent_items)
        .unpivot("total_rows", list(columns), "key_name", "frequent")
        .select(
            "key_name",
            F.inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            all_not_null("key_value")
            & (F.col("approx_rows") >= F.col("total_rows") * min_share)
        )
    )
