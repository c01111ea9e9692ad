"""Migrate the bronze, silver and gold layers from directories to typed catalog tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchlake.features.daily import user_features
from watchlake.functions.columns import decimal_sum
from watchlake.plans.views import create_masked_view
from watchlake.schemas import BRONZE, GOLD, SILVER
from watchlake.sources import catalog
from watchlake.sources.tables import rebalanced

_TABLES = {"bronze": "events", "silver": "events", "gold": "user_features"}
_BATCH_TS_COLUMN = "ingestion_batch_ts"


def register_layers(
    bronze: DataFrame, silver: DataFrame, root: str, prefix: str = ""
) -> None:
    """Fill ``bronze.events``, ``silver.events`` and ``gold.user_features``, replacing their rows.

    Whatever is missing is created below ``root``, as is the view ``gold.user_features_masked``.
    ``prefix`` goes in front of each namespace's name.
    """
    spark = silver.sparkSession
    for layer, schema, df in (("bronze", BRONZE, bronze), ("silver", SILVER, silver)):
        table_name = _create_table(
            spark, root, prefix, layer, schema, f"CLUSTER BY ({_BATCH_TS_COLUMN})"
        )
        _overwrite_table(
            table_name,
            rebalanced(df, _BATCH_TS_COLUMN).sortWithinPartitions(_BATCH_TS_COLUMN),
        )
    table_name = _create_table(
        spark, root, prefix, "gold", GOLD, "PARTITIONED BY (event_date)"
    )
    features = user_features(spark.table(_name(prefix, "silver")))
    _overwrite_table(table_name, rebalanced(features, "event_date"))
    create_masked_view(
        spark, catalog.quoted(f"{prefix}gold", "user_features_masked"), table_name
    )


def layer_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return each registered table's row count, user count and watch time for reconciliation."""

    def compute_totals(layer: str) -> DataFrame:
        seconds_col = "total_watch_seconds" if layer == "gold" else "watch_seconds"
        return spark.table(_name(prefix, layer)).agg(
            F.lit(layer).alias("layer"),
            F.lit(_TABLES[layer]).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.zeroifnull(decimal_sum(seconds_col))
            .try_cast("long")
            .alias("watch_seconds"),
        )

    return reduce(DataFrame.union, map(compute_totals, _TABLES))


def _name(prefix: str, layer: str) -> str:
    return catalog.quoted(prefix + layer, _TABLES[layer])


def _create_table(
    spark: SparkSession,
    root: str,
    prefix: str,
    layer: str,
    schema: StructType,
    layout_clause: str,
) -> str:
    table_name = _name(prefix, layer)
    catalog.create_namespace(spark, prefix + layer, f"{root}/{layer}")
    catalog.create_table(
        spark, table_name, schema, f"{root}/{layer}/{_TABLES[layer]}", layout_clause
    )
    return table_name


def _overwrite_table(table_name: str, df: DataFrame) -> None:
    df.select(*df.sparkSession.table(table_name).columns).write.insertInto(
        table_name, overwrite=True
    )
