"""Parity checks between the features the lake and warehouse pipelines build from the same files."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from watchlake.features.daily import USER_DAY_KEY
from watchlake.functions.columns import alias_columns
from watchlake.plans import daily_run, warehouse
from watchlake.schemas import DATE, STRING
from watchlake.sources.lake import Lake
from watchlake.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParityResult:
    """The ``differences`` found, their counts by type, and the number of user-days compared."""

    differences: DataFrame
    counts: dict[str, int]
    compared: int


def check_parity(
    lake: Lake, tables: warehouse.Warehouse, landing_dir: str
) -> ParityResult:
    """Run both pipelines on new files and compare the gold table with the warehouse view."""
    daily_run.run_all(lake, landing_dir)
    parity = compare_features(lake.gold.read(), warehouse.run_all(tables, landing_dir))
    log.info("Compared %d rows; differences: %s", parity.compared, parity.counts)
    return parity


def compare_features(gold: DataFrame, warehouse_view: DataFrame) -> ParityResult:
    """Report one difference per user-day missing from either side and per mismatched feature."""
    feature_cols = warehouse_view.drop(*USER_DAY_KEY).columns
    left, right = F.col("lake"), F.col("warehouse")

    def pack_features(df: DataFrame, name: str) -> DataFrame:
        event_date = F.col("event_date").cast(DATE)
        return df.select("user_id", event_date, F.struct(*feature_cols).alias(name))

    paired = (
        pack_features(gold, "lake")
        .unionByName(
            pack_features(warehouse_view, "warehouse"), allowMissingColumns=True
        )
        .groupBy(*USER_DAY_KEY)
        .agg(*[F.any_value(name, True).alias(name) for name in ("lake", "warehouse")])
    )
    feature_diffs = [
        F.when(
            ~left[name].eqNullSafe(right[name]),
            _build_diff_struct(name, left[name], right[name]),
        )
        for name in feature_cols
    ]
    row_diffs = (
        F.when(right.isNull(), F.array(_build_diff_struct("only_in_lake")))
        .when(left.isNull(), F.array(_build_diff_struct("only_in_warehouse")))
        .otherwise(F.array_compact(F.array(*feature_diffs)))
    )
    observation = Observation()
    observed = paired.observe(observation, F.count("*").alias("rows"))
    differences = materialize(observed.select(*USER_DAY_KEY, F.inline(row_diffs)))
    counts = dict(differences.groupBy("difference").count().collect())
    return ParityResult(differences, counts, observation.get.get("rows", 0))


def _build_diff_struct(
    name: str, left: Column | None = None, right: Column | None = None
) -> Column:
    values = {"difference": name, "lake_value": left, "warehouse_value": right}
    return F.struct(
        *alias_columns(
            {column: F.lit(value).cast(STRING) for column, value in values.items()}
        )
    )
