"""Bronze with schema inference and evolution: every field a producer adds becomes a column.

Each load is stored with the schema at the time of ingestion and is never rewritten. On read, all
loads are widened to the latest schema.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from watchlake.functions import json_lines, json_schema
from watchlake.functions.columns import prevent_inlining, all_not_null, alias_columns
from watchlake.functions.times import at, utc_now
from watchlake.plans.bronze import BronzeRun
from watchlake.schemas import DOUBLE, BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, build_schema
from watchlake.sources import files, landing
from watchlake.sources.catalog import quoted
from watchlake.sources.tables import LOAD, UNFILED, LoadTable
from watchlake.streaming import runner

log = logging.getLogger(__name__)

METADATA_SCHEMA = build_schema(
    ingestion_run_id=STRING,
    bronze_ingested_at=TIMESTAMP_NTZ,
    source_file=STRING,
    corrupt_record=STRING,
    rescued_line=STRING,
)

_BATCH_TS_COLUMN = "ingestion_batch_ts"
_RESERVED_NAME_PATTERN = re.compile(
    f"(raw_)*({'|'.join([*METADATA_SCHEMA.names, LOAD, UNFILED])}|)"
)
_TYPE_NAMES = {BOOLEAN: "boolean", LONG: "integer", DOUBLE: "number", STRING: "string"}


@dataclass(frozen=True)
class InferredBronze:
    """A bronze table whose schema is inferred from every line of the ingested files.

    JSON objects become structs and lists become arrays; see :mod:`.json_schema` for the types.
    Empty or reserved field names are prefixed with ``raw_``. Lines that are not JSON objects are
    stored in ``corrupt_record``. Lines that may lose data when parsed, such as those with duplicate
    keys or very long numbers, are also preserved in ``rescued_line``.
    """

    spark: SparkSession
    root: str
    max_fields: int = 2_000

    def ingest(self, landing_dir: str) -> BronzeRun:
        """Append unprocessed landing files under a new run ID and ingestion timestamp."""
        run_id = str(uuid.uuid4())
        ingested_at = utc_now()
        row_counts = []
        lineage = {
            "ingestion_run_id": F.lit(run_id),
            "bronze_ingested_at": at(ingested_at),
        }

        def write_batch(batch_df: DataFrame, load_id: int) -> None:
            if not self._table(StructType()).has_load(load_id):
                schema = json_schema.infer(batch_df, self.schema(), self.max_fields)
                files.write_text(self.spark, self._schema_file(load_id), schema.json())
            schema = self._schema_of(load_id)
            row_counts.append(
                self._table(schema).append_once(
                    _parse_lines(batch_df, schema, lineage), load_id
                )
            )

        lines = landing.stream_lines(self.spark, landing_dir)
        runner.start(lines, f"{self.root}/progress", write_batch).awaitTermination()
        run = BronzeRun(run_id, ingested_at, sum(row_counts))
        log.info("%s with the fields %s", run, ", ".join(self.schema().names))
        return run

    def schema(self) -> StructType:
        """Return the schema inferred from all lines ingested so far."""
        load_ids = self._table(StructType()).loads()
        return self._schema_of(load_ids[-1]) if load_ids else StructType()

    def read(self) -> DataFrame:
        """Read all rows in the latest schema, with types widened and missing fields set to null."""
        latest_schema = self.schema()
        dfs = [self._table(latest_schema).read([]).drop(LOAD)]
        for schema, load_ids in groupby(
            self._table(latest_schema).loads(), self._schema_of
        ):
            df = self._table(schema).read(load_ids)
            stored = F.struct(
                *[_stored_column(name).alias(name) for name in schema.names]
            )
            fields = json_schema.widen_value(stored, schema, latest_schema)
            dfs.append(
                df.select(*_columns(fields, latest_schema), *METADATA_SCHEMA.names)
            )
        return reduce(DataFrame.union, dfs)

    def filled_fields(self) -> DataFrame:
        """Count non-null values as ``filled_rows`` per ``source_file``, run and ``field_path``.

        Fields with no values are omitted, and nested paths use dot notation. Corrupt lines are
        counted under a null ``field_path`` and ``field_type``.
        """
        descriptors = [
            F.when(all_not_null("corrupt_record"), _field_descriptor(None, None))
        ]
        for field in self.schema():
            descriptors += _populated_fields(
                _stored_column(field.name), field.dataType, field.name
            )
        populated = F.inline(F.array_distinct(F.array_compact(F.array(*descriptors))))
        exploded = self.read().select("source_file", "ingestion_run_id", populated)
        return exploded.groupBy(exploded.columns).agg(F.count("*").alias("filled_rows"))

    def _table(self, schema: StructType) -> LoadTable:
        types = {
            _stored_name(field.name): json_schema.to_storage_type(field.dataType)
            for field in schema
        }
        partition_col = (
            _BATCH_TS_COLUMN if types.get(_BATCH_TS_COLUMN) == STRING else None
        )
        storage_schema = StructType([*build_schema(**types), *METADATA_SCHEMA])
        return LoadTable(self.spark, f"{self.root}/rows", storage_schema, partition_col)

    def _schema_file(self, load_id: int) -> str:
        return f"{self.root}/schemas/{load_id}.json"

    def _schema_of(self, load_id: int) -> StructType:
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, self._schema_file(load_id)))
        )


def _parse_lines(
    lines: DataFrame, schema: StructType, lineage: dict[str, Column]
) -> DataFrame:
    line, fields = F.col("raw_line"), F.col("fields")
    parsed = json_lines.with_entries(lines, json_lines.numbers_kept).withColumn(
        "fields", prevent_inlining(json_schema.cast_object(F.col("entries"), schema))
    )
    json_cols = line, F.to_json(fields)
    raw_masked, parsed_masked = (
        F.regexp_replace(col, json_lines.JSON_STRING, "_") for col in json_cols
    )
    raw_count, parsed_count = (
        F.regexp_count(x, F.lit(r":\s*+[^n]")) for x in (raw_masked, parsed_masked)
    )
    may_be_lossy = (raw_count != parsed_count) | raw_masked.rlike(r"[\d.]{16}|\d[eE]")
    metadata_cols = {
        "corrupt_record": F.when(fields.isNull(), line),
        "rescued_line": F.when(fields.isNotNull() & may_be_lossy, line),
    }
    return parsed.select(
        *_columns(fields, schema),
        "source_file",
        *alias_columns(lineage | metadata_cols),
    )


def _stored_name(name: str) -> str:
    return f"raw_{name}" if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def _stored_column(name: str) -> Column:
    return F.col(quoted(_stored_name(name)))


def _columns(fields: Column, schema: StructType) -> list[Column]:
    return [fields[name].alias(_stored_name(name)) for name in schema.names]


def _populated_fields(
    value: Column, data_type: DataType, path: str
) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _populated_fields(
                value[field.name], field.dataType, f"{path}.{field.name}"
            )
    else:
        type_name = (
            "array" if isinstance(data_type, ArrayType) else _TYPE_NAMES[data_type]
        )
        yield F.when(value.isNotNull(), _field_descriptor(path, type_name))


def _field_descriptor(path: str | None, type_name: str | None) -> Column:
    cols = {
        "field_path": F.lit(path).cast(STRING),
        "field_type": F.lit(type_name).cast(STRING),
    }
    return F.struct(*alias_columns(cols))
