"""Infer and widen a schema from JSON lines, and parse values with it inside the JVM.

Field names are ASCII lower-cased, and duplicate keys resolve to the last value. A field is boolean,
integer, array or object if all its values are, double if all are numeric, and string otherwise.
"""

import json
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NullType, StructType

from watchlake.functions import json_lines
from watchlake.functions.json_lines import STRING_TAG, ascii_lower, last_value
from watchlake.schemas import DOUBLE, BOOLEAN, LONG, STRING, build_schema
from watchlake.sources.scratch import materialize

# The field path to a value; ``None`` denotes an array element.
Path = tuple[str | None, ...]

_JSON_TO_SPARK_TYPES = {
    "boolean": BOOLEAN,
    "integer": LONG,
    "decimal": DOUBLE,
    "string": STRING,
    "array": ArrayType(NullType()),
    "object": StructType(),
}
_NESTED_TYPES = ("array", "object")
# Arrays and objects nested beyond this depth are kept as JSON strings.
_MAX_DEPTH = 12


def infer(lines: DataFrame, schema: StructType, max_fields: int) -> StructType:
    """Widen ``schema`` to fit every ``raw_line``, one nesting level at a time.

    The schema is capped at ``max_fields``, keeping the most frequent fields. Otherwise, a producer
    that uses ids as keys would make it as large as the data.
    """
    objects = json_lines.with_entries(lines, json_lines.tagged)
    values = _explode_members(
        objects.withColumn("path", F.array().cast(ArrayType(STRING)))
    )
    for depth in range(1, _MAX_DEPTH + 1):
        type_counts = materialize(_count_types_by_path(values, depth == _MAX_DEPTH))
        path_types = _select_most_common_paths(type_counts, schema, max_fields)
        schema = reduce(
            widen,
            (
                _nest_type_at_path(path, _JSON_TO_SPARK_TYPES[json_type])
                for path, json_type in path_types
            ),
            schema,
        )
        if not any(json_type in _NESTED_TYPES for _, json_type in path_types):
            break
        nested_objects = type_counts.filter(F.col("kind") == "object")
        array_elements = type_counts.filter(F.col("kind") == "array").select(
            F.array_append("path", F.lit(None).cast(STRING)),
            F.explode(json_lines.items("nested")),
        )
        values = _explode_members(
            nested_objects.withColumn("entries", json_lines.entries("nested"))
        ).union(array_elements)
    return schema


def widen(one: DataType, other: DataType) -> DataType:
    """Return the narrowest type that can represent values of both types."""
    if NullType() in (one, other) or one == other:
        return other if one == NullType() else one
    if isinstance(one, StructType) and isinstance(other, StructType):
        fields = _fields(one)
        for name, field_type in _fields(other).items():
            fields[name] = widen(fields.get(name, NullType()), field_type)
        return build_schema(**dict(sorted(fields.items())))
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(widen(one.elementType, other.elementType))
    return DOUBLE if {one, other} == {LONG, DOUBLE} else STRING


def to_storage_type(data_type: DataType) -> DataType:
    """Return a Parquet-compatible type, replacing the unsupported empty struct and null types."""
    if isinstance(data_type, StructType):
        fields = {
            name: to_storage_type(field_type)
            for name, field_type in _fields(data_type).items()
        }
        return build_schema(**fields) if fields else MapType(STRING, STRING)
    if isinstance(data_type, ArrayType):
        return ArrayType(to_storage_type(data_type.elementType))
    return STRING if data_type == NullType() else data_type


def cast_object(json_entries: Column, schema: StructType) -> Column:
    """Cast a line's entries, parsed with numbers preserved, to ``to_storage_type(schema)``."""
    if not schema.fields:
        return F.when(
            json_entries.isNotNull(), F.create_map().cast(to_storage_type(schema))
        )

    def build_struct(entries: Column, names: Column) -> Column:
        fields = _fields(schema).items()
        values = [
            _cast_value(last_value(entries, names, name), field_type).alias(name)
            for name, field_type in fields
        ]
        return F.when(entries.isNotNull(), F.struct(*values))

    def cast_entries(entries: Column) -> Column:
        names = F.reverse(F.transform(F.map_keys(entries), ascii_lower))
        return _bind_once(
            names, lambda reversed_names: build_struct(entries, reversed_names)
        )

    return _bind_once(json_entries, cast_entries)


def widen_value(value: Column, old_type: DataType, new_type: DataType) -> Column:
    """Convert a value from the storage type of ``old_type`` to that of the wider ``new_type``."""
    if old_type == new_type:
        return value
    if old_type == NullType():
        return F.lit(None).cast(to_storage_type(new_type))
    if isinstance(new_type, StructType):
        old_fields = _fields(old_type)
        fields = [
            widen_value(
                value[name], old_fields.get(name, NullType()), field_type
            ).alias(name)
            for name, field_type in _fields(new_type).items()
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(new_type, ArrayType):
        return F.transform(
            value,
            lambda item: widen_value(item, old_type.elementType, new_type.elementType),
        )
    return (
        F.to_json(value)
        if isinstance(old_type, StructType | ArrayType)
        else value.cast(new_type)
    )


def _cast_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return cast_object(json_lines.entries(text), data_type)
    if isinstance(data_type, ArrayType):
        return F.transform(
            json_lines.items(text),
            lambda item: _cast_value(item, data_type.elementType),
        )
    return json_lines.restore_numbers(text).cast(to_storage_type(data_type))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _fields(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _explode_members(objects: DataFrame) -> DataFrame:
    """Explode the tagged ``entries`` into one row per key, with its ``path`` and last ``value``."""
    names = F.reverse(F.transform(F.map_keys("entries"), ascii_lower))
    exploded = objects.select("path", names.alias("names"), "entries").select(
        "path", "names", F.posexplode("entries")
    )
    name = F.get("names", F.size("names") - 1 - F.col("pos"))
    is_last = F.col("pos") == F.size("names") - F.array_position("names", name)
    path = F.array_append("path", F.substr(name, F.lit(len(STRING_TAG) + 1)))
    return exploded.filter(is_last).select(path.alias("path"), "value")


def _count_types_by_path(values: DataFrame, is_max_depth: bool) -> DataFrame:
    """Count values by ``path`` and JSON type (``kind``), retaining ``nested`` values."""
    value = F.col("value")
    detected_type = F.col("found")
    is_nested = detected_type.isin(*_NESTED_TYPES)
    json_type = (
        F.when((detected_type == "integer") & value.try_cast(LONG).isNull(), "decimal")
        .when(is_nested & F.lit(is_max_depth), "string")
        .otherwise(detected_type)
    )
    return (
        values.filter(value.isNotNull())
        .withColumn("found", json_lines.tagged_type(value))
        .groupBy(
            "path", json_type.alias("kind"), F.when(is_nested, value).alias("nested")
        )
        .count()
    )


def _select_most_common_paths(
    type_counts: DataFrame, schema: StructType, max_fields: int
) -> list[tuple[Path, str]]:
    """Return one level's (path, JSON type) pairs for known paths and the top new paths that fit."""
    known_paths = set(_iter_paths(schema))
    known_paths_array = F.from_json(
        F.lit(json.dumps([(), *known_paths])), "array<array<string>>"
    )
    is_known = F.array_contains(known_paths_array, F.col("path"))
    candidates = (
        type_counts.groupBy("path")
        .agg(F.collect_set("kind").alias("kinds"), F.sum("count").alias("count"))
        .filter(
            F.array_contains(known_paths_array, F.slice("path", 1, F.size("path") - 1))
        )
        .orderBy(is_known.desc(), F.desc("count"), "path")
        .take(max(max_fields, len(known_paths)))
    )
    # Spark is case-insensitive for non-ASCII names too, so only one case variant can be a column.
    canonical_paths = {str(path).lower(): path for path in known_paths}
    for row in candidates:
        if len(canonical_paths) < max_fields:
            canonical_paths.setdefault(str(tuple(row.path)).lower(), tuple(row.path))
    selected_paths = set(canonical_paths.values())
    return [
        (tuple(path), json_type)
        for path, json_types, _ in candidates
        if tuple(path) in selected_paths
        for json_type in json_types
    ]


def _iter_paths(data_type: DataType, prefix: Path = ()) -> Iterator[Path]:
    children = _fields(data_type) if isinstance(data_type, StructType) else {}
    if isinstance(data_type, ArrayType):
        children = {None: data_type.elementType}
    for segment, child_type in children.items():
        yield *prefix, segment
        yield from _iter_paths(child_type, (*prefix, segment))


def _nest_type_at_path(path: Path, data_type: DataType) -> DataType:
    for segment in reversed(path):
        data_type = (
            ArrayType(data_type)
            if segment is None
            else build_schema(**{segment: data_type})
        )
    return data_type
