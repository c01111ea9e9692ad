"""Strict parsing of newline-delimited JSON events, inside the JVM.

Spark's JSON reader is too permissive for a landing zone: it explodes a top-level array into several
rows and ignores trailing content. Here a line is corrupt unless it is exactly one JSON object.
"""

import secrets
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from watchlake.functions.columns import prevent_inlining, all_not_null, alias_columns
from watchlake.schemas import RAW_EVENT, STRING, build_schema

NOT_JSON = "not_json"
BAD_WATCH_SECONDS = "bad_watch_seconds"
JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
STRING_TAG = "s"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_TEXT_MAP = MapType(STRING, STRING)
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_INTEGER = r"\A-?\d+\z"
_MAY_BE_ROUNDED = r'\A(?:[\[{]|-?\d++\.\d|0\z|"-?Infinity"\z)'
_TEXT_FIELDS = [field.name for field in RAW_EVENT if field.dataType == STRING]
_SENTINEL = f"seal{secrets.token_hex(8)}"


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def strip_bom(line: Column) -> Column:
    """Strip leading byte order marks from the line."""
    bom = F.lit("\N{BYTE ORDER MARK}")
    return F.when(line.startswith(bom), F.ltrim(line, bom)).otherwise(line)


def with_entries(lines: DataFrame, preprocess: Callable[[Column], Column]) -> DataFrame:
    """Add the :func:`entries` of each non-blank ``raw_line``, null if it is not one JSON object.

    The line first goes through ``preprocess``, either :func:`tagged` or :func:`numbers_kept`.
    """
    parsed = _parse_json_object(lines, preprocess(_raw_line_without_bom()), _TEXT_MAP)
    return parsed.select(*lines.columns, F.col("_object").alias("entries"))


def entries(text: Column) -> Column:
    """Parse a JSON object into a map, keeping duplicate keys. Non-strings become JSON text."""
    return F.from_json(text, _TEXT_MAP, _JSON_OPTIONS)


def items(text: Column) -> Column:
    """Parse a JSON array into an array of strings. Non-strings become JSON text."""
    return F.from_json(text, ArrayType(STRING), _JSON_OPTIONS)


def ascii_lower(name: Column) -> Column:
    """Lowercase only the ASCII letters in ``name``."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def last_value(entry_map: Column, reversed_keys: Column, name: Column | str) -> Column:
    """Return the last value for ``name`` in an :func:`entries` map, given its keys in reverse."""
    position_from_end = F.array_position(reversed_keys, name).cast("int")
    return F.get(F.map_values(entry_map), F.size(reversed_keys) - position_from_end)


def tagged(text: Column) -> Column:
    """Prefix every JSON key and string value with ``STRING_TAG`` to distinguish 12 from "12"."""
    return F.regexp_replace(text, JSON_STRING, f'"{STRING_TAG}$1"')


def tagged_type(value: Column) -> Column:
    """Return the JSON type of a map value or array element parsed from :func:`tagged` text."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(_INTEGER), "integer")
        .otherwise("decimal")
    )


def numbers_kept(text: Column) -> Column:
    """Wrap JSON numbers in strings to prevent precision loss during parsing."""
    wrapped = F.regexp_replace(
        text, f"{JSON_STRING}|({_JSON_NUMBER})", f'"$1{_SENTINEL}$2"'
    )
    return F.replace(wrapped, F.lit(f'{_SENTINEL}"'), F.lit('"'))


def restore_numbers(value: Column) -> Column:
    """Restore the original number literals in a value parsed from :func:`numbers_kept` text."""
    return F.regexp_replace(value, f'"{_SENTINEL}([^"]++)"|{_SENTINEL}', "$1")


def parse_events(lines: DataFrame) -> DataFrame:
    """Add the event schema's fields from each non-blank ``raw_line``, matched case-sensitively.

    ``fault`` says why a line is corrupt. All fields are null if the line is not a JSON object; a
    line whose ``watch_seconds`` is not a 64-bit integer keeps its other fields. A non-string value
    in a string field becomes compact JSON, in which Spark escapes characters above U+FFFF.
    """

    def get_field(name: Column | str, text: Column) -> Column:
        return last_value(
            entries(text), F.reverse(F.map_keys(entries(_raw_line_without_bom()))), name
        )

    parsed = _parse_json_object(
        lines,
        _raw_line_without_bom(),
        build_schema(RAW_EVENT, watch_seconds=VariantType()),
    )
    seconds = F.col("_object.watch_seconds")
    # A variant cannot hold an object with duplicate keys, so Spark reports a partial result.
    tagged_seconds = F.when(
        F.col("_partial"), get_field("watch_seconds", tagged(_raw_line_without_bom()))
    ).when(
        seconds.isNotNull() & ~F.is_variant_null(seconds),
        F.when(
            F.schema_of_variant(seconds) == "BIGINT", seconds.try_cast(STRING)
        ).otherwise(STRING_TAG),
    )
    text_values = [F.col("_object")[name] for name in _TEXT_FIELDS]
    return _extract_event_fields(
        parsed, lines.columns, text_values, tagged_seconds, get_field
    )


def parse_events_in_any_case(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_events`, but match keys ignoring ASCII case and use the last match."""
    line = _raw_line_without_bom()
    entry_map = F.col("_object")
    reversed_keys = F.col("_names")
    parsed = _parse_json_object(lines, line, _TEXT_MAP)
    parsed = parsed.withColumn(
        "_names", F.reverse(F.transform(F.map_keys(entry_map), F.lower))
    )

    def get_field(name: Column | str, text: Column) -> Column:
        return last_value(entries(text), reversed_keys, name)

    seconds = last_value(entry_map, reversed_keys, "watch_seconds")
    # The tagged parse is slow, so skip it unless the line has this number quoted or escaped.
    quoted = F.concat(F.lit('"'), seconds, F.lit('"'))
    may_be_text = (
        line.contains(quoted) | line.contains(r"\u002") | line.contains(r"\u003")
    )
    tagged_seconds = F.when(
        may_be_text, get_field("watch_seconds", tagged(line))
    ).otherwise(seconds)
    text_values = [last_value(entry_map, reversed_keys, name) for name in _TEXT_FIELDS]
    return _extract_event_fields(
        parsed, lines.columns, text_values, tagged_seconds, get_field
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Return a row per object and top-level ``field_name``, with its last value's ``json_type``."""
    fields = (
        _parse_json_object(lines, tagged(_raw_line_without_bom()), _TEXT_MAP)
        .withColumn("_names", F.reverse(F.map_keys("_object")))
        .select("*", F.posexplode("_object").alias("_place", "_name", "_value"))
    )
    is_last = F.col("_place") == F.size("_names") - F.array_position(
        "_names", F.col("_name")
    )
    name = F.substr("_name", F.lit(len(STRING_TAG) + 1)).alias("field_name")
    json_type = tagged_type(F.col("_value")).alias("json_type")
    return fields.filter(is_last).select(*lines.columns, name, json_type)


def _raw_line_without_bom() -> Column:
    return strip_bom(F.col("raw_line"))


def _parse_json_object(
    lines: DataFrame, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add ``_object`` (null unless ``text`` is exactly one JSON object) and a ``_partial`` flag.

    The text is parsed as the first element of an array, followed by a random sentinel that no
    producer can guess. The sentinel is the second element only if the text was one complete value.
    """
    schema = (
        build_schema(schema, **{_SENTINEL: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    wrapped_text = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    wrapper = F.from_json(
        wrapped_text,
        build_schema(**{_SENTINEL: ArrayType(schema)}, unparsed=STRING),
        _JSON_OPTIONS,
    )
    value, sentinel = (F.get(F.col("_wrapper")[_SENTINEL], index) for index in range(2))
    # Spark continues parsing after a conversion failure, even if the cause is malformed JSON.
    syntax_check = F.from_json(
        text, build_schema(**{_SENTINEL: STRING}, unparsed=STRING), _JSON_OPTIONS
    )
    is_valid = sentinel[_SENTINEL].isNotNull() & (
        ~F.col("_partial") | syntax_check.unparsed.isNull()
    )
    return (
        lines.filter(~is_blank(_raw_line_without_bom()))
        .withColumn("_wrapper", prevent_inlining(wrapper))
        .withColumn("_partial", F.col("_wrapper.unparsed").isNotNull())
        .withColumn("_object", F.when(is_valid, value))
    )


def _extract_event_fields(
    parsed: DataFrame,
    passthrough_cols: list[str],
    text_values: list[Column],
    tagged_seconds: Column,
    get_field: Callable[[Column, Column], Column],
) -> DataFrame:
    """Extract the event columns. ``get_field`` looks up a field in a preprocessed copy of the line.

    Spark converts numbers in string fields via doubles, which can lose precision, so these rare
    fields are parsed again.
    """
    raw_values = {
        "texts": F.array(*text_values),
        "seconds": F.when(all_not_null("_object"), tagged_seconds),
    }
    parsed = parsed.withColumn(
        "_sent", prevent_inlining(F.struct(*alias_columns(raw_values)))
    )
    indices = range(len(text_values))
    may_be_rounded = F.greatest(
        *[F.col("_sent.texts")[i].rlike(_MAY_BE_ROUNDED) for i in indices]
    )
    exact_values = F.transform(
        F.lit(_TEXT_FIELDS),
        lambda name: restore_numbers(
            get_field(name, numbers_kept(_raw_line_without_bom()))
        ),
    )
    values = prevent_inlining(
        F.when(may_be_rounded, exact_values).otherwise(F.col("_sent.texts"))
    )
    parsed = parsed.withColumn("_texts", values)
    text_fields = {
        name: F.col("_texts")[index] for index, name in enumerate(_TEXT_FIELDS)
    }
    seconds = F.regexp_extract("_sent.seconds", _INTEGER, 0).try_cast("long")
    fields = {name: text_fields.get(name, seconds) for name in RAW_EVENT.names}
    is_invalid_seconds = all_not_null("_sent.seconds") & seconds.isNull()
    error = F.when(F.col("_object").isNull(), NOT_JSON).when(
        is_invalid_seconds, BAD_WATCH_SECONDS
    )
    return parsed.select(
        *passthrough_cols, *alias_columns(fields), error.alias("fault")
    )
