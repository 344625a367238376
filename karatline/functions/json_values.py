"""Strict JSON parsing that distinguishes numbers, strings and nulls.

Parsing fields as strings accepts any JSON value, so one mistyped field cannot corrupt the others,
but it makes 1 and "1" indistinguishable. Every JSON string, including keys, is therefore prefixed
before parsing. The value accessors below expect values in this prefixed form.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_STRING_PREFIX = "s"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_MEMBERS_SCHEMA = "map<string, string>"
# The key is random so that input data cannot spoof the wrapper object.
_SENTINEL_KEY = f"guard{uuid4().hex[:16]}"


def with_json_object(
    df: DataFrame,
    text: Column | str,
    output_col: str,
    values: Sequence[str],
    objects: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, a struct of the top-level fields listed in `values` (as strings) and `objects` (as maps).

    The struct is null unless `text` is exactly one complete JSON object whose `objects` fields are objects or null.
    """
    field_types = dict.fromkeys(values, "string") | dict.fromkeys(
        objects, _MEMBERS_SCHEMA
    )
    schema = f"struct<{', '.join(f'{_STRING_PREFIX}{field}: {dtype}' for field, dtype in field_types.items())}, {_SENTINEL_KEY}: string>"
    parsed_df, valid_object = _parse_strict_json(df, text, output_col, schema)
    fields = F.struct(
        *(
            F.get(F.col(output_col)[_SENTINEL_KEY], 0)[_STRING_PREFIX + field].alias(
                field
            )
            for field in field_types
        )
    )
    return parsed_df.withColumn(output_col, F.when(valid_object.isNotNull(), fields))


def with_json_members(df: DataFrame, text: Column | str, output_col: str) -> DataFrame:
    """Add a map of all top-level fields, including duplicate keys; null unless `text` is one complete object."""
    parsed_df, valid_object = _parse_strict_json(df, text, output_col, _MEMBERS_SCHEMA)
    return parsed_df.withColumn(output_col, valid_object)


def _parse_strict_json(
    df: DataFrame, text: Column | str, output_col: str, schema: str
) -> tuple[DataFrame, Column]:
    """Parse inside a sentinel wrapper to detect trailing content and partially parsed JSON, which Spark accepts."""
    prefixed = F.regexp_replace(
        text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_PREFIX}$1'
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        prefixed,
        F.lit(f',{{"{_SENTINEL_KEY}":""}}]}}'),
    )
    parsed = F.from_json(
        wrapped, f"{_SENTINEL_KEY} array<{schema}>, damage string", _STRICT_JSON_OPTIONS
    )
    items = F.col(output_col)[_SENTINEL_KEY]
    is_valid = (
        F.col(output_col)["damage"].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[_SENTINEL_KEY].isNotNull()
    )
    return df.withColumn(output_col, parsed), F.when(is_valid, F.get(items, 0))


def json_key(field_name: Column) -> Column:
    """Return the prefixed key used to look up `field_name` in a parsed JSON map."""
    return F.concat(F.lit(_STRING_PREFIX), field_name)


def json_type(value: Column) -> Column:
    """Return the JSON type: string, object, array, boolean, number or null. A missing field counts as null."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(first_char == _STRING_PREFIX, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number")
        .otherwise("null")
    )


def json_number(value: Column) -> Column:
    """Cast a JSON number to double; null for other types. Strips the quotes Spark adds on overflow."""
    return F.when(
        F.left(value, F.lit(1)) <= "9", F.btrim(value, F.lit('"')).try_cast("double")
    )


def json_integer(value: Column) -> Column:
    return value.try_cast("long")


def json_string(value: Column) -> Column:
    return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2)))


def json_text(value: Column) -> Column:
    """Return the content of a JSON string, or the JSON text of any other value."""
    return F.coalesce(
        json_string(value),
        F.regexp_replace(value, f'"{_STRING_PREFIX}{_STRING_TAIL_PATTERN}', '"$1'),
    )


def is_json_true(value: Column) -> Column:
    return value.eqNullSafe("true")
