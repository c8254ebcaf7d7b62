"""Strict parsing of JSON strings whose values may or may not be quoted.

`from_json` alone is too permissive for ingestion: it ignores content after the first value, accepts a single
object as an array, returns partial results for malformed documents and normalizes `16.00` to `16.0`.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from starcart.functions.numbers import to_double, to_long
from starcart.schemas import DOUBLE, LONG, STRING, make_struct

_STRING_ARRAY = ArrayType(STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Matches an unquoted numeric field value that parsing would reformat: one with a fraction or an exponent,
# or -0. A quote that follows a word character can only close a string, so this never matches inside one.
_UNQUOTED_DECIMAL_PATTERN = (
    r'"(?<=\w")\s*+:\s*+'
    r"(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}])"
)
# Marks both ends of the envelope. Generated randomly per process so it cannot collide with input data.
_SENTINEL = f"seal{secrets.token_hex(8)}"


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Extract the given fields of a JSON object as strings; return null unless the input is exactly one object."""
    return _parse_strict(text, _string_struct_type(fields))


def parse_objects(text: Column, fields: Iterable[str]) -> Column:
    """Parse each element like `parse_object`; return null unless the input is exactly one array of objects."""
    parsed = _parse_strict(text, ArrayType(_string_struct_type(fields)))
    objects = _evaluate_once(
        parsed, lambda elements: F.when(~F.exists(elements, F.isnull), elements)
    )
    return F.when(text == "[]", F.array()).otherwise(objects)


def parse_json_as(
    text: Column, schema: StructType, real_lists: Collection[str] = ()
) -> Column:
    """Parse a JSON object with the given schema; return null unless the input is exactly one object.

    Numbers, arrays and nested objects can be either native JSON values or string-encoded, except for the
    fields in `real_lists`, which must be native arrays. Unparseable values become null without affecting
    other values.
    """
    return _evaluate_once(
        _parse_with_string_leaves(text, schema, real_lists),
        lambda parsed: _cast_leaves(parsed, schema),
    )


def _parse_with_string_leaves(
    text: Column, dtype: DataType, real_lists: Collection[str] = ()
) -> Column:
    """Parse JSON into the structure of `dtype`, keeping every leaf as a string.

    Most documents match that structure and are parsed in one pass. The rest fall back to level-by-level parsing.
    """

    def parse_elements(elements: Column, element_type: DataType) -> Column:
        return F.transform(
            elements, lambda element: _parse_with_string_leaves(element, element_type)
        )

    def parse_field(struct: Column, field: StructField) -> Column:
        if field.name not in real_lists:
            return _parse_with_string_leaves(struct[field.name], field.dataType)
        elements = F.from_json(
            text, make_struct(**{field.name: _STRING_ARRAY}), _STRICT_JSON_OPTIONS
        )[field.name]
        return parse_elements(elements, field.dataType.elementType)

    if isinstance(dtype, ArrayType):
        fallback = parse_elements(_parse_strict(text, _STRING_ARRAY), dtype.elementType)
    elif not isinstance(dtype, StructType):
        return text
    elif _to_string_schema(dtype) == _string_struct_type(dtype.names):
        return parse_object(text, dtype.names)
    else:
        fallback = _evaluate_once(
            parse_object(text, dtype.names),
            lambda struct: _map_struct_fields(struct, dtype, parse_field),
        )
    return F.coalesce(_parse_strict(text, _to_string_schema(dtype)), fallback)


def _cast_leaves(value: Column, dtype: DataType) -> Column:
    if _to_string_schema(dtype) == dtype:
        return value
    if isinstance(dtype, StructType):
        return _map_struct_fields(
            value,
            dtype,
            lambda struct, field: _cast_leaves(struct[field.name], field.dataType),
        )
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda element: _cast_leaves(element, dtype.elementType)
        )
    return {LONG: to_long, DOUBLE: to_double}[dtype](value)


def _map_struct_fields(
    struct: Column, schema: StructType, func: Callable[[Column, StructField], Column]
) -> Column:
    return F.when(
        struct.isNotNull(),
        F.struct(*(func(struct, field).alias(field.name) for field in schema)),
    )


def _to_string_schema(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return make_struct(
            **{field.name: _to_string_schema(field.dataType) for field in dtype}
        )
    return (
        ArrayType(_to_string_schema(dtype.elementType))
        if isinstance(dtype, ArrayType)
        else STRING
    )


def _string_struct_type(fields: Iterable[str]) -> StructType:
    return make_struct(**dict.fromkeys(fields, STRING))


def _parse_strict(text: Column, dtype: DataType) -> Column:
    """Parse the input as the first element of an array that ends with a sentinel value of the same type.

    The sentinel is the second element only if the input is exactly one complete value. Input that closes the
    array early leaves the sentinel outside it, and cannot reopen the array without knowing its random key.
    """
    quoted_json = F.regexp_replace(text, _UNQUOTED_DECIMAL_PATTERN, '":"$1"')
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        quoted_json,
        F.lit(f",{json.dumps(_build_sentinel_value(dtype))}]}}"),
    )
    parsed = F.from_json(
        envelope,
        make_struct(**{_SENTINEL: ArrayType(dtype)}, broken=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(struct: Column) -> Column:
        has_sentinel = _first_leaf(F.get(struct[_SENTINEL], 1), dtype) == _SENTINEL
        return F.when(struct["broken"].isNull() & has_sentinel, struct[_SENTINEL][0])

    return _evaluate_once(parsed, extract_payload)


def _build_sentinel_value(dtype: DataType) -> dict | list | str:
    """Build a value of the given type with only its first leaf set, to the sentinel."""
    if isinstance(dtype, StructType):
        return {dtype[0].name: _build_sentinel_value(dtype[0].dataType)}
    return (
        [_build_sentinel_value(dtype.elementType)]
        if isinstance(dtype, ArrayType)
        else _SENTINEL
    )


def _first_leaf(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return _first_leaf(value[dtype[0].name], dtype[0].dataType)
    return (
        _first_leaf(F.get(value, 0), dtype.elementType)
        if isinstance(dtype, ArrayType)
        else value
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]
