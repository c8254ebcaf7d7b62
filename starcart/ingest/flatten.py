"""Flatten the nested event export into one wide table, using a projection that needs no shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from starcart.functions.json_text import parse_json_as
from starcart.schemas import (
    EVENT_KEY,
    EVENT_OBJECTS,
    PARAM_KEYS,
    PARAM_VALUE,
    RAW_EVENT,
    STRING,
    iter_leaf_fields,
)

# Event names loaded into the warehouse.
KEPT_EVENTS = (
    "first_visit",
    "session_start",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "purchase",
)
# Characters replaced with an underscore in column names.
UNSAFE_CHARACTERS = " .-/:()"
# Placeholder for a parameter whose value struct is present but has only null fields.
EMPTY_VALUE = '{"string_value": null, "int_value": null, "float_value": null, "double_value": null}'

_REQUIRED_COLUMNS = ["event_date", *EVENT_KEY, "event_params"]
_BASE_COLUMNS = [
    name
    for name in RAW_EVENT.names
    if name != "event_params" and name not in EVENT_OBJECTS.names
]
_TO_UNDERSCORE = (UNSAFE_CHARACTERS, "_" * len(UNSAFE_CHARACTERS))


def require_event_columns(events: DataFrame) -> None:
    """Raise ValueError if a required column is missing or `event_params` is not an array."""
    if missing := [name for name in _REQUIRED_COLUMNS if name not in events.columns]:
        raise ValueError(f"the raw events lack the columns {', '.join(missing)}")
    if not isinstance(events.schema["event_params"].dataType, ArrayType):
        raise ValueError("event_params must be a list of keys and values")


def filter_events(events: DataFrame, names: Sequence[str] = KEPT_EVENTS) -> DataFrame:
    """Return the events whose `event_name` exactly matches one of `names`."""
    return events.filter(F.col("event_name").isin(*names))


def column_name(key: str) -> str:
    """Sanitize a parameter key or field path into a column name: `size (eu)` becomes `size__eu_`."""
    return key.translate(str.maketrans(*_TO_UNDERSCORE))


def flatten(
    events: DataFrame,
    param_keys: Iterable[str] = PARAM_KEYS,
    names: Sequence[str] = KEPT_EVENTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Flatten the events in `names` to their scalars, a string column per parameter and a column per nested field.

    Nested objects may be structs or JSON strings. Arrays, such as `items`, are serialized to JSON. Optional
    columns missing from the export are omitted. A parameter that collides with a built-in column gets a suffix,
    so `platform` becomes `platform_`. The columns named in `carry` are passed through.
    """
    require_event_columns(events)
    events = _with_parsed_objects(filter_events(events, names))
    base_cols = _base_columns(events)
    nested_cols = _nested_columns(events)
    keys_by_column = _map_columns_to_param_keys(
        param_keys, built_in=[*base_cols, *nested_cols, *carry]
    )

    # Reverse the array so that a first-match lookup returns the last entry for a duplicate key.
    entries = F.reverse("event_params")
    # The higher-order function makes Spark compile the wide projection as many small methods. Whole-stage
    # codegen would emit a single method too large for the JVM to optimize, which is several times slower.
    values = F.transform(entries["value"], _param_value_as_string)
    param_cols = {
        name: F.get(values, _first_key_position(keys) - 1)
        for name, keys in keys_by_column.items()
    }
    columns = [
        value.alias(name)
        for name, value in (base_cols | param_cols | nested_cols).items()
    ]
    return events.withColumn("_keys", entries["key"]).select(*columns, *carry)


def flatten_objects(events: DataFrame, *keep: str) -> DataFrame:
    """Select the `keep` columns and one column per field of the nested objects (structs or JSON strings)."""
    events = _with_parsed_objects(events)
    return events.select(
        *keep, *(value.alias(name) for name, value in _nested_columns(events).items())
    )


def find_param_keys(events: DataFrame) -> list[str]:
    """Return the distinct parameter keys of the events in `KEPT_EVENTS`, sorted with the standard keys first."""
    keys = _distinct_keys(filter_events(events)).toArrow()["key"].to_pylist()
    return sorted(keys, key=lambda key: (key not in PARAM_KEYS, key))


def param_key_usage(events: DataFrame) -> DataFrame:
    """Profile each parameter key: column name, events that contain or repeat it, and counts by value type."""
    value_types = [name.removesuffix("_value") for name in PARAM_VALUE.names]
    keys = F.col("event_params.key")
    entries = events.select(
        "event_params", keys.alias("keys"), F.reverse(keys).alias("backwards")
    ).select("keys", "backwards", F.posexplode("event_params").alias("index", "entry"))
    key = F.col("entry.key")
    value = F.col("entry.value")
    is_first = F.array_position("keys", key) == F.col("index") + 1
    is_last = F.array_position("backwards", key) == F.size("keys") - F.col("index")
    value_type = F.coalesce(
        *(F.when(value[f"{name}_value"].isNotNull(), name) for name in value_types),
        F.lit("empty"),
    )
    return (
        entries.filter(is_last)
        .select(
            key.alias("param_key"),
            (~is_first).alias("repeated"),
            value_type.alias("kind"),
        )
        .groupBy("param_key")
        .agg(
            F.translate("param_key", *_TO_UNDERSCORE).alias("column_name"),
            F.count("*").alias("event_count"),
            F.count_if("repeated").alias("repeated_count"),
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_count")
                for name in [*value_types, "empty"]
            ),
        )
    )


def table_report(flat: DataFrame) -> DataFrame:
    """Return one row with the table's row count, column count and sorted column names."""
    return flat.agg(
        F.count("*").alias("row_count"),
        F.lit(len(flat.columns)).alias("column_count"),
        F.lit(",".join(sorted(flat.columns))).alias("column_names"),
    )


def load_report(events: DataFrame) -> DataFrame:
    """Compute `table_report` for all built-in and parameter columns without flattening; duplicate names count once."""
    filtered_events = filter_events(events)
    built_in = F.lit(flatten(events, param_keys=()).columns)
    param_names = _distinct_keys(filtered_events).agg(
        F.collect_set(F.translate("key", *_TO_UNDERSCORE)).alias("names")
    )
    names = F.array_sort(F.array_union(built_in, "names"))
    return param_names.select(
        filtered_events.select(F.count("*")).scalar().alias("row_count"),
        F.size(names).alias("column_count"),
        F.array_join(names, ",").alias("column_names"),
    )


def _distinct_keys(events: DataFrame) -> DataFrame:
    return (
        events.select(F.explode("event_params.key").alias("key"))
        .filter("key IS NOT NULL")
        .distinct()
    )


def _map_columns_to_param_keys(
    param_keys: Iterable[str], built_in: Sequence[str]
) -> dict[str, list[str]]:
    """Map each parameter column name to its source keys.

    Underscores are appended to resolve case-insensitive collisions with built-in or earlier columns.
    """
    keys_by_name = defaultdict(list)
    for key in param_keys:
        keys_by_name[column_name(key)].append(key)
    keys_by_column = {}
    used_names = {name.lower() for name in ["", *built_in]}
    for name, keys in keys_by_name.items():
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        keys_by_column[name] = keys
    return keys_by_column


def _param_value_as_string(value: Column) -> Column:
    candidates = [value[name].cast("string") for name in PARAM_VALUE.names]
    return F.when(value.isNotNull(), F.coalesce(*candidates, F.lit(EMPTY_VALUE)))


def _first_key_position(keys: Sequence[str]) -> Column:
    """Return the first 1-based position in `_keys` of any of a column's source keys; 0 or null if none is found."""
    positions = [F.array_position("_keys", key).cast("int") for key in keys]
    return (
        positions[0]
        if len(keys) == 1
        else F.array_min(F.array_remove(F.array(*positions), 0))
    )


def _with_parsed_objects(events: DataFrame) -> DataFrame:
    json_fields = [
        field for field in EVENT_OBJECTS if (field.name, "string") in events.dtypes
    ]
    return events.withColumns(
        {
            field.name: parse_json_as(F.col(field.name), field.dataType)
            for field in json_fields
        }
    )


def _base_columns(events: DataFrame) -> dict[str, Column]:
    return {
        name: _field_as_scalar((name,), events.schema[name].dataType)
        for name in _BASE_COLUMNS
        if name in events.columns
    }


def _nested_columns(events: DataFrame) -> dict[str, Column]:
    nested_schema = StructType(
        [events.schema[name] for name in EVENT_OBJECTS.names if name in events.columns]
    )
    return {
        column_name("_".join(path)): _field_as_scalar(path, dtype)
        for path, dtype in iter_leaf_fields(nested_schema)
    }


def _field_as_scalar(path: tuple[str, ...], kind: DataType) -> Column:
    """Return a field as a scalar, serializing collections to JSON and casting known fields to their declared type."""
    value = F.col(".".join(f"`{name}`" for name in path))
    if isinstance(kind, (ArrayType, MapType)):
        return F.coalesce(
            F.to_json(value, {"ignoreNullFields": "false"}), F.lit("null")
        )
    declared_type = dict(iter_leaf_fields(RAW_EVENT)).get(path, kind)
    return value.try_cast(
        STRING if isinstance(declared_type, ArrayType) else declared_type
    )
