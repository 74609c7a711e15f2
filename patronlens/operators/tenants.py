"""Validate a DataFrame of tenant JSON settings using the same rules as ``TenantSettings``."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    forall,
    is_variant_null,
    lit,
    lpad,
    map_concat,
    map_entries,
    map_filter,
    map_values,
    overlay,
    regexp_extract_all,
    schema_of_variant,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from patronlens.event_kinds import EVENT_KINDS
from patronlens.functions.scoring import split_weights
from patronlens.settings import (
    ALL_SETTINGS,
    DEFAULT_SETTINGS,
    REQUIRED_SETTINGS,
    SETTING_COLUMNS,
    SettingType,
)

_JSON_OBJECT_TYPE = "map<string,variant>"
# Matches a string (with its trailing colon if it is a key), text between strings, or an unmatched quote.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*:)?|[^"]+|"'
_KEY_INDEX_DIGITS = 10


def validate_settings(configs: DataFrame) -> DataFrame:
    """Return one row per tenant with its resolved settings, or the first invalid field in ``error``.

    ``given_weights`` holds the payload's weight for each event kind, or null if unspecified.
    """
    # Wrap the parse in a generator so that downstream filters do not each re-parse the payload.
    parsed = configs.select(
        "tenant_id", explode(array(_parse_json_object(col("payload")))).alias("given")
    )
    payload = col("given")
    errors = [
        when(
            ~_is_valid_setting(
                payload[key], expected_type, required=key in REQUIRED_SETTINGS
            ),
            key,
        )
        for key, expected_type in ALL_SETTINGS.items()
    ]
    validated = parsed.withColumn(
        "error", coalesce(when(payload.isNull(), "payload"), *errors)
    )

    values = {
        key: coalesce(
            payload[key].try_cast(data_type),
            lit(getattr(DEFAULT_SETTINGS, key)).cast(data_type),
        )
        for key, data_type in SETTING_COLUMNS.items()
    }
    weights = _to_deduplicated_map(payload["engagement_weights"]).try_cast(
        "map<string,double>"
    )
    values["given_weights"] = transform(
        lit([kind.weight_key for kind in EVENT_KINDS]), lambda key: weights[key]
    )
    is_valid = col("error").isNull()
    return validated.select(
        "tenant_id",
        "error",
        *[when(is_valid, value).alias(key) for key, value in values.items()],
    )


def resolved_weights() -> Column:
    """Return a validated tenant's weight for each event kind, falling back to the default."""
    defaults = lit([float(kind.default_weight) for kind in EVENT_KINDS])
    return zip_with(
        "given_weights", defaults, lambda override, default: coalesce(override, default)
    )


def select_valid_settings(validated: DataFrame) -> DataFrame:
    return validated.filter("error IS NULL").select("tenant_id", *SETTING_COLUMNS)


def select_valid_weights(validated: DataFrame) -> DataFrame:
    return validated.filter("error IS NULL").select(
        "tenant_id", split_weights(resolved_weights()).alias("weights")
    )


def _parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map, returning null for any other input.

    Spark's parser ignores trailing content after the first value. To reject it, the text is parsed
    wrapped in both an array and an object: only input with no trailing content is valid in both.
    """
    indexed_json = _prefix_keys_with_index(text)
    in_array = try_parse_json(concat(lit("["), indexed_json, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), indexed_json, lit("}")))
    return when(
        in_array.isNotNull(),
        _to_deduplicated_map(try_variant_get(in_object, "$.value", "variant")),
    )


def _prefix_keys_with_index(text: Column) -> Column:
    """Prefix each JSON key with its token index, because Spark's parser rejects duplicate keys."""

    def prefix_key(token: Column, index: Column) -> Column:
        prefix = lpad(index.cast("string"), _KEY_INDEX_DIGITS, "0")
        return when(
            token.startswith('"') & token.endswith(":"), overlay(token, prefix, 2, 0)
        ).otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0), prefix_key), ""
    )


def _to_deduplicated_map(value: Column) -> Column:
    """Convert an object to a map, stripping key prefixes and keeping each key's last value. Null for non-objects."""

    def strip_prefix(key: Column) -> Column:
        return substr(key, lit(_KEY_INDEX_DIGITS + 1))

    def upsert_entry(acc: Column, entry: Column) -> Column:
        other_entries = map_filter(
            acc, lambda key, _: key != strip_prefix(entry["key"])
        )
        return map_concat(
            other_entries, create_map(strip_prefix(entry["key"]), entry["value"])
        )

    # Variants store keys in ascending order, so the index prefix preserves their source order.
    return aggregate(
        map_entries(value.try_cast(_JSON_OBJECT_TYPE)),
        create_map().cast(_JSON_OBJECT_TYPE),
        upsert_entry,
    )


def _is_valid_setting(
    value: Column, expected_type: SettingType, required: bool
) -> Column:
    is_missing = value.isNull() | is_variant_null(value)
    return when(is_missing, not required).otherwise(_matches_type(value, expected_type))


def _matches_type(value: Column, expected_type: SettingType) -> Column:
    if expected_type is SettingType.WEIGHTS:
        all_numeric = forall(
            map_values(_to_deduplicated_map(value)),
            lambda weight: _matches_type(weight, SettingType.NUMBER),
        )
        return coalesce(all_numeric, lit(False))
    json_type = schema_of_variant(value)
    if expected_type is SettingType.INTEGER:
        return json_type == "BIGINT"
    min_value, max_value = (
        (0, 1)
        if expected_type is SettingType.FRACTION
        else (-sys.float_info.max, sys.float_info.max)
    )
    return json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") & value.try_cast(
        "double"
    ).between(min_value, max_value)
