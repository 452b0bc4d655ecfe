"""Strict parsing of JSON message payloads with Spark's built-in parser.

``from_json`` alone is both too permissive and too strict for these logs: it ignores trailing content and coerces
objects to strings, yet rejects quoted ids. Each payload is therefore parsed once with a permissive schema, and each
field is then cast and validated against its declared type.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_payload"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING_OR_NUMBER_TYPE_PATTERN = r"\A(STRING|BIGINT|DECIMAL|DOUBLE|VOID)"


class ValidatedField(NamedTuple):
    """A payload field cast to its declared type, with a flag for whether it is valid for that type."""

    value: Column
    fits: Column


def parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with a permissive schema, wrapped in a JSON array and followed by a sentinel holding its hash.

    The sentinel parses intact only if the text is a single complete object with no trailing content.
    """
    permissive_schema = StructType(
        [StructField(field.name, _permissive_type(field.dataType)) for field in schema]
    )
    sentinel_parts = (
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )
    wrapped_json = F.concat(
        F.lit("["), _quote_numeric_strings(text, schema), *sentinel_parts
    )
    return F.from_json(
        wrapped_json,
        ArrayType(permissive_schema.add(_SENTINEL_FIELD, LongType())),
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(text: Column, elements: Column) -> Column:
    """Extract the payload from ``parse_with_sentinel(text, ...)``, or null unless ``text`` is exactly one JSON object."""
    return F.when(
        (F.size(elements) == 2)
        & (F.get(elements, 1)[_SENTINEL_FIELD] == F.xxhash64(text)),
        F.get(elements, 0),
    )


def validate_field(text: Column, parsed: Column, field: StructField) -> ValidatedField:
    """Cast and validate one field of ``parsed``, the result of ``extract_single_object(text, ...)``.

    Numeric fields accept quoted numbers and string fields accept unquoted ones. Missing and null values are always valid.
    """
    raw = parsed[field.name]
    data_type = field.dataType
    if isinstance(data_type, StringType):
        # Only re-parse values that look like an object, array or boolean, to check whether they were quoted.
        is_ambiguous = (
            raw.startswith("{") | raw.startswith("[") | raw.isin("true", "false")
        )
        value = raw
        is_valid = F.when(
            is_ambiguous, json_field_type(text, field.name) == "STRING"
        ).otherwise(True)
    elif isinstance(data_type, NumericType):
        value = _number(raw, data_type)
        is_valid = value.isNotNull()
    elif isinstance(data_type, BooleanType):
        value = raw.try_cast(data_type)
        is_valid = F.schema_of_variant(raw).isin("BOOLEAN", "VOID")
    else:
        value, is_valid = _validate_array(raw, data_type.elementType)
    return ValidatedField(value, raw.isNull() | F.coalesce(is_valid, F.lit(False)))


def json_field_type(text: Column, field_name: str) -> Column:
    """Return the Spark type name of a top-level JSON field, such as STRING, BIGINT or BOOLEAN."""
    schema = StructType().add(field_name, VariantType())
    return F.schema_of_variant(
        F.from_json(text, schema, _STRICT_JSON_OPTIONS)[field_name]
    )


def extract_record_id(text: Column, parsed: Column, field_name: str) -> Column:
    """Extract a top-level field of ``parsed`` as an id, or null unless it is a JSON string or integer."""
    raw = parsed[field_name]
    is_ambiguous = raw.rlike(r"\A([{\[]|true\z|false\z|-?Infinity\z|-?[0-9]+[.eE])")
    return F.when(~is_ambiguous, raw).when(
        json_field_type(text, field_name) == "STRING", raw
    )


def normalize_key(key: Column) -> Column:
    """Strip leading zeros from an all-digit id, so that 7, "7" and "007" map to the same key."""
    return F.regexp_replace(key, r"\A(?=[0-9]+\z)0+(?=[0-9])", "")


def to_json_payload(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _quote_numeric_strings(text: Column, schema: StructType) -> Column:
    """Quote bare numbers in string fields, which the parser would otherwise reformat: 1.50 to 1.5, 1e3 to 1000.0."""
    name_pattern = "|".join(
        re.escape(field.name)
        for field in schema
        if isinstance(field.dataType, StringType)
    )
    return F.regexp_replace(
        text, rf'("(?:{name_pattern})"\s*:\s*)({_JSON_NUMBER_PATTERN})', '$1"$2"'
    )


def _permissive_type(data_type: DataType) -> DataType:
    return (
        StringType()
        if isinstance(data_type, (StringType, NumericType))
        else VariantType()
    )


def _number(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.when(raw.rlike(_INTEGER_PATTERN), raw.try_cast(data_type))
    number = raw.try_cast(data_type)
    return F.when(raw.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def _validate_array(raw: Column, element_type: DataType) -> ValidatedField:
    strings = raw.try_cast("array<string>")
    if isinstance(element_type, StringType):
        value = strings
        is_valid = F.forall(
            raw.try_cast("array<variant>"),
            lambda v: v.isNull() | _is_string_or_number(v),
        )
    else:
        value = F.transform(strings, lambda item: _number(item, element_type))
        is_valid = F.forall(
            strings,
            lambda item: item.isNull() | _number(item, element_type).isNotNull(),
        )
    return ValidatedField(value, F.is_variant_null(raw) | is_valid)


def _is_string_or_number(variant: Column) -> Column:
    return F.schema_of_variant(variant).rlike(_STRING_OR_NUMBER_TYPE_PATTERN)
