"""JSON payload parsing with strict syntax validation and lenient integer coercion.

Each payload is parsed once, directly into the expected types. Only ambiguous fields are reparsed
as variants, which preserves their JSON type but is several times more expensive.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    transform,
    when,
)

from clickrank.functions.instants import parse_iso_timestamp
from clickrank.schemas import Schema

INTEGER_PATTERN = r"^[+-]?\d+\z"

# Appended to every payload before parsing. It is random so that a payload cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches how Spark renders an array, object, boolean or number parsed into a string field.
_MAYBE_NON_STRING_PATTERN = r"^(?:[\[{]|(?:true|false|[-+.\deE]++|\"?-?Infinity\"?)\z)"


def parse_fields(payload: Column | str, schema: Schema) -> Column:
    """Parse only the schema's top-level fields; unwrap the result with :func:`get_parsed_struct`."""
    field_ddls = (
        f"{name}: {data_type if data_type == 'bigint' else 'string'}"
        for name, data_type in schema.items()
    )
    return _parse_wrapped_json(
        payload,
        f"struct<{', '.join(field_ddls)}, {_END_SENTINEL}: int>",
        f'{{"{_END_SENTINEL}":1}}',
    )


def get_parsed_struct(parsed: Column) -> Column:
    """Return the parsed fields as a struct, or null unless the payload was a single JSON object."""
    return when(get(parsed, 1)[_END_SENTINEL] == 1, get(parsed, 0))


def is_valid_json(payload: Column | str) -> Column:
    """Check whether the payload is a single well-formed JSON value of any type."""
    return get(
        _parse_wrapped_json(payload, "string", f'"{_END_SENTINEL}"'), 1
    ).eqNullSafe(_END_SENTINEL)


def integer_field(payload: Column | str, record: Column, name: str) -> Column:
    """Extract a JSON number (truncated toward zero) or a quoted integer; otherwise return null."""

    def variant_to_bigint(value: Column) -> Column:
        variant_type = schema_of_variant(value)
        text = value.try_cast("string")
        magnitude = F.abs(value.try_cast("double"))
        # Variants store numbers in scientific notation as doubles, which loses precision.
        exact_value = from_json(payload, f"{name} decimal(38, 19)")[name].try_cast(
            "bigint"
        )
        return (
            when(
                variant_type == "STRING",
                when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")),
            )
            .when(
                variant_type == "DOUBLE",
                when(magnitude < 1, 0).when(magnitude < 1e19, exact_value),
            )
            .when(variant_type != "BOOLEAN", value.try_cast("bigint"))
        )

    reparsed = transform(array(_get_variant_field(payload, name)), variant_to_bigint)[0]
    return coalesce(record[name], when(record.isNotNull(), reparsed))


def text_field(payload: Column | str, record: Column, name: str) -> Column:
    """Extract a JSON string unchanged; return null for any other JSON type."""
    is_string = schema_of_variant(_get_variant_field(payload, name)) == "STRING"
    return when(
        ~record[name].rlike(_MAYBE_NON_STRING_PATTERN) | is_string, record[name]
    )


def get_typed_field(
    payload: Column | str, record: Column, name: str, data_type: str
) -> Column:
    """Extract a :func:`get_parsed_struct` field as ``bigint``, ``string`` or ``timestamp``.

    Missing or invalid values become null.
    """
    if data_type == "timestamp":
        return parse_iso_timestamp(record[name])
    return {"bigint": integer_field, "string": text_field}[data_type](
        payload, record, name
    )


def encode_json(record: Column) -> Column:
    """Serialize a struct to JSON, preserving field order, nulls and non-ASCII characters."""
    return to_json(record, {"ignoreNullFields": "false"})


def _parse_wrapped_json(
    payload: Column | str, element_type: str, sentinel_json: str
) -> Column:
    # Spark stops parsing after the first value. Wrapping the payload in an array exposes trailing
    # text: it either causes a syntax error or displaces the sentinel from the second position.
    wrapped = concat(lit("["), payload, lit(f",{sentinel_json}]"))
    return from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def _get_variant_field(payload: Column | str, name: str) -> Column:
    return from_json(payload, f"{name} variant")[name]
