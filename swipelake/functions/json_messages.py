"""The wire format of the live feed: one UTF-8 JSON object per transaction."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    json_object_keys,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType

from swipelake.functions.cleaning import finite_or_null
from swipelake.schemas import TRANSACTION_SCHEMA, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful_text",
}

# Producers cannot guess this key, so a message cannot close the envelope early or inject another.
_ENVELOPE_KEY = f"s{secrets.token_hex(8)}"
_ENVELOPE_SCHEMA = build_schema(
    **{_ENVELOPE_KEY: ArrayType(TRANSACTION_SCHEMA)},
    closed=BooleanType(),
    doubtful_text=StringType(),
)

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_VALID_STRINGS_PATTERN = rf"\A(?:[^\"']++|{_JSON_STRING_PATTERN})*+\z"


def encode_transaction() -> Column:
    """Serialize the row's transaction columns to JSON bytes.

    Null fields are kept. JSON has no NaN or infinity, so these are also encoded as null.
    """
    fields = [
        (
            finite_or_null(field.name).alias(field.name)
            if isinstance(field.dataType, DoubleType)
            else col(field.name)
        )
        for field in TRANSACTION_SCHEMA
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def parse_envelope(value: Column) -> Column:
    """Parse message bytes into an envelope struct for :func:`extract_transaction`.

    On its own, ``from_json`` ignores text after the closing brace, may return partial results for
    malformed JSON, and cannot distinguish ``{}`` from invalid input. The message is therefore
    wrapped in an envelope and followed by a sentinel, which only parses as the second element if
    the message was one well-formed value. This validates and decodes in a single pass.
    """
    text = value.cast("string")
    prefix = f'{{"{_ENVELOPE_KEY}":['
    suffix = f',{{"card_id":"{_ENVELOPE_KEY}"}}],"closed":true}}'
    envelope_json = concat(lit(prefix), text, lit(suffix))
    return from_json(
        when(is_valid_utf8(text), envelope_json), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
    )


def extract_transaction(envelope: Column) -> Column:
    """Return the envelope's transaction, or null unless the message was exactly one JSON object.

    The parser skips malformed strings and unmatched brackets the same way it skips type mismatches,
    so the few messages marked as corrupt records get an additional syntax check.
    """
    values = envelope[_ENVELOPE_KEY]
    corrupt_record = envelope["doubtful_text"]
    is_valid_json = (
        corrupt_record.rlike(_VALID_STRINGS_PATTERN)
        & json_object_keys(corrupt_record).isNotNull()
    )
    has_sentinel = (
        envelope["closed"]
        & (size(values) == 2)
        & (get(values, 1)["card_id"] == _ENVELOPE_KEY)
    )
    return when(
        has_sentinel & (corrupt_record.isNull() | is_valid_json), get(values, 0)
    )


def may_be_flagged(value: Column) -> Column:
    """Prefilter raw bytes for flagged messages; much cheaper than parsing, with no false negatives.

    The field name could use Unicode escapes for ASCII letters, so any such escape also matches.
    """
    text = value.cast("string")
    has_escaped_letter = text.contains("\\u00") & text.rlike(r"u00[5-7]")
    return text.rlike(r'"is_high_risk"\s*+:\s*+1') | has_escaped_letter
