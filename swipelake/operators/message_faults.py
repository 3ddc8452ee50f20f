"""What senders put into their messages, as against what the schema expects of them.

Decoding is strict and quiet: it skips an unknown field and nulls one of the wrong type. These
operators bring both to light, and recover the numbers that were merely spelled the wrong way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StringType

from swipelake.operators.common import with_column_once
from swipelake.operators.messages import decode_messages
from swipelake.schemas import POSITION_SCHEMA, TRANSACTION_SCHEMA, build_schema

# The JSON types that decode into a column of each type.
ACCEPTED_JSON_TYPES = {
    StringType(): ["null", "string"],
    DoubleType(): ["null", "integer", "number"],
    IntegerType(): ["null", "integer"],
}
NUMERIC_FIELDS = [
    field.name for field in TRANSACTION_SCHEMA if field.dataType != StringType()
]

# Spellings of the flag that leave no doubt about what the sender meant.
FLAG_LITERALS = {1: ["1", "1.0", "true"], 0: ["0", "0.0", "false"]}

_DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Each top-level field and JSON type that occurs, how often, and from when to when.

    ``status`` is EXPECTED, WRONG_TYPE or UNKNOWN_FIELD. A ``first_seen_at`` well after the start of
    the feed dates the change on the sender's side.
    """
    fields = from_json(col("msg_value").cast("string"), "map<string, variant>")
    accepted = map_from_arrays(
        lit(TRANSACTION_SCHEMA.names),
        array(
            *(lit(ACCEPTED_JSON_TYPES[field.dataType]) for field in TRANSACTION_SCHEMA)
        ),
    )
    fits = array_contains(accepted[col("field_name")], col("json_type"))
    status = when(fits, "EXPECTED").when(~fits, "WRONG_TYPE").otherwise("UNKNOWN_FIELD")
    return (
        decode_messages(messages)
        .filter("is_readable")
        .select("msg_time", explode(fields).alias("field_name", "value"))
        .withColumn("json_type", _json_type(col("value")))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen_at"),
            F.max("msg_time").alias("last_seen_at"),
        )
        .withColumn("status", status)
    )


def _json_type(value: Column) -> Column:
    names = {
        "STRING": "string",
        "BIGINT": "integer",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    family = substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)
    by_family = map_from_arrays(lit(list(names)), lit(list(names.values())))
    return coalesce(by_family[family], lit("null"))


def repair_mistyped(messages: DataFrame) -> DataFrame:
    """The messages with a number or flag of the wrong JSON type, decoded as they were meant.

    A flag sent as ``"1"`` or ``true`` raises no alert, and an amount sent as text makes a dead
    letter. Only spellings with one possible meaning are repaired; ``repaired_fields`` lists them.
    """
    as_text = build_schema(**dict.fromkeys(NUMERIC_FIELDS, StringType()))
    incomplete = decode_messages(messages).filter(
        col("is_readable") & greatest(*map(isnull, NUMERIC_FIELDS))
    )
    spelled = from_json(col("msg_value").cast("string"), as_text)
    meant = {
        name: (_parse_flag if name == "is_high_risk" else _number)(
            trim(col("spelled")[name])
        )
        for name in NUMERIC_FIELDS
    }
    repairs = [
        when(isnull(name) & value.isNotNull(), name) for name, value in meant.items()
    ]
    return (
        with_column_once(incomplete, "spelled", spelled)
        .withColumn("repaired_fields", concat_ws(",", *repairs))
        .filter(col("repaired_fields") != "")
        .withColumns({name: coalesce(name, value) for name, value in meant.items()})
        .select(*POSITION_SCHEMA.names, *TRANSACTION_SCHEMA.names, "repaired_fields")
    )


def _number(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _parse_flag(text: Column) -> Column:
    return coalesce(
        *(when(text.isin(ways), flag) for flag, ways in FLAG_LITERALS.items())
    )
