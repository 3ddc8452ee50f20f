"""Pseudonymise IDs with keyed tokens that support joins and grouping but cannot be reversed."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, get, lit, sha2, unhex

TOKEN_COLUMNS = {
    "transaction_id": "transaction_token",
    "card_id": "card_token",
    "customer_id": "customer_token",
}

# SHA-256 block size and the HMAC inner and outer pads (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def tokenise_ids(df: DataFrame, secret: str) -> DataFrame:
    """Replace each ID with the hex-encoded HMAC-SHA-256 of ``<column name>:<id>``.

    Null IDs stay null. The key is passed to tasks as data because Spark would expose a literal in
    query plans and event logs.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key_block = key.ljust(_BLOCK_BYTES, b"\0")
    padded_keys = [
        bytes(byte ^ pad for byte in key_block) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    keys_df = df.sparkSession.createDataFrame([(padded_keys,)], "keys array<binary>")

    def compute_hmac(name: str) -> Column:
        message = concat(lit(f"{name}:"), name).cast("binary")
        inner_hash = unhex(sha2(concat(get("_keys", 0), message), 256))
        return sha2(concat(get("_keys", 1), inner_hash), 256)

    return (
        df.withColumn("_keys", keys_df.scalar())
        .withColumns({name: compute_hmac(name) for name in TOKEN_COLUMNS})
        .drop("_keys")
        .withColumnsRenamed(TOKEN_COLUMNS)
    )
