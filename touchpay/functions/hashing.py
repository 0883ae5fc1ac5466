"""Digests: identifier hashes for matching, stable event ids, user-order keys, test codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchpay.functions.text import is_blank, strip


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col, 256)


def hash_identifier(col: Column) -> Column:
    """SHA-256 of the lower-cased, trimmed text; NULL stays NULL."""
    return sha256_hex(strip(F.lower(col)))


def event_id(destination: str, order_id: Column) -> Column:
    """SHA-256 of ``destination|Purchase|order_id``; NULL for a blank order id.

    Case and leading zeros of the order id are kept, so repeats of an order share an id
    and a receiver can drop them.
    """
    text = F.concat(F.lit(f"{destination}|Purchase|"), order_id)
    return F.when(~is_blank(order_id), sha256_hex(text))


def order_key(user_id: Column, order_id: Column) -> Column:
    """MD5 hex of the decimal user id followed by the decimal order id; NULL if either is NULL.

    Not unique: ``(1, 23)`` and ``(12, 3)`` collide.
    """
    return F.md5(F.concat(user_id.cast("string"), order_id.cast("string")))


def event_test_code(destination: str) -> Column:
    """``TEST_`` and the zero-padded lower-case hex CRC-32 of the destination id."""
    crc = F.lpad(F.lower(F.hex(F.crc32(F.lit(destination)))), 8, "0")
    return F.concat(F.lit("TEST_"), crc)
