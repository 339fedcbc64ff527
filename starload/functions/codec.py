"""Strict decoding of delivered payloads: standard base64, then UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 alphabet with padding only at the end; the length check completes the test.
_BASE64_SHAPE = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def is_base64(text: Column) -> Column:
    """True for standard, padded base64 (Spark's decoder alone also accepts unpadded text)."""
    return text.rlike(_BASE64_SHAPE) & (F.length(text) % 4 == 0)


def decode_base64_utf8(text: Column) -> Column:
    """Base64 text decoded to a UTF-8 string; null when either step fails."""
    raw = F.when(is_base64(text), F.try_to_binary(text, F.lit("base64")))
    as_text = raw.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)
