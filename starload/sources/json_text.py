"""Delivered JSON files: split a file body into documents and project raw video rows.

A body holds JSON values separated only by optional whitespace (JSON lines, with or without a
final newline, or objects written back to back), or is one JSON array whose elements are the
documents. Spark's JSON reader returns only the first of several back-to-back objects, so the
split runs as a Python function over file bodies: one file is one row, and a Python process holds
only the 100 rows that Spark hands it at a time. A body with any part that does not parse (such as a cut-off last
object) gives null, which skips the whole file.

Projection to raw rows is built-in: ``json_tuple`` takes the top-level keys ``DATETIME``,
``VIDEOTITLE`` and ``EVENTS`` case-sensitively; strings give their text, numbers and booleans
their JSON text, and missing keys, JSON null and non-objects give null.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import schemas
from starload._shipping import ship_by_value

ship_by_value(__name__)

_JSON_SPACE = re.compile(r"[ \t\n\r]*")


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def split_body(body: str | None) -> list[str] | None:
    """Documents of one body as JSON texts, or None when any part fails to parse."""
    if body is None:
        return None
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    texts: list[str] = []
    first = None  # only the first value is kept parsed: it decides the one-array case
    pos = _JSON_SPACE.match(body, 0).end()
    end = len(body)
    while pos < end:
        try:
            value, stop = decoder.raw_decode(body, pos)
        except (ValueError, RecursionError):  # the latter for very deep nesting
            return None
        if not texts:
            first = value
        texts.append(body[pos:stop])
        pos = _JSON_SPACE.match(body, stop).end()
    if len(texts) == 1 and isinstance(first, list):
        return _element_texts(texts[0], len(first), decoder)
    return texts


def _element_texts(array: str, count: int, decoder: json.JSONDecoder) -> list[str]:
    """The texts of the ``count`` elements of a JSON array that is known to parse."""
    texts, pos = [], 1
    for _ in range(count):
        pos = _JSON_SPACE.match(array, pos).end()
        _, stop = decoder.raw_decode(array, pos)
        texts.append(array[pos:stop])
        pos = _JSON_SPACE.match(array, stop).end() + 1  # past the comma
    return texts


# ``split_body`` as a column function. Not an Arrow one, whose batches of 10,000 rows would hold
# gigabytes of bodies. Spark copies a deterministic function into every filter on its result, and
# would split each body again there in a second process.
split_documents = F.udf(split_body, T.ArrayType(T.StringType()), useArrow=False).asNondeterministic()


RAW_KEYS = ("DATETIME", "VIDEOTITLE", "EVENTS")


def with_documents(files: DataFrame) -> DataFrame:
    """``files`` plus ``documents`` (null for a bad file) and ``loaded``."""
    return (files.withColumn("documents", split_documents(F.col("body")))
            .withColumn("loaded", F.col("documents").isNotNull()))


def file_verdicts(files: DataFrame) -> DataFrame:
    """One row per file: ``file_name, loaded, documents`` (null count for a bad file)."""
    judged = with_documents(files)
    return judged.select("file_name", "loaded",
                         F.when(F.col("loaded"), F.size("documents").cast("long"))
                         .alias("documents"))


def documents(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document of every good file: ``file_name, doc_no, document``."""
    judged = with_documents(files).where("loaded")
    return (judged.select("file_name", *keep, F.posexplode("documents").alias("pos", "document"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("doc_no"), *keep,
                    "document"))


# A number after one of the raw keys. Spark's JSON functions rewrite numbers (206.50 as 206.5); as
# strings they keep their text.
_RAW_NUMBER = (r'("(?:' + "|".join(RAW_KEYS) + r')"\s*:\s*)'
               r'(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)')


def project_raw(docs: DataFrame, document: str = "document") -> DataFrame:
    """Add ``datetime, videotitle, events`` taken from each document's top-level keys."""
    text = F.regexp_replace(F.col(document), _RAW_NUMBER, '$1"$2"')
    return docs.select(*docs.columns, F.json_tuple(text, *RAW_KEYS)
                       .alias("datetime", "videotitle", "events"))


def unwrap_envelopes(docs: DataFrame) -> DataFrame:
    """Add ``datetime, videotitle, events`` taken from ``row.values`` of each change envelope."""
    values = ", ".join(f"{key}: string" for key in RAW_KEYS)
    row = F.from_json("document", f"row struct<values: struct<{values}>>")["row"]["values"]
    return docs.select(*docs.columns, *[row[key].alias(key.lower()) for key in RAW_KEYS])


def over_limit() -> Column:
    """True when a raw value exceeds the raw table's character limit."""
    checks = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in schemas.RAW_LIMITS.items()]
    return checks[0] | checks[1] | checks[2]
