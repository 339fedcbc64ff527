"""Staged CSV files: the loader's dialect, file verdicts and per-record judgement.

The dialect: a header line, then one record per line; records end at a line feed outside quotes;
fields are separated by commas; a field that starts with a double quote is quoted, a doubled
quote inside it stands for one quote and commas and line feeds inside it are data. An unquoted
empty field and the unquoted text ``\\N`` are null (``NULL`` too with the explicit null token);
a quoted empty field is the empty string. Nothing is trimmed.

Parsing is three built-in regular expressions and higher-order array functions over each file
body, so it runs inside the JVM in the scan stage: one file is one row, and a whole-file verdict
needs no shuffle. The tokenizer is lenient (it always makes progress); a quoted field that is not
closed, or has text after its closing quote, is flagged as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload import schemas

# One quoted field up to (not including) its closing quote.
_QUOTED_OPEN = r'"[^"]*+(?:""[^"]*+)*+'
# A field: quoted (closed, possibly followed by stray text, or unclosed to the end) or unquoted.
_FIELD = rf'(?:{_QUOTED_OPEN}(?:"[^,\n]*+|\z)|[^,\n"][^,\n]*+)?'
_RECORD = rf'{_FIELD}(?:,{_FIELD})*+'
# Each record and field is matched with the separator before it; the text gets one leading
# separator, so no match is empty (an empty match would make the scan skip a character).
RECORD_RE = rf'\n({_RECORD})'
FIELD_RE = rf',({_FIELD})'
CLOSED_QUOTED_RE = rf'\A{_QUOTED_OPEN}"\z'
# A line that starts a record and ends inside a quoted field.
UNCLOSED_RE = rf'\A(?:(?:{_QUOTED_OPEN}"[^,\n]*+|[^,\n"][^,\n]*+)?,)*+{_QUOTED_OPEN}\z'

# Unquoted texts read as null.
DEFAULT_NULL_TOKENS = ("\\N",)
EXPLICIT_NULL_TOKENS = ("\\N", "NULL")

RAW_COLUMNS = ("datetime", "videotitle", "events")


def _data_text(body: Column) -> Column:
    """Text after the header line."""
    cut = F.instr(body, "\n")
    return F.when(cut == 0, F.lit("")).otherwise(F.substring(body, cut + 1, F.length(body)))


def parse_records(body: Column, null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS) -> Column:
    """Array of records of a file body.

    Each record is ``struct<text: string, values: array<string>, malformed: boolean>``: its raw
    text, its decoded field values, and whether a quoted field is unclosed or followed by stray
    text. Fields are tokenised once per record and read by both the decoder and the check.
    """
    data = _data_text(body)
    texts = F.when(data == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit("\n"), F.regexp_replace(data, r"\n\z", "")),
                             F.lit(RECORD_RE), 1))
    return parse_texts(texts, null_tokens)


def parse_texts(texts: Column, null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS) -> Column:
    """Parse an array of record texts, as in ``parse_records``."""
    def tokenise(rec: Column) -> Column:
        return F.struct(rec.alias("text"), F.regexp_extract_all(
            F.concat(F.lit(","), rec), F.lit(FIELD_RE), 1).alias("tokens"))

    def judge(rec: Column) -> Column:
        tokens = rec["tokens"]
        values = F.transform(tokens, lambda t: _decode_lambda(t, null_tokens))
        malformed = F.exists(tokens, lambda t: t.startswith('"') & ~t.rlike(CLOSED_QUOTED_RE))
        return F.struct(rec["text"].alias("text"), values.alias("values"),
                        malformed.alias("malformed"))

    return F.transform(F.transform(texts, tokenise), judge)


def _decode_lambda(t: Column, null_tokens: tuple[str, ...]) -> Column:
    # Inside a lambda the column has no name, so slice with functions rather than SQL text.
    quoted = t.startswith('"')
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    unquoted_null = (t == "") | t.isin(*null_tokens)
    return (F.when(quoted, F.when(t.rlike(CLOSED_QUOTED_RE), inner))
            .when(~unquoted_null, t))


def _over_limit(values: Column) -> Column:
    checks = [F.coalesce(F.length(F.get(values, i)) > limit, F.lit(False))
              for i, limit in enumerate(schemas.RAW_LIMITS[c] for c in RAW_COLUMNS)]
    return checks[0] | checks[1] | checks[2]


def strict_bad(record: Column) -> Column:
    """A record that makes its whole file bad: not three fields, malformed, or over a limit."""
    values = record["values"]
    return (F.size(values) != 3) | record["malformed"] | _over_limit(values)


def with_records(files: DataFrame, null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS
                 ) -> DataFrame:
    """``files`` plus ``records`` (parsed) and ``loaded`` (no strict-bad record)."""
    parsed = files.withColumn("records", parse_records(F.col("body"), null_tokens))
    return parsed.withColumn("loaded", ~F.exists("records", strict_bad))


def file_verdicts(files: DataFrame) -> DataFrame:
    """One row per file: ``file_name, loaded, records`` (records null for a skipped file)."""
    judged = with_records(files)
    return judged.select(
        "file_name", "loaded",
        F.when(F.col("loaded"), F.size("records").cast("long")).alias("records"))


def good_records(files: DataFrame, null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of every good file: ``file_name, record_no, datetime, videotitle, events``.

    A file with any bad record gives no rows. ``record_no`` counts data records from 1.
    """
    judged = with_records(files, null_tokens).where("loaded")
    exploded = judged.select("file_name", *keep, F.posexplode("records").alias("pos", "rec"))
    values = F.col("rec.values")
    return exploded.select(
        "file_name", (F.col("pos") + 1).cast("long").alias("record_no"), *keep,
        *[F.get(values, i).alias(c) for i, c in enumerate(RAW_COLUMNS)])


def judge_records(files: DataFrame) -> DataFrame:
    """Record-by-record judgement of the loader: no file is skipped whole.

    Short records are padded with nulls. ``outcome`` is ``bad`` (more than three fields,
    malformed quoting or a value over its limit; values then null), ``discarded`` (all three
    values null) or ``loaded``. ``record_text`` keeps the record as it stood in the file.
    """
    parsed = files.select("file_name", F.posexplode(parse_records(F.col("body")))
                          .alias("pos", "rec"))
    return judged(parsed.select("file_name", (F.col("pos") + 1).cast("long").alias("record_no"), "rec"))


def judged(parsed: DataFrame) -> DataFrame:
    """The judgement of parsed records, given as ``file_name, record_no, rec``."""
    values = F.col("rec.values")
    bad = (F.size(values) > 3) | F.col("rec.malformed") | _over_limit(values)
    padded = [F.get(values, i) for i in range(3)]
    all_null = padded[0].isNull() & padded[1].isNull() & padded[2].isNull()
    outcome = F.when(bad, "bad").when(all_null, "discarded").otherwise("loaded")
    return parsed.select(
        "file_name", "record_no", outcome.alias("outcome"),
        *[F.when(~bad, padded[i]).alias(c) for i, c in enumerate(RAW_COLUMNS)],
        F.col("rec.text").alias("record_text"))
