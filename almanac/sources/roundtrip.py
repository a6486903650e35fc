"""Lossless CSV and JSON exports of the fact and fit tables.

CSV keeps no types, so the writer encodes what plain text would lose: the
measure as a hexadecimal float (every bit, NaN and infinities included),
timestamps as microseconds since the epoch, and each text value behind a
one-character marker so that NULL (no marker) differs from an empty string
and leading or trailing blanks survive. Line breaks and the percent sign in
text are percent-escaped, so every record is one line and Spark can deal
files across tasks by rows. The reader decodes the same way from an
explicit all-text schema. The text is about fifteen times the size of its
gzip form, which takes no longer to write; as a compressed file is read by one
task, files hold a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_MARK = "s"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "escape": '"',
}


# Escapes that keep a text value on one line; the percent sign is escaped first and restored last.
LINE_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def _escape_lines(c):
    for raw, code in LINE_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(code))
    return c


def _unescape_lines(c):
    for raw, code in reversed(LINE_ESCAPES):
        c = F.replace(c, F.lit(code), F.lit(raw))
    return c


def _encode(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.concat(F.lit(TEXT_MARK), _escape_lines(c)).alias(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(c.isNotNull(), F.format_string("%a", c.cast("double"))).alias(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string").alias(field.name)
    return c.cast("string").alias(field.name)


def _decode(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return _unescape_lines(F.expr(f"substr(`{field.name}`, 2)")).alias(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.timestamp_micros(c.cast("long")).alias(field.name)
    return c.cast(field.dataType).alias(field.name)


FILE_ROWS = 1_000_000


def write_exact_csv(df: DataFrame, path: str) -> None:
    encoded = df.select(*[_encode(f) for f in df.schema.fields])
    encoded.write.options(**CSV_OPTIONS, compression="gzip", maxRecordsPerFile=FILE_ROWS).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).schema(text).csv(path)
    return raw.select(*[_decode(f) for f in schema.fields])


JSON_OPTIONS = {
    "encoding": "UTF-8",
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "allowNonNumericNumbers": "true",
}


def write_json(df: DataFrame, path: str) -> None:
    df.write.options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)
