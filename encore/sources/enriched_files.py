"""Enriched tracks as JSON Lines and as headered CSV.

JSON keeps every column exactly, nulls written out. CSV joins the three list columns with
a pipe and quotes fields as needed; reading it back splits and strips the lists again. A
pipe inside a list item splits that item (a known loss of the format).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import join_list, split_list

# Quote with '"', escape a quote by doubling it, keep surrounding white space, and read an
# unquoted empty field as null and a quoted empty field as the empty string.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""', "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}

CSV_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if f.name in schemas.ARRAY_COLUMNS else f.dataType, f.nullable)
    for f in schemas.ENRICHED.fields])


def write_enriched_json(df: DataFrame, path: str) -> None:
    df.select(*schemas.ENRICHED_COLUMNS).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_enriched_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ENRICHED).option("mode", "FAILFAST").json(path)


def write_enriched_csv(df: DataFrame, path: str) -> None:
    cols = [join_list(c).alias(c) if c in schemas.ARRAY_COLUMNS else F.col(c) for c in schemas.ENRICHED_COLUMNS]
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read enriched CSV back; an empty text field is null, lists are split and stripped."""
    raw = spark.read.schema(CSV_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    text = {f.name for f in CSV_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    cols = []
    for c in schemas.ENRICHED_COLUMNS:
        if c in schemas.ARRAY_COLUMNS:
            cols.append(split_list(c).alias(c))
        elif c in text:
            cols.append(F.nullif(F.col(c), F.lit("")).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)
