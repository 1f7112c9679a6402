"""Exchange of tables as text: CSV files with a header, and id lists without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.sources.ingest import nan_to_null

# Quotes are doubled inside quoted text; white space and line breaks stay as they are.
CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

ROWS_A_FILE = 100_000  # text with line breaks can't be split, so one task reads a whole file


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files of ``ROWS_A_FILE`` rows at most; NaN is written as null."""
    quoted = {"quoteAll": True, "maxRecordsPerFile": ROWS_A_FILE}
    nan_to_null(df).write.options(**CSV, **quoted).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of ``write_csv``, typed by ``schema``; empty text comes back as null. A malformed line raises an error."""
    return spark.read.options(**CSV, multiLine=True, mode="FAILFAST").schema(schema).csv(path)


def write_ids(ids: DataFrame, path: str) -> None:
    """Write the one text column of ``ids``, a line for each row and no header."""
    ids.write.option("lineSep", "\n").text(path)


def read_ids(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", name)


def listed_policies(lists: dict[str, DataFrame], spine: DataFrame) -> DataFrame:
    """Per policy id on any of ``lists``: which lists name it, how often, and its split in the spine."""
    pn = "policy_number"
    named = [ids.select(pn, F.lit(name).alias("list")) for name, ids in lists.items()]
    rows = named[0]
    for more in named[1:]:
        rows = rows.union(more)
    found = rows.where(~F.col(pn).rlike(r"^[\p{IsWhite_Space}]*$")).groupBy(pn).agg(
        *[F.max(F.when(F.col("list") == name, 1).otherwise(0)).alias(f"on_{name}") for name in lists], F.count("*").alias("times_listed")
    )
    return found.join(spine.select(pn, "split"), pn, "left")
