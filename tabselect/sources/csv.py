"""Registry extracts delivered as CSV files with a header row.

Reading uses a declared schema, never inference, so types are the same
for every file and nothing is scanned twice.  Text that holds the
delimiter, quotes or line breaks is quoted; null and empty text stay
distinct (an empty quoted field is empty text, an unquoted empty field is
null); NaN and the infinities round-trip as ``NaN``, ``Infinity`` and
``-Infinity``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = 200_000) -> None:
    """Store ``df`` as headed CSV files of up to ``file_rows`` rows under ``path``.

    Text may hold line breaks, so one task reads a file from its start to its end.
    """
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")}
    (
        df.write.mode(mode)
        .options(**opts)
        .option("maxRecordsPerFile", file_rows)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files under ``path`` with ``schema``; a path that does
    not exist is an error."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    # Spark takes a field that equals its null text for null, an empty quoted one too, so here it is no text that occurs.
    options = CSV_OPTIONS | {"nullValue": "\0", "emptyValue": ""}
    return spark.read.options(**options).schema(schema).csv(path)
