"""The CSV extract format of the source systems.

One comma-separated file (or a folder of part files) per table, with a
header line.  Fields bind by position and the header is skipped.  An
unquoted empty field is NULL, a quoted empty string stays ``''``, spaces
inside fields are kept, and a doubled quote escapes a quote.  Any field that
does not convert to its declared type fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.sources.schemas import BRONZE_SCHEMAS, date_formats

# A character that never occurs in the extracts: only an unquoted empty field is NULL.
_NO_NULL_TOKEN = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def source_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.csv"


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the extract goes on over the end of its line: some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_source_csv(spark: SparkSession, path: str, table: str, with_file_name: bool = False) -> DataFrame:
    """Read one extract with its declared schema and date formats, failing on any bad field.

    Large files are read by several tasks, unless quoted fields hold line
    breaks: a record's start can then only be found from the start of its file.
    """
    reader = spark.read.schema(BRONZE_SCHEMAS[table]).options(**_COMMON, **date_formats(table))
    reader = reader.option("multiLine", has_line_breaks(spark, path))
    df = reader.option("mode", "FAILFAST").option("nullValue", _NO_NULL_TOKEN).option("enforceSchema", "true").csv(path)
    if with_file_name:
        df = df.withColumn("_sourceFile", F.col("_metadata.file_name"))
    return df


_RECORD = "_record"


def _parsed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The extract's typed rows; ``_record`` holds the whole text of a broken record and is NULL for a sound one."""
    schema = T.StructType([*BRONZE_SCHEMAS[table].fields, T.StructField(_RECORD, T.StringType())])
    reader = spark.read.schema(schema).options(**_COMMON, **date_formats(table), nullValue=_NO_NULL_TOKEN, enforceSchema=True, columnPruning=False)
    return reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=_RECORD, multiLine=has_line_breaks(spark, path)).csv(path)


def sound_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The typed rows of all records with the right number of fields, each of which converts to its column's type."""
    return _parsed(spark, path, table).where(F.col(_RECORD).isNull()).drop(_RECORD)


def broken_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All other records: ``tableName, firstField, fieldCount, columnName, fieldText, record``.

    ``columnName`` and ``fieldText`` tell the leftmost field that doesn't
    convert; they are NULL if the number of fields is wrong.
    """
    columns = BRONZE_SCHEMAS[table].fieldNames()
    options = {**_COMMON, "header": "false", "nullValue": _NO_NULL_TOKEN}
    texts = F.from_csv(_RECORD, F.lit(", ".join(f"{c} string" for c in columns)), options)
    outside_quotes = F.regexp_replace(_RECORD, '"[^"]*"', "")
    fields = (F.length(outside_quotes) - F.length(F.replace(outside_quotes, F.lit(","), F.lit(""))) + 1).cast("int")
    failing = [F.when(F.col(f"_texts.{c}").isNotNull() & F.col(c).isNull(), F.struct(F.lit(c).alias("name"), F.col(f"_texts.{c}").alias("text"))) for c in columns]
    broken = _parsed(spark, path, table).where(F.col(_RECORD).isNotNull()).withColumns({"_texts": texts, "fieldCount": fields})
    found = broken.withColumn("_failing", F.when(F.col("fieldCount") == len(columns), F.coalesce(*failing)))
    return found.select(
        F.lit(table).alias("tableName"), F.nullif(F.col(f"_texts.{columns[0]}"), F.lit("")).alias("firstField"), "fieldCount",
        F.col("_failing.name").alias("columnName"), F.col("_failing.text").alias("fieldText"), F.col(_RECORD).alias("record"),
    )


# Rows in one file of an extract: compressed files are read by one task each.
FILE_ROWS = 1_000_000


def write_source_csv(df: DataFrame, path: str, table: str, mode: str = "errorifexists", file_rows: int = FILE_ROWS, compression: str = "none") -> None:
    """Write a DataFrame in the extract format: NULL as an empty field, ``''`` as a quoted empty string.

    No file gets more than ``file_rows`` rows.  ``compression`` is one of
    Spark's codecs for text, such as gzip; readers know it by the file's name.
    """
    writer = df.write.mode(mode).options(**_COMMON, **date_formats(table), maxRecordsPerFile=file_rows, compression=compression)
    writer.option("emptyValue", '""').csv(path)


def _first_line_reader():
    """The per-task function reading each file's first line from the file's start only.

    Built as a closure so that Spark ships it to the Python workers by value.
    """

    def first_lines(batches):
        import os

        import pandas as pd
        import pyarrow.fs as pafs

        for batch in batches:
            names, headers = [], []
            for uri in batch["file"]:
                if uri.startswith("file:") and not uri.startswith("file://"):
                    uri = "file://" + uri[len("file:"):]
                fs, path = pafs.FileSystem.from_uri(uri)
                line = b""
                with fs.open_input_stream(path, compression="detect") as stream:
                    while b"\n" not in line:
                        chunk = stream.read(65536)
                        if not chunk:
                            break
                        line += chunk
                names.append(os.path.basename(path))
                headers.append(line.split(b"\n", 1)[0].decode("utf-8").rstrip("\r"))
            yield pd.DataFrame({"file": names, "header": headers})

    return first_lines


def header_fields(spark: SparkSession, path: str) -> DataFrame:
    """The header line of every file under ``path``, split into fields: (file, fields).

    Files are listed from the reader's file index; each task then reads only
    the first line of its files, so the cost grows with the number of files,
    not with their size.
    """
    files = spark.read.text(path).inputFiles()
    listing = spark.createDataFrame([(f,) for f in files], "file string")
    listing = listing.repartition(max(1, min(len(files), spark.sparkContext.defaultParallelism)))
    first = listing.mapInPandas(_first_line_reader(), "file string, header string")
    fields = F.transform(F.split(F.col("header"), ","), lambda f: F.regexp_replace(f, '^"(.*)"$', "$1"))
    return first.select("file", fields.alias("fields"))


def data_line_count(spark: SparkSession, path: str) -> int:
    """Data lines in all files under ``path``: non-empty lines less one header line per file, a record of several lines counting once."""
    if has_line_breaks(spark, path):
        return spark.read.options(**_COMMON, multiLine=True).csv(path).count()
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file"), "value")
    row = lines.agg(
        F.count_if(F.regexp_replace(F.col("value"), "\r$", "") != "").alias("lines"),
        F.count_distinct("file").alias("files"),
    ).collect()[0]
    return int(row["lines"]) - int(row["files"])
