"""CSV sources and sinks for the sales feeds.

All fields are read as text and nothing is trimmed, so padding, tabs and leading zeros
survive; the feed's NA tokens become null afterwards with an expression, because
Spark's ``nullValue`` takes a single token.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.numbers import decimal_text
from saleslake.functions.text import na_to_null
from saleslake.operators.cleaning import FEED_COLUMNS

RAW_FEED_SCHEMA = ", ".join(f"`{c}` string" for c in (*FEED_COLUMNS, "src_file", "src_line"))

_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading: an empty unquoted field is null, a quoted empty field ("") an empty string.
_READ_OPTIONS = {**_TEXT_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


class FeedReadError(ValueError):
    """A landed file that cannot be read: missing, empty, malformed or lacking columns."""


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> str:
    """Headed CSV with no index column; null is an empty field and text is written as is."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).options(**_TEXT_OPTIONS).option("nullValue", "")
     .option("quoteAll", "false").csv(path))
    return path


def read_text_csv(spark: SparkSession, path: str, schema: str, multiline: bool = True) -> DataFrame:
    """Headed CSV files with every field as text; quoted fields may hold line breaks."""
    return (spark.read.options(**_READ_OPTIONS).option("multiLine", str(multiline).lower())
            .option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
            .schema(schema).csv(path))


def scan_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """A folder of headed sales feed files: every line, all text, NA tokens as null."""
    raw = read_text_csv(spark, path, RAW_FEED_SCHEMA)
    return raw.select(*[na_to_null(c).alias(c) for c in (*FEED_COLUMNS, "src_file")],
                      na_to_null("src_line").cast("long").alias("src_line"))


# --- typed reader with per-file checks ---------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        raise FeedReadError(f"{path}: missing path")
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath().toString()
        name = p.rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        if not name.endswith(".csv"):
            raise FeedReadError(f"{p}: not a CSV file")
        out.append((p, st.getLen()))
    return sorted(out)


def _layouts(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The different header lines of a folder's files, as fields, each with the files that have it.

    Tasks read the lines; a file's header is the first line of the split that starts the file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    headers = (lines.filter(F.col("_metadata.file_block_start") == 0).groupBy(F.col("_metadata.file_path").alias("file"))
               .agg(F.first("value").alias("header")))
    found = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return sorted(([field.strip('"') for field in row["header"].lstrip("\ufeff").split(",")], [*map(unquote, row["files"])])
                  for row in found)


def scan_csv_typed(spark: SparkSession, path: str, required=FEED_COLUMNS) -> DataFrame:
    """Cleaned batch files (one per batch, the batch id in the file or folder name).

    Fails with a distinct error for a missing path, an empty file, a file lacking
    required columns (listed) and a line with the wrong number of fields (Spark's
    FAILFAST mode names the file). Extra columns are dropped. Text columns keep
    leading zeros with NA tokens null; Quantity, Price and Total are doubles when the
    whole trimmed text is a decimal number.
    """
    files = _list_files(spark, path)
    if not files:
        raise FeedReadError(f"{path}: no CSV files")
    for file, size in files:
        if size == 0:
            raise FeedReadError(f"{file}: empty file")
    layouts = _layouts(spark, path)
    for cols, group in layouts:
        missing = [c for c in required if c not in cols]
        if missing:
            raise FeedReadError(f"{group[0]}: missing required columns {missing}")
    parts = []
    for cols, group in layouts:
        schema = ", ".join(f"`{c}` string" for c in cols)
        df = (spark.read.options(**_READ_OPTIONS).option("mode", "FAILFAST").option("columnPruning", "false")
              .schema(schema).csv(group))
        parts.append(df.select(*[F.col(c) for c in required],
                               # the path is encoded: %20 is no number
                               F.regexp_replace("_metadata.file_path", "%[0-9A-Fa-f]{2}", " ").alias("_file")))
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    batch_id = F.regexp_extract("_file", r"([0-9]+)(?:\.csv)?/?[^0-9/]*$", 1)
    batch_id = F.coalesce(F.nullif(F.regexp_extract("_file", r"batch_id=([0-9]+)", 1), F.lit("")), batch_id)
    return raw.select(
        batch_id.cast("long").alias("batch_id"),
        *[na_to_null(c).alias(c) for c in ("Order_ID", "Date", "Product", "Region")],
        *[decimal_text(na_to_null(c)).alias(c) for c in ("Quantity", "Price", "Total")],
    )


def file_date(path_col: str = "src_file") -> F.Column:
    """The ``yyyyMMdd`` date just before ``.csv`` at the end of a landed file's path."""
    digits = F.regexp_extract(F.col(path_col), r"([0-9]{8})\.csv$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
