"""Landing files: newline-delimited JSON objects in dated folders.

The landing area can be read two ways: from a listing table of objects
(``object_key, body, size_bytes, last_modified``) or from the files
themselves. Either way a file is one whole-text value that is split into
lines inside the task that read it, so no line ever crosses a shuffle before
it is tagged with its file and position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC = "wallet-transactions"
SUFFIX = ".json"

# The completeness check wraps a line as ``[line,"<mark>"]``: the result is a
# two-element array ending in the mark only when the line is exactly one JSON
# value, since anything after a complete value either breaks the array or
# shifts the mark. The mark is a control character no payload carries.
_MARK = "\u0000#"
_MARK_JSON = '"\\u0000#"'


def is_data_key(key: Column, name_contains: str = TOPIC, suffix: str = SUFFIX) -> Column:
    """Keys of data files: contain the topic name and end with the suffix."""
    return key.contains(name_contains) & key.endswith(suffix)


def non_empty_lines(body: Column) -> Column:
    """Array of the non-empty lines of a text: split on line feeds, one
    trailing carriage return removed per line, empty lines dropped."""
    lines = F.transform(
        F.split(body, "\n"), lambda x: F.when(x.endswith("\r"), F.left(x, F.length(x) - 1)).otherwise(x)
    )
    return F.filter(lines, lambda x: x != F.lit(""))


def all_lines(body: Column) -> Column:
    """Array of all lines of a text whose lines all end in a line feed, unchanged."""
    parts = F.split(body, "\n")
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def tagged_lines(files: DataFrame, key: str = "object_key", body: str = "body",
                 lines: Callable[[Column], Column] = non_empty_lines) -> DataFrame:
    """(file_name, line_no, line): one row per line, numbered from 1."""
    return files.select(
        F.col(key).alias("file_name"),
        F.posexplode(lines(F.col(body))).alias("_pos", "line"),
    ).select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def is_complete_json(line: Column) -> Column:
    """True when the text is exactly one JSON value (white space around it
    allowed); truncated values and text after a value are not."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("," + _MARK_JSON + "]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.coalesce(
        (F.size(items) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARK)),
        F.lit(False),
    )


def scan_landing_table(landing: DataFrame, name_contains: str = TOPIC,
                       suffix: str = SUFFIX) -> DataFrame:
    """Lines of the data files in a landing listing table."""
    return tagged_lines(landing.where(is_data_key(F.col("object_key"), name_contains, suffix)))


def scan_landing_dir(spark: SparkSession, root: str, name_contains: str = TOPIC,
                     suffix: str = SUFFIX, folder: str | None = None,
                     lines: Callable[[Column], Column] = non_empty_lines) -> DataFrame:
    """Lines of the data files under a landing folder, keyed by their path
    relative to ``root``. Each file is read whole (landing files are small by
    construction: a file closes after a few records). ``folder`` narrows the scan;
    for the folder that a stream writes to, only committed files count."""
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*" + suffix)
        .text(folder or root, wholetext=True)
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"))
    )
    return tagged_lines(
        files.select(relative_key(F.col("_path"), root).alias("object_key"), "body")
        .where(is_data_key(F.col("object_key"), name_contains, suffix)),
        lines=lines,
    )


def relative_key(path: Column, root: str) -> Column:
    """Object key of a file: its path with the root folder (and any URI
    scheme) removed."""
    stripped = root.rstrip("/")
    bare = stripped.split("://", 1)[-1].lstrip("/")
    return F.regexp_replace(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + _escape(bare) + "/", "")


def _escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in "_/" else c for c in text)


def landing_day(key: Column) -> Column:
    """The day of the folder (year=/month=/day=) that an object lies in, or NULL."""
    pattern = r"year=(\d{4})/month=(\d{2})/day=(\d{2})"
    parts = F.regexp_extract(key, pattern, 0)
    return F.when(parts != "", F.try_to_date(F.regexp_replace(parts, pattern, "$1-$2-$3"), "yyyy-MM-dd"))


def file_stats(landing: DataFrame, name_contains: str = TOPIC, suffix: str = SUFFIX) -> DataFrame:
    """Per landing day folder (year=/month=/day= in the key; other keys form a
    NULL-date group): objects, data files, non-empty lines of data files,
    bytes of all objects and the most lines in one data file."""
    is_data = is_data_key(F.col("object_key"), name_contains, suffix)
    lines = F.when(is_data, F.size(non_empty_lines(F.col("body"))))
    return landing.groupBy(landing_day(F.col("object_key")).alias("landing_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.count_if(is_data).cast("bigint").alias("data_files"),
        F.coalesce(F.sum(lines), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.max(lines).cast("bigint").alias("max_lines_per_file"),
    )
