"""JSON-lines feed reader (batch and streaming).

The schema is fixed, never inferred. A line that does not parse against it
becomes a row whose ``_corrupt_record`` holds the raw text, so one bad line never
fails the read. Lines are split on ``\\n`` only, as the feed joins a file's lines
with ``\\n``. Every row also carries ``_source_file``, the file's path relative to
the landing root, taken from the scan's hidden ``_metadata.file_path`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schema import CORRUPT_COLUMN, FEED_SCHEMA, SOURCE_FILE_COLUMN
from meterline.session import prepare

#: What opening a landed file is taken to cost, in bytes read. By Spark's own value a task gets 32 small files at most.
OPEN_COST = 1 << 20
#: Streams skip files this much older than the newest one seen: a century, so none.
MAX_FILE_AGE = "36500d"


def _reader_options(schema: T.StructType) -> dict[str, str]:
    marker = CORRUPT_COLUMN if CORRUPT_COLUMN in schema.fieldNames() else None
    opts = {"mode": "PERMISSIVE", "lineSep": "\n", "recursiveFileLookup": "true"}
    if marker:
        opts["columnNameOfCorruptRecord"] = marker
    return opts


def _root_path(root: str) -> str:
    """The path part of a landing root, without scheme and trailing slash."""
    path = root
    if "://" in path:
        path = path.split("://", 1)[1]
        path = path[path.index("/"):] if "/" in path else ""
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


def decoded_path(file_uri: Column) -> Column:
    """A scanned file's URI with its percent-escapes decoded (``%20`` → space).

    ``+`` is kept literal: it is escaped first, because ``url_decode`` would
    otherwise read it as a space. Decoding costs more than parsing a line, and
    this is worked out for every row, so URIs without escapes are left as they are.
    """
    escaped = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return F.when(F.contains(file_uri, F.lit("%")), escaped).otherwise(file_uri)


def relative_file(file_uri: Column, root: str) -> Column:
    """The part of a scanned file's decoded URI after the landing root's path.

    This is worked out for every row. A local URI without escapes after the root
    is simply cut, which is much cheaper than to decode and search it.
    """
    prefix = _root_path(root) + "/"
    path = decoded_path(file_uri)
    start = F.locate(prefix, path)
    searched = F.when(start > 0, path.substr(start + len(prefix), F.length(path)))
    local = f"file://{prefix}"
    rest = F.substring(file_uri, len(local) + 1, 2**31 - 1)
    return F.when(file_uri.startswith(local) & ~F.contains(rest, F.lit("%")), rest).otherwise(searched)


def read_json(spark: SparkSession, root: str, schema: T.StructType = FEED_SCHEMA, paths: list[str] | None = None) -> DataFrame:
    """Read every JSON-lines file under ``root`` (or only ``paths`` below it).

    Returns the schema's columns plus ``_source_file``. All schema columns are
    parsed, so whether a line is corrupt never depends on which columns a later
    step reads.
    """
    prepare(spark).conf.set("spark.sql.files.openCostInBytes", str(OPEN_COST))
    reader = spark.read.schema(schema).options(**_reader_options(schema))
    targets = [f"{root.rstrip('/')}/{p}" for p in paths] if paths is not None else [root]
    if not targets:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(SOURCE_FILE_COLUMN, T.StringType())]))
    df = reader.json(targets)
    return df.select(*schema.fieldNames(), relative_file(F.col("_metadata.file_path"), root).alias(SOURCE_FILE_COLUMN))


def read_json_stream(
    spark: SparkSession,
    root: str,
    schema: T.StructType = FEED_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over JSON-lines files landing under ``root``.

    Files are taken oldest first, each once; the checkpoint of the writing
    query records which files were consumed. A file is taken however old its
    modification time is when it lands.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema).options(**_reader_options(schema)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.json(root)
    return df.select(*schema.fieldNames(), relative_file(F.col("_metadata.file_path"), root).alias(SOURCE_FILE_COLUMN))
