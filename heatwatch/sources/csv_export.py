"""Scan logger CSV exports, many files in one read.

Each file has a header line that names its columns. Files need ``timestamp``
and ``value``, wherever they stand; every further column is passed through.
Files with the same header form one layout and are read together by it.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.functions import coerce_number, parse_mdy_hm, site_from_file_name
from heatwatch.sources.export import evaluate_once

REQUIRED = ("timestamp", "value")

# Columns that the scan adds; a file's own column of that name gets a number.
_ADDED = ("file_name", "site", "date_time")


# Files whose first lines are read at the same time.
_OPEN_FILES = 32


def column_names(header: str) -> list[str]:
    """Distinct column names for a header line; unnamed and repeated columns are numbered."""
    names, taken = [], {name: 1 for name in _ADDED}
    for at, cell in enumerate(next(csv.reader([header.removeprefix("\ufeff")]), []), start=1):
        name = cell or f"column_{at}"
        taken[name.lower()] = n = taken.get(name.lower(), 0) + 1
        names.append(name if n == 1 else f"{name}_{n}")
    return names


def first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """The first line of each text file, read without the rest of the file; empty if there is none.

    Classes are looked up once: each look-up is several calls to the JVM, which
    took as long as the reading.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    Path, Reader, Lines = jvm.org.apache.hadoop.fs.Path, jvm.java.io.InputStreamReader, jvm.java.io.BufferedReader

    def read(path: str) -> str:
        file = Path(path)
        stream = file.getFileSystem(conf).open(file)
        try:
            return Lines(Reader(stream, "UTF-8")).readLine() or ""
        finally:
            stream.close()

    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        return list(pool.map(read, paths))


def export_layouts(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """Header lines of the export files under ``path``, each with its files.

    Files are listed without their content, and each is opened for its first
    line only, many at a time. The driver holds one name per file, as Spark's own
    file listing does.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("_metadata.file_path").alias("file")).orderBy("file").collect()
    layouts: dict[str, list[str]] = {}
    for row, header in zip(files, first_lines(spark, [f.path for f in files]), strict=True):
        layouts.setdefault(header, []).append(row.file)
    return layouts


def read_export_csv(spark: SparkSession, path: str | list[str], site: str | DataFrame | None = None) -> DataFrame:
    """All export files under ``path``: their columns as text, the decoded file name and the site.

    Columns are bound by name, and those a file lacks are NULL. Lines with too
    few fields end in NULLs. ``site`` names the site of all files, or is a table
    (file_name, site) that names each file's; without it, the file name does.
    A file whose header lacks ``timestamp`` or ``value`` raises a ValueError.
    """
    layouts = export_layouts(spark, path) if path else {}
    tables = []
    for header, files in layouts.items():
        names = column_names(header)
        if not set(REQUIRED) <= set(names):
            raise ValueError(f"no timestamp or value column in {', '.join(files[:5])}")
        schema = ", ".join(f"`{name.replace('`', '``')}` STRING" for name in names)
        table = (
            spark.read.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
            .schema(schema)
            .csv(path)
        )
        if len(layouts) > 1:  # Spark leaves out the files of other layouts when it lists them
            table = table.where(F.col("_metadata.file_path").isin(files))
        tables.append(table.withColumn("file_name", F.try_url_decode(F.col("_metadata.file_name"))))
    if not tables:
        tables = [spark.createDataFrame([], "timestamp STRING, value STRING, file_name STRING")]
    exports = tables[0]
    for table in tables[1:]:
        exports = exports.unionByName(table, allowMissingColumns=True)
    if isinstance(site, DataFrame):
        return exports.join(site.select("file_name", "site"), "file_name", "left")
    return exports.withColumn("site", F.lit(site) if site is not None else site_from_file_name(F.col("file_name")))


def stream_export_csv(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """Paths of the export files arriving in ``path``, a bounded number per micro-batch."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("maxFilesPerTrigger", str(files_per_batch))
        .load(path)
        .select("path")
    )


def export_raw_data(exports: DataFrame, pass_through: bool = True) -> DataFrame:
    """Parsed readings of all months, tagged by site, with or without pass-through columns.

    Lines lacking a parsed time or a number are dropped; empty fields are NULL.
    Without ``pass_through`` only ``site``, ``date_time`` and ``value`` are
    produced, so the scan skips the other columns (comments can be long).
    """
    extra = [f"`{c}`" for c in exports.columns if c not in (*REQUIRED, *_ADDED)] if pass_through else []
    parsed = exports.select(
        *(["timestamp"] if pass_through else []),
        coerce_number(F.col("value")).alias("value"),
        *extra,
        parse_mdy_hm(F.col("timestamp")).alias("date_time"),
        "site",
    )
    return evaluate_once(parsed).where(F.col("date_time").isNotNull() & F.col("value").isNotNull())
