"""File sources: CSV tables, members of ZIP archives and dated daily files."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.session import ship_package


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None, upper_headers: bool = False) -> DataFrame:
    """CSV with a header and quoted commas.  With ``upper_headers`` the header names are
    trimmed and upper-cased (as the feed exports write them inconsistently); with a
    schema, columns are cast by name and unreadable values become null."""
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    if upper_headers:
        df = df.toDF(*[c.strip().upper() for c in df.columns])
    if schema is None:
        return df
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


MEMBER_SCHEMA = StructType([StructField("archive", StringType()), StructField("member", StringType()),
                            StructField("content", StringType())])


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        archives, members, contents = [], [], []
        for path, blob in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            name = posixpath.basename(path)
            try:
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        archives.append(name)
                        members.append(posixpath.basename(info.filename))
                        contents.append(zf.read(info).decode("utf-8", errors="replace"))
            except zipfile.BadZipFile:
                archives.append(name)
                members.append(None)
                contents.append(None)
        yield pa.RecordBatch.from_arrays([pa.array(archives, pa.string()), pa.array(members, pa.string()),
                                          pa.array(contents, pa.string())], names=["archive", "member", "content"])


def read_zip_members(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per file inside each archive (directories skipped, member paths cut to the
    base name).  Archives are read with the binaryFile source and opened on executors; an
    unreadable archive gives one row with null member and content."""
    blobs = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    ship_package(blobs.sparkSession)
    return blobs.mapInArrow(_unzip, MEMBER_SCHEMA)


def read_daily_files(spark: SparkSession, path: str, months: list[str] | None = None,
                     schema: StructType | None = None) -> DataFrame:
    """Scan ``YYYY-MM-DD.csv`` files, adding the date taken from each file name as ``day``;
    ``months`` ('YYYY-MM') keeps only those months, whose files alone are opened."""
    df = read_csv_table(spark, path, schema).withColumn("_file", F.col("_metadata.file_name"))
    df = df.withColumn("day", F.try_to_date(F.regexp_extract("_file", r"(\d{4}-\d{2}-\d{2})\.csv$", 1), "yyyy-MM-dd"))
    if months:
        df = df.where(F.substring("_file", -14, 7).isin(months))
    return df.where(F.col("day").isNotNull()).drop("_file")


def union_snapshots(*dfs: DataFrame) -> DataFrame:
    """Union of snapshot tables aligned by column name; absent columns are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
