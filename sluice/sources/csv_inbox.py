"""Records of CSV files, read in parallel whatever the size of a file.

A quoted field may hold line breaks, so a line of the file need not be a record.
Spark splits large files into blocks and reads them line by line.  A line starts a
record when the quotes before it in its file are even in number.  Each block counts
its quotes; a running sum over the blocks of a file, one row for each, tells every
block how it starts, and its lines follow from there.  Only lines that belong to a
record of several lines are brought together; all others stay where they were read.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir


def below(folder: str, path: Column) -> Column:
    """A file's path below ``folder``, from the encoded URI that Spark gives for it."""
    plain = re.sub("^[a-z0-9]+:/*", "/", folder).rstrip("/")
    return F.substring_index(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), f"{plain}/", -1)


def files_below(spark: SparkSession, folder: str) -> DataFrame:
    """(file, modified, bytes) of every file below ``folder``, by its path there.

    Spark's readers leave out empty files, so the folder is listed here.  Like them, it
    passes over names that start with a dot or an underscore."""
    if "://" in folder or folder.startswith("file:"):
        system, root = fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", folder))
    else:
        system, root = fs.LocalFileSystem(), folder
    root = root.rstrip("/")
    found = [(f.path[len(root) + 1:], f.mtime_ns // 1000, f.size)
             for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.type == fs.FileType.File]
    shown = [f for f in found if not re.search("(^|/)[._]", f[0])]
    return spark.createDataFrame(shown, "file string, modified long, bytes long").withColumn(
        "modified", F.timestamp_micros("modified"))


def quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """(file, record_no, record) for every record of every file, by its path below ``folder``.

    ``record_no`` counts from 1 and ``record`` is the text as it stands in the file,
    without the line break that ends it.  A quote that is never closed takes in the
    rest of its file.  Empty files have no records."""
    checkpoint_dir(spark)
    block = ["file", "block"]
    # Blocks are read in order, so the ids order the lines of a block.  They are kept
    # with the lines: reading again might number them differently.
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
             .select(below(folder, F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
             .withColumn("odd", quotes(F.col("line")) % 2).checkpoint())

    within = Window.partitionBy(*block).orderBy("id")
    before = F.coalesce(F.sum("odd").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    # How many records start in a block depends on whether it starts within quotes.
    starting = lines.withColumn("before", before)
    counts = starting.groupBy(*block).agg(F.sum("odd").alias("odd"), F.count_if(F.col("before") == 0).alias("outside"),
                                          F.count_if(F.col("before") == 1).alias("inside"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = counts.withColumn("quoted", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    records = F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside"))
    first = opened.withColumn("records", records).select(
        *block, "quoted", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("done"))

    starts = (F.col("before") == F.col("quoted")).cast("int")
    numbered = starting.join(first, block).withColumn("starts", starts).withColumn(
        "record_no", F.col("done") + F.sum("starts").over(within))
    # A record of one line starts outside quotes and ends outside them.
    alone = (F.col("starts") == 1) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "id", "line")))
    joined = (numbered.where(~alone).groupBy("file", "record_no").agg(parts.alias("parts"))
              .select("file", "record_no", F.array_join("parts.line", "\n").alias("record")))
    return numbered.where(alone).select("file", "record_no", F.col("line").alias("record")).unionByName(joined)
