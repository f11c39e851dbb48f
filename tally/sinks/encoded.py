"""Text files in a chosen character encoding, one line per row.

Spark's text writer only writes UTF-8 and its CSV writer drops empty lines,
so each task encodes its own rows with Arrow batches and writes one file per
partition. A file appears under its final name only once complete, and that
name depends only on the run and the partition, so a retried task replaces
its own earlier attempt instead of adding a second copy.
"""

from __future__ import annotations

import codecs
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: A task starts a new file once one holds this many bytes, since files are read back whole.
FILE_BYTES = 64 << 20


def write_encoded_lines(df: DataFrame, column: str, target_uri: str, encoding: str = "UTF-16BE") -> int:
    """Write `column` of `df` as lines ending in LF, encoded with `encoding`; returns lines written.

    The target folder is created, or emptied by Spark's overwrite, first.
    """
    spark = df.sparkSession
    spark.createDataFrame([], "value string").write.mode("overwrite").text(target_uri)
    run = uuid.uuid4().hex[:12]
    codec = codecs.lookup(encoding).name

    def write_partition(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId()
        fs, base = pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", target_uri))
        texts = (value.as_py() or "" for batch in batches for value in batch.column(0))
        written, number, line = 0, 0, next(texts, None)
        while line is not None:
            partial = f"{base}/.lines-{part:05d}-{number:05d}-{run}-{ctx.attemptNumber()}.tmp"
            with fs.open_output_stream(partial, buffer_size=1 << 20) as out:
                size = 0
                while line is not None and size < FILE_BYTES:
                    size += out.write((line + "\n").encode(codec))
                    written, line = written + 1, next(texts, None)
            fs.move(partial, f"{base}/lines-{part:05d}-{number:05d}-{run}.txt")
            number += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([written], pa.int64())], names=["part", "lines"]
        )

    summary = df.select(column).mapInArrow(write_partition, "part int, lines bigint")
    return int(sum(r.lines for r in summary.collect()))


def read_encoded_lines(spark: SparkSession, folder: str, encoding: str = "UTF-16BE") -> DataFrame:
    """Lines of the files written by `write_encoded_lines`, decoded and split on LF only."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "lines-*.txt").load(folder)
    # A column of its own: inside the explode, each mention would decode and split the whole file again.
    parts = files.select(F.split(F.decode("content", encoding), "\n", -1).alias("parts"))
    return parts.select(F.explode(F.slice("parts", 1, F.size("parts") - 1)).alias("line"))
