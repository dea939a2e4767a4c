"""Partner log files dropped into a folder: one JSON message per line.

Large files are read in ranges of bytes by several tasks.  A line ends at LF,
CR LF or a lone CR, and belongs to the range in which it begins.  Each range
counts its lines; the sums over the ranges before it give its first line's
number.  A byte-order mark at a file's start is dropped.

``stream_log_folder`` numbers lines within the stream and so reads each file
whole, in one task; ``stream_ranges`` leaves the numbering to the micro-batch.

Producers must move a finished file into the folder in one step (write
elsewhere, then rename), so that a reader never sees a half-written file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.operators.joins import broadcast_if_small
from botwatch.schemas import LOG_LINE
from botwatch.storage import stored


def _ranges(text: DataFrame) -> DataFrame:
    """Lines with their file and the byte at which their range begins."""
    return text.select(F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("range"),
                       F.col("_metadata.file_modification_time").alias("dropped_at"),
                       F.col("value").alias("line"))


def stream_ranges(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Stream the lines of all files under a folder, for ``numbered`` in each micro-batch."""
    r = spark.readStream.schema(LOG_LINE).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _ranges(r.format("text").load(folder))


def numbered(lines: DataFrame) -> DataFrame:
    """Give each line its 1-based number in its file: file_name, line_no, line, dropped_at.

    ``lines`` is read twice, first to count.  Both times it must be cut into
    the same ranges, as a micro-batch or a stored table is.
    """
    # Within a range the running id rises by one from line to line.
    placed = lines.withColumn("_id", F.monotonically_increasing_id())
    counts = stored(placed.groupBy("file_name", "range").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines")), "line-counts")
    before = (Window.partitionBy("file_name").orderBy("range")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("file_name", "range", (F.coalesce(F.sum("_lines").over(before), F.lit(0))
                                                  + 1 - F.col("_first")).alias("_start"))
    return placed.join(broadcast_if_small(starts), ["file_name", "range"]).select(
        "file_name", (F.col("_id") + F.col("_start")).alias("line_no"), "line", "dropped_at")


def path_under(folder: str, file_name: Column | str = "file_name") -> Column:
    """A file's path below ``folder``, from the escaped address that readers give."""
    address = F.col(file_name) if isinstance(file_name, str) else file_name
    plain = F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))
    inside = folder.split(":", 1)[-1].strip("/") + "/"
    return F.substring_index(plain, inside, -1) if inside != "/" else plain


def _lines(whole: DataFrame) -> DataFrame:
    """Split whole files into (file_name, line_no, line, dropped_at) rows."""
    files = whole.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("dropped_at"),
        F.col("value"))
    # A final line break ends the last line; it does not start another one.
    body = F.regexp_replace("value", r"\n$", "")
    exploded = files.select("file_name", "dropped_at",
                            F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return exploded.where(~((F.col("line") == "") & (F.length("value") == 0))).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line", "dropped_at")


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file in a folder, with file name and line number.

    The lines are stored first: a second reading of the folder could cut it
    otherwise, or meet new files.
    """
    return numbered(stored(_ranges(spark.read.schema(LOG_LINE).text(path)), "log-lines"))


def stream_log_folder(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of files as they arrive in a folder; each file is read once.

    The query's checkpoint records the files already read, so a restart
    reads no file twice.
    """
    r = spark.readStream.format("text").schema(LOG_LINE).option("wholetext", "true")
    if max_files_per_trigger is not None:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(r.load(path))
