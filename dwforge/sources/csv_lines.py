"""Records of large CSV files whose cells may hold line breaks.

Whether a line starts a record depends on all lines before it: the last of them may have left a quoted
cell open. Each line is therefore judged for both cases, and the answers are combined, first within each
block of a file that Spark reads as one, then over the blocks, of which there are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_QUOTED = '"[^"]*+(?:""[^"]*+)*+'
#: A line that leaves a quoted cell open, after any number of whole cells. Quotes inside a plain cell mean nothing.
_LEFT_OPEN = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\z'


def _combined(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add whether a cell is open ``before`` and ``after`` each row, both for a group that starts outside a cell
    (``_out``) and inside one (``_in``). ``out`` and ``in`` say the same of the end of a single row, as 0 or 1."""
    ordered = Window.partitionBy(*group).orderBy(order)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a row either keeps the state, or turns it, or sets it whatever it was
    rows = rows.withColumn("turned", F.sum(F.when(F.col("out") > F.col("in"), 1).otherwise(0)).over(so_far) % 2)
    rows = rows.withColumn("set", F.last(F.when(F.col("out") == F.col("in"), F.col("out").bitwiseXOR(F.col("turned"))), True).over(so_far))
    for name, start in (("out", 0), ("in", 1)):
        rows = rows.withColumn(f"after_{name}", F.coalesce("set", F.lit(start).cast("long")).bitwiseXOR(F.col("turned")))
        rows = rows.withColumn(f"before_{name}", F.coalesce(F.lag(f"after_{name}").over(ordered), F.lit(start)))
    return rows.drop("turned", "set")


def _given(name: str) -> Column:
    return F.when(F.col("entered") == 1, F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))


def record_texts(spark: SparkSession, path: str, encoding: str = "UTF-8", line_end: str | None = None) -> DataFrame:
    """Column ``text``: every record of a CSV file (or folder of files) as written, without the files' headers.
    Many tasks read a large file. Without ``line_end`` any line break ends a line, and those in cells become
    line feeds. The encoding has to write commas, quotes and line breaks as ASCII does."""
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    text = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                     F.monotonically_increasing_id().alias("at"), text.alias("text"))
    lines = lines.select("*", F.col("text").rlike(_LEFT_OPEN).cast("long").alias("out"),
                         F.concat(F.lit('"'), "text").rlike(_LEFT_OPEN).cast("long").alias("in"))
    lines = _combined(lines, ["file", "block"], "at")

    blocks = lines.groupBy("file", "block").agg(
        F.max_by("after_out", "at").alias("out"), F.max_by("after_in", "at").alias("in"),
        F.max(F.when(F.col("before_out") == 0, F.col("at"))).alias("start_out"),
        F.max(F.when(F.col("before_in") == 0, F.col("at"))).alias("start_in"),
        F.min(F.when(F.col("text") != "", F.col("at"))).alias("first"))
    ordered = Window.partitionBy("file").orderBy("block")
    blocks = _combined(blocks, ["file"], "block").withColumn("entered", F.col("before_out")).select(
        "file", "block", "entered", _given("start").alias("start"), "first").select(
        "file", "block", "entered",
        F.last(F.when(F.col("start").isNotNull(), F.struct("block", F.col("start").alias("at"))), True).over(
            ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min(F.when(F.col("first").isNotNull(), F.struct("block", F.col("first").alias("at")))).over(Window.partitionBy("file")).alias("header"))

    here = F.struct("block", "at")
    so_far = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "block", "at", "text", "earlier", "header", _given("before").alias("before"), _given("after").alias("after"))
    lines = lines.withColumn("start", F.coalesce(F.last(F.when(F.col("before") == 0, here), True).over(so_far), "earlier"))
    lines = lines.where(F.col("start") != F.col("header"))
    whole = (F.col("before") == 0) & (F.col("after") == 0)
    parts = lines.where(~whole).groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("block", "at", "text"))).alias("parts"))
    return lines.where(whole & (F.col("text") != "")).select("text").union(parts.select(F.array_join("parts.text", line_end or "\n")))
