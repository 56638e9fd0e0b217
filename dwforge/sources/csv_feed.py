"""CSV feeds (targets, inventory, forecast): comma-separated with a header, bound by column name.

Cells are read as text (no type inference), exactly as written, and bound by header name, so the
column order in the file is free; a missing nullable column becomes NULL and an unknown column is an
error. Doubled quotes inside quoted cells are unescaped. The target feed is Latin-1 encoded. The text
cells are typed later, after their integer check. A record with more or fewer cells than the header
can't be bound: nobody knows which cell is the odd one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dwforge.operators.conform import bind_by_name
from dwforge.operators.publish import VersionedStore
from dwforge.sources.csv_lines import record_texts
from dwforge.specs import TableSpec

LATIN_1 = "ISO-8859-1"
MALFORMED = "MALFORMED_RECORD"


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = False, line_end: str | None = None) -> DataFrame:
    """Every record of a headed CSV file (or folder of files with the same header): its cells as text,
    empty ones as empty text, and in MALFORMED the record as written if its number of cells isn't the header's.

    Large files are read by many tasks, also with ``multi_line``, for cells that hold line breaks. ``line_end``
    tells what ends a record; otherwise any line break does, and those in cells are read as line feeds."""
    options = {"header": True, "encoding": encoding, "quote": '"', "escape": '"', "multiLine": multi_line, "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False} | ({"lineSep": line_end} if line_end else {})
    names = spark.read.options(**options).csv(path).columns
    if multi_line:
        parse = {k: str(v) for k, v in options.items() if k not in ("header", "encoding")} | {"columnNameOfCorruptRecord": MALFORMED}
        cells = F.from_csv("text", ", ".join([*(f"_{i} string" for i in range(len(names))), f"{MALFORMED} string"]), parse)
        rows = record_texts(spark, path, encoding, line_end).select(cells.alias("cells"))
        return rows.select(*(F.coalesce(f"cells._{i}", F.lit("")).alias(c) for i, c in enumerate(names)), f"cells.{MALFORMED}")
    schema = StructType([StructField(c, StringType()) for c in [*names, MALFORMED]])
    # cells that a query doesn't need are read all the same, or they couldn't be counted
    rows = spark.read.schema(schema).options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED, columnPruning=False).csv(path)
    return rows.select(*(F.coalesce(c, F.lit("")).alias(c) for c in names), MALFORMED)


def csv_scan(spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = False) -> DataFrame:
    """The cells of ``csv_records``; those of a malformed record are NULL, which no feed's checks accept."""
    rows = csv_records(spark, path, encoding, multi_line)
    return rows.select(*(F.when(F.col(MALFORMED).isNull(), F.col(c)).alias(c) for c in rows.columns if c != MALFORMED))


def csv_feed_cells(spark: SparkSession, path: str, spec: TableSpec, encoding: str = "UTF-8") -> DataFrame:
    """The feed's cells as text, bound to the declared columns by header name."""
    return bind_by_name(csv_scan(spark, path, encoding), text_schema(spec))


def text_schema(spec: TableSpec) -> StructType:
    return StructType([StructField(c, StringType()) for c in spec.columns])


def load_feed_file(store: VersionedStore, path: str, spec: TableSpec, encoding: str = "UTF-8", line_end: str | None = None) -> tuple[int, int, int]:
    """Stage the text cells of a feed's file, which may hold line breaks, unless a record is malformed; then
    nothing is written. Returns the number of records, of malformed ones and of rows staged."""
    records = csv_records(store.spark, path, encoding, multi_line=True, line_end=line_end)
    # Spark won't read MALFORMED alone, so another column has to be asked for
    total, bad, _ = records.agg(F.count("*"), F.count(MALFORMED), F.max(records.columns[0])).first()
    if bad:
        return total, bad, 0
    run, table = store.new_run(), f"{spec.name}_cells"
    place = store.write(bind_by_name(records.drop(MALFORMED), text_schema(spec)), table, run)
    store.publish(table, {table: place}, run)
    return total, bad, store.load(place).count()
