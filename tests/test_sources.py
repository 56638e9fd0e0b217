"""CSV feeds bound by name."""

from __future__ import annotations

import os
import tempfile
from dwforge.sources.csv_feed import LATIN_1, csv_records
from dwforge.sources.csv_lines import record_texts


def test_a_large_file_with_line_breaks_in_cells_is_read_by_many_tasks(spark, tmp_path):
    # made-up cells: records cross the ends of blocks, and a quote inside a plain cell opens nothing
    cells = [("é,\n" * (i % 5) + str(i), '"', 'x"y', "") for i in range(300)]
    path = tmp_path / "notes.csv"
    path.write_bytes(("a,\"b\nb\",c,d\n" + "".join(f'"{a}","""",{c},\n' for a, _, c, _ in cells) + "1,2\n").encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        texts = record_texts(spark, str(path), LATIN_1, "\n")
        got = csv_records(spark, str(path), LATIN_1, multi_line=True, line_end="\n").collect()
        blocks = spark.read.text(str(path)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 5 and texts.count() == 301
    assert sorted(tuple(r)[:4] for r in got if r.MALFORMED_RECORD is None) == sorted(cells)
    assert [r.MALFORMED_RECORD for r in got if r.MALFORMED_RECORD] == ["1,2"]
