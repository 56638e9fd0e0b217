"""Source tables of which the feeds come as CSV files and all others as Parquet."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dwforge.sources.csv_feed import LATIN_1, csv_feed_cells
from dwforge.sources.tables import read_table
from dwforge.specs import SPECS


@dataclass
class CsvFeeds:
    """``feeds`` maps a feed to its CSV file or folder; ``folder`` holds the other tables."""

    spark: SparkSession
    folder: str
    feeds: dict[str, str]
    encodings: dict[str, str] = field(default_factory=lambda: {"sales_target": LATIN_1})

    def table(self, name: str) -> DataFrame:
        if name not in self.feeds:
            return read_table(self.spark, self.folder, name)
        return csv_feed_cells(self.spark, self.feeds[name], SPECS[name], self.encodings.get(name, "UTF-8"))
