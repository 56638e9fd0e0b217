"""Finding the same sites in the sales system and the CRM by their addresses alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwforge.functions.dates import trim_ws
from dwforge.operators.linkage import link
from dwforge.sources.tables import latest_extract, read_table

ATTRIBUTES = ["address", "zone", "city", "region", "country"]

#: Whichever one attribute has changed, two of these combinations still agree.
BLOCKS = [["country", "zone"], ["address", "city"], ["address", "zone"], ["city", "zone"]]

#: A site that moves has another street and often another city.
MOVES = ["address", "city"]


def match_sites_without_codes(spark: SparkSession, src: str) -> DataFrame:
    """The retailer site and the customer store that are the same place, one to one, for when the two
    systems share no codes. Case and surrounding white space don't count."""
    def places(table: str, code: str, columns: list[str]) -> DataFrame:
        rows = latest_extract(read_table(spark, src, table))
        return rows.select(F.col(code).alias("code"), *(
            F.nullif(F.lower(trim_ws(F.col(c).cast("string"))), F.lit("")).alias(a) for a, c in zip(ATTRIBUTES, columns))).dropDuplicates(["code"])

    found = link(places("retailer_site", "RETAILER_SITE_CODE", ["ADDRESS1", "POSTAL_ZONE", "CITY", "REGION", "COUNTRY_CODE"]),
                 places("customer_store", "CUSTOMER_SITE_CODE", ["STREET", "ZIPCODE", "CITY", "STATE", "COUNTRY_CODE"]), "code", ATTRIBUTES, BLOCKS, MOVES)
    return found.select(F.col("left_key").alias("RETAILER_SITE_CODE"), F.col("right_key").alias("CUSTOMER_SITE_CODE"))
