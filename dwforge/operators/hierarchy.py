"""Walking a management hierarchy (each person names at most one manager).

Each person holds the known part of the path to the top. In each round, every unfinished path is
extended by the path that its last manager holds, so paths double and the number of rounds is the
logarithm of the hierarchy's depth. A walk stops at a NULL manager, at a code that names nobody
(broken) or at a code already on its path (a cycle). Each round is checkpointed, so the plan does
not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwforge.session import checkpoint_dir


def walk_managers(people: DataFrame, code: str, manager: str) -> tuple[DataFrame, DataFrame]:
    """Return (ends, steps).

    ``ends``: START, DEPTH, TOP, BROKEN, CYCLE per person. ``steps``: START, ANCESTOR, STEP for every
    manager reached (STEP 1 is the direct manager). People without a code are left out."""
    checkpoint_dir(people.sparkSession)
    edges = people.select(F.col(code).alias("START"), F.col(manager).alias("_next")).where("START is not null").dropDuplicates(["START"])
    known = edges.select(F.col("START").alias("_next"), F.lit(True).alias("_exists"))
    state = (F.when(F.col("_next").isNull(), "top").when(F.col("_exists").isNull(), "broken")
             .when(F.col("_next") == F.col("START"), "cycle").otherwise("go"))
    walks = edges.join(known, "_next", "left").select("START", "_next", state.alias("_state")).select(
        "START", "_state", F.when(F.col("_state") == "go", F.array("_next")).otherwise(F.array().cast(
            f"array<{edges.schema['_next'].dataType.simpleString()}>")).alias("_path")).checkpoint()
    while not (moving := walks.where("_state = 'go'")).isEmpty():
        onward = walks.select(F.col("START").alias("_last"), F.col("_state").alias("_then"), F.col("_path").alias("_rest"))
        longer = moving.withColumn("_last", F.element_at("_path", -1)).join(onward, "_last").select(
            "START", "_then", F.concat(F.array("START"), "_path", "_rest").alias("_all"))
        # once a code comes again, so do all after it: the distinct ones are the path up to there
        longer = longer.withColumn("_path", F.array_distinct("_all")).select(
            "START", F.when(F.size("_path") < F.size("_all"), "cycle").otherwise(F.col("_then")).alias("_state"),
            F.expr("slice(_path, 2, size(_path))").alias("_path"))
        walks = walks.where("_state <> 'go'").unionByName(longer).checkpoint()
    ends = walks.select("START", F.size("_path").alias("DEPTH"), F.coalesce(F.try_element_at("_path", F.lit(-1)), "START").alias("TOP"),
                        (F.col("_state") == "broken").alias("BROKEN"), (F.col("_state") == "cycle").alias("CYCLE"))
    steps = walks.select("START", F.posexplode("_path").alias("_at", "ANCESTOR")).select("START", "ANCESTOR", (F.col("_at") + 1).alias("STEP"))
    return ends, steps
