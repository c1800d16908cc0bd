"""Wide-column tables kept as a log of cell changes.

A change is ``(row_key, family, qualifier, value, version, is_delete)``. The
current value of a cell is its winning change: greatest version; at equal
version a delete beats a put, and among puts the greatest value by code
points. A winning delete hides the cell; a later put revives it. Resolution
is one ``groupBy`` with ``max(struct)``, which aggregates partially, so
versions collapse map-side before the shuffle.

The stored table is an ordinary catalog table; puts and deletes are appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import STUDENT_CELL_SCHEMA

FAMILIES = ("info", "score")
CELL = ["row_key", "family", "qualifier"]


def known_families(changes: DataFrame, families=FAMILIES) -> DataFrame:
    return changes.where(F.col("family").isin(*families))


def unknown_families(changes: DataFrame, families=FAMILIES) -> DataFrame:
    return changes.where(~F.col("family").isin(*families) | F.col("family").isNull())


def current_cells(changes: DataFrame, families=FAMILIES) -> DataFrame:
    """One row per present cell: row_key, family, qualifier, value, version."""
    winner = F.max(F.struct("version", "is_delete", "value")).alias("w")
    resolved = known_families(changes, families).groupBy(*CELL).agg(winner)
    return resolved.where(~F.col("w.is_delete")).select(
        *CELL, F.col("w.value").alias("value"), F.col("w.version").alias("version"))


def _family_map(family: str):
    entry = F.when(F.col("family") == family, F.struct("qualifier", "value"))
    return F.map_from_entries(F.collect_list(entry)).alias(family)


def scan_rows(current: DataFrame, families=FAMILIES) -> DataFrame:
    """One row per row_key with a present cell; one qualifier->value map per family."""
    return current.groupBy("row_key").agg(*[_family_map(f) for f in families])


def get_rows(changes: DataFrame, keys: list[str], families=FAMILIES) -> DataFrame:
    """Current cells of the given rows; the key filter runs before version resolution."""
    return scan_rows(current_cells(changes.where(F.col("row_key").isin(*keys)), families), families)


def count_rows(current: DataFrame) -> DataFrame:
    return current.agg(F.count_distinct("row_key").alias("live_rows"))


def delete_markers(targets: DataFrame, family: str, qualifier: str, version: int) -> DataFrame:
    """Delete changes on one column of every ``row_key`` in ``targets``, at ``version``."""
    return targets.select(
        "row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
        F.lit(None).cast("string").alias("value"), F.lit(version).cast("bigint").alias("version"),
        F.lit(True).alias("is_delete"))


# ------------------------------------------------------------------ the stored table

def create_cell_table(spark: SparkSession, name: str, location: str | None = None) -> bool:
    """Create the change table if it does not exist; True when it was created now."""
    if spark.catalog.tableExists(name):
        return False
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STUDENT_CELL_SCHEMA.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{where}")
    return True


def load_cells(spark: SparkSession, name: str, changes: DataFrame, quarantine_path: str,
               location: str | None = None) -> DataFrame:
    """Create the table if absent and seed it with the distinct known-family changes.

    Changes of unknown families go to ``quarantine_path``. An existing table
    is not reseeded. Returns the stored table.
    """
    if create_cell_table(spark, name, location):
        unknown_families(changes).write.mode("errorifexists").parquet(quarantine_path)
        known_families(changes).distinct().select(*STUDENT_CELL_SCHEMA.names).write.insertInto(name)
    return spark.table(name)


def append_changes(spark: SparkSession, name: str, changes: DataFrame, quarantine_path: str) -> None:
    """Put or delete cells by appending changes; nothing stored is rewritten.

    Changes of unknown families are added to the Parquet table at ``quarantine_path``.
    """
    unknown_families(changes).write.mode("append").parquet(quarantine_path)
    known_families(changes).select(*STUDENT_CELL_SCHEMA.names).write.insertInto(name)


def list_tables(spark: SparkSession) -> list[str]:
    return [t.name for t in spark.catalog.listTables()]


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
