"""Loading delivered transaction CSV files into the stored line table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import LINE_COLUMNS
from tillroll.sources.csv import parse_lines_csv
from tillroll.sources.store import TableStore

#: Every record read, in two partitions: loaded and quarantined.
IMPORTED_RECORDS = "imported_records"
#: Records read, loaded and quarantined, for each file.
IMPORT_REPORT = "import_report"


def imported_lines(store: TableStore) -> DataFrame:
    """The stored line table: the good records of the latest import."""
    return store.read(IMPORTED_RECORDS).filter("outcome = 'loaded'").select(*LINE_COLUMNS)


def quarantined_records(store: TableStore) -> DataFrame:
    """The text of the records set aside by the latest import, and why."""
    return store.read(IMPORTED_RECORDS).filter("outcome = 'quarantined'").select("file_name", "text", "reason")


def import_line_csv(store: TableStore, path: str) -> DataFrame:
    """Load the CSV files under ``path``, replacing the stored line table.

    The files are read once: good and bad records go to two partitions of one
    table, so lines and quarantine always come from the same import and a
    reader of one doesn't touch the other.  A record that can't be read never
    stops the load.  Returns the stored lines.
    """
    records = parse_lines_csv(store.spark, path)
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined")
    stored = store.write(IMPORTED_RECORDS, records.withColumn("outcome", outcome), partition_by=["outcome"])
    counts = stored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("outcome") == "loaded").alias("loaded"),
        F.count_if(F.col("outcome") == "quarantined").alias("quarantined"),
    )
    store.write(IMPORT_REPORT, counts)
    return imported_lines(store)
