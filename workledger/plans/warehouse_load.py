"""Several writers that fill one typed fact table.

A first load, a stream of arriving files and numbered batches all append to
the same table through the same rules. No writer changes a row that is there:
activities whose identity the table holds are left out, so a load that is
repeated after a stop adds nothing twice. Rejected rows are kept with their
reason, in a folder of their own for each load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workledger import schemas
from workledger.operators.identity import assign_dense_ids, without_held
from workledger.plans.warehouse_tables import insert_select, label_fact_rows, unique_fact_rows
from workledger.sources.storage import checkpointed
from workledger.streaming.activities import read_activity_stream

#: Old identities numbered together, which bounds the rows that one task sorts.
IDS_PER_CHUNK = 1_000_000


class FactLoader:
    """Appends activities to the fact table of ``database``, whose dimensions are loaded already."""

    def __init__(self, database: str, quarantine_root: str):
        self.database = database
        self.table = f"`{database}`.`fact_employee_activity`"
        self.quarantine = f"{quarantine_root.rstrip('/')}/fact_employee_activity"

    def facts(self, spark: SparkSession) -> DataFrame:
        """The table as it is now, whichever session wrote to it last."""
        spark.catalog.refreshTable(self.table)
        return spark.table(self.table)

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Rejected rows of all loads, with their ``reject_reason`` and ``load``."""
        return spark.read.parquet(self.quarantine)

    def _accepted(self, rows: DataFrame, load: str) -> DataFrame:
        """The rows of one load that keep the table's rules, once per identity; the others go to quarantine."""
        spark = rows.sparkSession
        dims = {name: spark.table(f"`{self.database}`.`{name}`") for _, _, name, _ in schemas.FOREIGN_KEYS}
        # Stored without copies, so that the rows are shuffled once for all that follows.
        unique = checkpointed(unique_fact_rows(rows.select(*schemas.FACT_ACTIVITY.names)))
        labelled = checkpointed(label_fact_rows(unique, dims))
        bad = labelled.filter(F.col("reject_reason").isNotNull())
        bad.write.mode("overwrite").parquet(f"{self.quarantine}/load={load}")
        return labelled.filter(F.col("reject_reason").isNull()).drop("reject_reason")

    def append(self, rows: DataFrame, load: str) -> None:
        """Append the activities that the table lacks. The same ``load`` can be repeated."""
        spark = rows.sparkSession
        insert_select(spark, self.table, self._accepted(without_held(rows, self.facts(spark)), load))

    def append_numbered(self, rows: DataFrame, load: str) -> None:
        """Append ``rows`` as new activities, numbered after the table's highest identity in the order of their old ones."""
        spark = rows.sparkSession
        accepted = self._accepted(rows, load)
        highest = self.facts(spark).agg(F.max("activity_id")).first()[0] or 0
        old = accepted.withColumnRenamed("activity_id", "_old_id")  # the first column, by which rows of a chunk are sorted
        chunk = F.floor(F.col("_old_id") / F.lit(IDS_PER_CHUNK))
        numbered = assign_dense_ids(old, [chunk], start=highest + 1, rows_per_slice=IDS_PER_CHUNK)
        insert_select(spark, self.table, checkpointed(numbered.drop("_old_id")))

    def start_stream(
        self, spark: SparkSession, source: str, checkpoint: str, *, trigger: dict | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Append the activities of arriving files; a restart goes on where the last run stopped."""
        stream = read_activity_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(lambda batch, number: self.append(batch, f"stream-{number}"))
        writer = writer.option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()

    def run_stream(self, spark: SparkSession, source: str, checkpoint: str, *, max_files_per_trigger: int | None = None) -> None:
        """Append the activities of all files that are there now."""
        query = self.start_stream(
            spark, source, checkpoint, trigger={"availableNow": True}, max_files_per_trigger=max_files_per_trigger
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
