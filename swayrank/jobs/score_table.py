"""A serving table of scores, upserted from successive ranking runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from swayrank.plans.ordering import iter_distinct_values
from swayrank.plans.workspace import empty_dataframe
from swayrank.sources.versions import VersionedFolder

_SCHEMA = (
    "node long, first_run date, last_run date, score double, previous_score double, "
    "is_current boolean"
)


class ScoreTable:
    """Holds every node ever scored, with its latest two scores and an ``is_current`` flag.

    A run updates nearly every row, so each merge writes a full snapshot as a new version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        latest = self._versions.latest()
        if latest is None:
            return empty_dataframe(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(latest.folder)

    def merged_runs(self) -> list[date]:
        latest = self._versions.latest()
        return (
            [date.fromisoformat(run) for run in latest.notes["runs"]] if latest else []
        )

    def merge_runs(self, scores: DataFrame) -> None:
        """Merge new runs from rows of ``run_date``, ``node`` and ``score``, oldest first."""
        for run_date in iter_distinct_values(scores, "run_date"):
            self.merge_run(run_date, scores.where(col("run_date") == run_date))

    def merge_run(self, run_date: date, scores: DataFrame) -> None:
        """Upsert one run and mark missing nodes as not current. Idempotent per ``run_date``.

        Raises:
            ValueError: If a later run has been merged already.
        """
        merged = self.merged_runs()
        if run_date in merged:
            return
        if merged and run_date < merged[-1]:
            raise ValueError(
                f"the run of {run_date} is older than the merged run of {merged[-1]}"
            )
        incoming = scores.groupBy("node").agg(F.max("score").alias("new_score"))
        joined = (
            self.read()
            .join(incoming, "node", "full")
            .withColumn("run_date", lit(run_date))
        )
        rows = joined.withColumn("scored", isnotnull("new_score")).selectExpr(
            "node",
            "ifnull(first_run, run_date) AS first_run",
            "if(scored, run_date, last_run) AS last_run",
            "if(scored, new_score, score) AS score",
            "if(scored, score, previous_score) AS previous_score",
            "scored AS is_current",
        )
        with self._versions.commit(
            runs=[run.isoformat() for run in [*merged, run_date]]
        ) as folder:
            rows.write.parquet(folder)
