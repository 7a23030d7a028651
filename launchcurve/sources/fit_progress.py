"""Training checkpoints: optimiser state, loss history and best weights, with one row per fit and commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from launchcurve.sources import files
from launchcurve.sources.commits import CommitLog
from launchcurve.sources.scratch import SHUFFLE_CLEANUP_CONF, changed_settings

# Each training slot has its own partition, so AQE re-planning between the many short stages only adds overhead.
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


class FitProgressStore:
    """Checkpoint store whose rows hold a ``fit_id``, ``epochs`` trained, ``is_done`` and a ``payload`` to resume from.

    A hyperparameter search writes one file per task. Existing commits are therefore scanned once up front, and
    those with no fit in ``requested_fits_df`` are skipped by all later reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        requested_fits_df: DataFrame,
    ):
        self._spark = spark
        self._log = CommitLog(spark, location)
        self._schema = schema
        self._earlier = self._folders_with(requested_fits_df)
        self._written: list[str] = []

    def finished(self) -> DataFrame:
        """Return the final rows of requested fits completed in any run, plus other completed fits in those commits."""
        return self._read(self._earlier + self._written).filter("is_done")

    def unfinished(self, fits_df: DataFrame) -> DataFrame:
        """Return the fits that no previous run completed, with the number of ``epochs`` already trained."""
        if not self._earlier:
            return fits_df.withColumn("epochs", F.lit(0))
        progress_df = (
            self._read(self._earlier)
            .groupBy("fit_id")
            .agg(F.expr("max(struct(is_done, epochs)) AS reached"))
        )
        unfinished_df = fits_df.join(progress_df, "fit_id", "left").filter(
            "reached.is_done IS NOT TRUE"
        )
        return unfinished_df.selectExpr(
            *fits_df.columns, "coalesce(reached.epochs, 0) AS epochs"
        )

    def with_payloads(self, unfinished_df: DataFrame) -> DataFrame:
        if not self._earlier:
            return unfinished_df
        checkpoints_df = (
            self._read(self._earlier)
            .filter("NOT is_done")
            .select("fit_id", "epochs", "payload")
        )
        return unfinished_df.join(
            checkpoints_df.hint("merge"), ["fit_id", "epochs"], "left"
        )

    def commit(self, progress_df: DataFrame) -> DataFrame | None:
        """Commit a checkpoint and return the unfinished fits, if any. The next commit must include those fits.

        Optimiser states written earlier in this run are superseded and deleted.
        """
        observation = Observation()
        observed_df = progress_df.observe(
            observation, F.expr("count_if(NOT is_done) AS left")
        ).withColumn("running", ~F.col("is_done"))
        with self._log.commit("fits") as folder, changed_settings(
            self._spark, SHUFFLE_CLEANUP_CONF | AQE_DISABLED_CONF
        ):
            observed_df.write.parquet(folder, partitionBy="running")
        if self._written:
            files.remove_temp_folder(
                self._spark, files.join(self._written[-1], "running=true")
            )
        self._written.append(folder)
        return (
            self._read([folder]).filter("NOT is_done")
            if observation.get["left"]
            else None
        )

    def _folders_with(self, fits_df: DataFrame) -> list[str]:
        if not (folders := [commit.folder for commit in self._log.commits()]):
            return []
        saved_df = self._read(folders).selectExpr(
            "fit_id", "split_part(_metadata.file_path, '/', -3) AS name"
        )
        matched_df = saved_df.join(
            F.broadcast(fits_df.select("fit_id")), "fit_id", "left_semi"
        )
        folder_names = {
            row.name for row in matched_df.select("name").distinct().collect()
        }
        return [
            folder for folder in folders if folder.rpartition("/")[2] in folder_names
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )
