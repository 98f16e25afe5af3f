"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import HadoopFileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A unique temporary directory under the shared checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it lasts as long as
    the Spark application, so that DataFrames returned to a caller stay readable.
    ``compression`` overrides the session's Parquet codec.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None) -> None:
        self._compression = compression
        self.path = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
        )
        fs = HadoopFileSystem(spark, self.path)
        self._system = fs.system
        self._folder = fs.path(self.path)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet to truncate its lineage and give it a known size."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression=self._compression)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)


def materialize_result(rows: DataFrame) -> DataFrame:
    """Materialize a job's result until the application ends, so its scratch data can be deleted."""
    return ScratchDir(rows.sparkSession).keep(rows)
