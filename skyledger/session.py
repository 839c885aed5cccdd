"""Session-level helpers: the reliable checkpoint folder and lineage cuts."""

import logging
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must fix a nondeterministic result (sampled range boundaries,
    iterative algorithms) cut lineage there, so a lost executor recomputes
    from the checkpoint rather than from a different sample.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        # Neither is set: use a folder under the session's SQL warehouse
        # directory, which a cluster keeps on shared storage.
        base = spark.conf.get("spark.sql.warehouse.dir")
        log.warning("no checkpoint folder set; using %s/_checkpoints", base)
        spark.sparkContext.setCheckpointDir(f"{base.rstrip('/')}/_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings = Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint of ``df`` into the session's checkpoint folder.

    The shuffle files behind it are removed at once: nothing reads them again,
    and jobs with many steps would otherwise keep them all until they end.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    with _settings:  # a query keeps the setting that it was planned under
        before = spark.conf.get(_CLEAN_UP)
        spark.conf.set(_CLEAN_UP, "true")
        planned = df.select("*")
        spark.conf.set(_CLEAN_UP, before)
    return planned.checkpoint(eager=True)
