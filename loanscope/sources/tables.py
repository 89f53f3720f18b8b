"""Table access and the shared folder for written results.

The portfolio arrives as Parquet tables in one folder:

* ``cuotas``: payment ledger, one row per ledger line, cells as text;
* ``creditos``: loan register, one row per listed loan per workbook;
* ``cargas``: workbook upload log;
* ``recepciones``: when each ledger line reached head office;
* ``escenarios``: saved scoring parameter sets;
* ``segmentos``: saved segment definitions, one row per constraint.

Jobs that write tables or keep state put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), one fresh sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LEDGER = "cuotas"
REGISTER = "creditos"
UPLOADS = "cargas"
ARRIVALS = "recepciones"
SCENARIOS = "escenarios"
SEGMENTS = "segmentos"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one portfolio table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder beside its warehouse serves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    beside = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(beside)
    return sc.getCheckpointDir() or beside


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/loanscope-runs/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared folder and cut its lineage.

    Used where a result feeds several later steps: they read the written
    copy instead of recomputing it, and a lost executor costs no recompute.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
