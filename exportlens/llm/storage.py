"""Where the operators keep intermediate tables, so that they outlive a lost executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlens.session import shared_dir

#: So many ids (some 30 MB in an executor's memory) are sent to all executors at most.
MOST_BROADCAST_IDS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors reach.

    Where none is set, a single-process session (`local[n]`) gets a temporary folder of its own; on a
    cluster that is an error, since a temporary folder is one machine's.
    """
    context = spark.sparkContext
    try:
        folder = shared_dir(spark)
    except RuntimeError:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def checkpointed(table: DataFrame) -> DataFrame:
    """The table, computed once and written to the shared folder."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def stored(table: DataFrame) -> DataFrame:
    """The table, computed once, written to the shared folder as Parquet and read from there.

    For loops: the planner takes it for a new table, while it carries what it has inferred about a checkpointed one
    into every later plan, until planning takes longer than the work.
    """
    path = new_folder(table.sparkSession, "step")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def rows_with(table: DataFrame, key: str, ids: DataFrame, number: int) -> DataFrame:
    """The table's rows whose key is among the ids, a column of the same name with so many rows.

    Up to MOST_BROADCAST_IDS ids are sent to the table's rows, which then need no shuffle. More are joined by one.
    """
    return table.join(F.broadcast(ids) if number <= MOST_BROADCAST_IDS else ids, key, "left_semi")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own in the shared folder for one run's files."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
