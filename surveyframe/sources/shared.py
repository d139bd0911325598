"""The folder that every executor and the driver can reach.

Intermediate tables and checkpoints go to ``spark.checkpoint.dir``.  Where a
session sets none, they go below the warehouse, never to a machine's own
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def state_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set below the warehouse if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one load's state under the checkpoint directory."""
    return f"{state_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table, which takes no task to read."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
