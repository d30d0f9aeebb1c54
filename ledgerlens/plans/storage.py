"""Where jobs keep intermediate and output tables.

Lineage is cut by writing a table to the shared folder that the cluster names in
``spark.checkpoint.dir``; tables written by jobs go to the caller's path or,
when none is given, to a fresh folder beside those. Nothing here ever writes to
a machine-local temporary folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, adopting ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a new shared folder and return the stored table.

    Use where lineage must be cut: iterative jobs, and results that are read
    several times. The declared schema is used to read back, so an empty table
    keeps its columns.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder, for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch(df: DataFrame, path: str, batch: int) -> None:
    """Write ``df`` as one batch of the table at ``path``, replacing only that batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches of the table at ``path`` with their number, ``batch``; no rows if there are none."""
    full = StructType([*schema.fields, StructField("batch", LongType())])
    found = read_if_exists(spark, path, full)
    return spark.createDataFrame([], full) if found is None else found


def upsert(df: DataFrame, path: str, schema: StructType) -> None:
    """Add ``df`` to the table at ``path`` as its newest batch.

    Nothing stored is touched, so a stop loses nothing: what a stopped merge left behind
    is overruled, key by key, when it is run again. :func:`newest_rows` reads the table.
    """
    last = read_batches(df.sparkSession, path, schema).agg(F.max("batch")).first()[0]
    write_batch(df.select(*schema.names), path, 0 if last is None else last + 1)


def newest_rows(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """A table written by :func:`upsert`: for every key the row of its newest batch."""
    values = [c for c in schema.names if c not in keys]
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("newest")
    return read_batches(spark, path, schema).groupBy(*keys).agg(newest).select(*keys, "newest.*").select(*schema.names)
