"""Reading text tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.session import fresh_dir


# As many rows of one or two numbers are sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 1 << 22


def few_enough(keys: DataFrame) -> DataFrame:
    """``keys``, rows of one or two numbers, to be sent to every executor if they are few."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table ``name`` of the folder at ``path``, in any store Spark reads."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to a new folder that all executors share and read
    back, so a lost executor costs no earlier work and row numbers stay fixed."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
