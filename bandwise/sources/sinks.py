"""Writing result tables.

Tables are written as Parquet and read back with their own schema, so a job
returns exactly what it stored.  Month-partitioned tables can have single
months replaced in place (see :func:`replace_partition`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def clustered(df: DataFrame, partition_by: str, cluster_by=()) -> DataFrame:
    """``df`` range-partitioned by the table partition column and then
    ``cluster_by``, so each task writes a contiguous run of partitions (few
    files per partition) while a large partition still spreads over several
    tasks by the secondary columns."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, partition_by, *cluster_by)


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                cluster_by=()) -> DataFrame:
    """Writes ``df`` to ``path`` (replacing an earlier build there) and returns
    the stored table with the columns in their original order.  A partitioned
    table is written clustered by its partition column and ``cluster_by``."""
    writer = (clustered(df, partition_by, cluster_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partition(df: DataFrame, path: str, column: str, value) -> DataFrame:
    """Replaces the rows of one partition ``column = value`` of the table at
    ``path`` by ``df`` (rows of that partition only); other partitions stay.
    The table is created if there is none.

    It is a static-partition ``INSERT OVERWRITE`` through a catalog table over
    the same folder, so the partition is emptied even when ``df`` has no rows,
    and a rerun, or a run after a failed one, leaves exactly one copy.
    Returns the rows stored in that partition.
    """
    import uuid

    spark = df.sparkSession
    name = f"bandwise_table_{uuid.uuid4().hex}"
    fields = [f for f in df.schema.fields if f.name != column]
    part = next(f for f in df.schema.fields if f.name == column)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE {name} ({cols}, `{column}` {part.dataType.simpleString()}) "
              f"USING parquet PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        view = f"{name}_rows"
        df.select(*[f.name for f in fields]).createOrReplaceTempView(view)
        literal = f"{part.dataType.simpleString().upper()} '{value}'"
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {literal}) "
                  f"SELECT {', '.join(f'`{f.name}`' for f in fields)} FROM {view}")
        spark.catalog.dropTempView(view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.where(stored[column] == value).select(*df.columns)
