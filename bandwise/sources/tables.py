"""Typed scans of the input tables.

Each table is read from ``<path>/<table>.parquet`` with its declared schema, so
nothing is inferred and a column whose file type disagrees fails at the scan.
Scans are lazy: Catalyst prunes columns and pushes month filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bandwise.schema import TABLE_FILES, TABLE_SCHEMAS


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{TABLE_FILES[name]}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads one input table (``sectors``, ``policies``, ``companies``,
    ``snapshots``, ``filings`` or ``uploads``) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(path, name))


class Tables:
    """The input tables of one data set, read on first use.

    Build it from a folder with :func:`read_tables`, or from DataFrames with
    ``Tables(sectors=..., companies=..., snapshots=...)``.
    """

    NAMES = tuple(TABLE_FILES)

    def __init__(self, spark: SparkSession | None = None, path: str | None = None,
                 **frames: DataFrame):
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._spark = spark
        self._path = path
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in Tables.NAMES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self._path is None:
                raise ValueError(f"table {name} was not given")
            frames[name] = read_table(self._spark, self._path, name)
        return frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. snapshots after a merge."""
        out = Tables(self._spark, self._path, **self._frames)
        out._frames.update(frames)
        return out

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._frames.values())).sparkSession


def read_tables(spark: SparkSession, path: str) -> Tables:
    """The input tables stored under ``path``."""
    return Tables(spark, path)
