"""Reading the landed tables of a dataset folder with declared schemas.

A dataset folder holds one Parquet table per source, named ``<table>.parquet``.
Declaring the schema avoids inference and pins the types every operator expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogcast.schemas import SOURCES
from smogcast.session import ensure_utc
from smogcast.sources.sinks import file_system

OPTIONAL = ("weather_payloads", "forecast_payloads")
COMPLETE = ("air_hourly",)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    Locations can do without weather and forecasts: an absent table of these is
    empty.  The history must have all its columns.
    """
    ensure_utc(spark)
    path = table_path(root, name)
    if name in OPTIONAL:
        fs, p = file_system(spark, path)
        if not fs.exists(p):
            return spark.createDataFrame([], SOURCES[name])
    if name in COMPLETE:
        missing = set(SOURCES[name].fieldNames()) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(SOURCES[name]).parquet(path)


class Sources:
    """Lazy accessors for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            return read_source(self.spark, self.root, name)
        raise AttributeError(name)
