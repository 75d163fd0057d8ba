"""History exports of any provider, read into the columns that features are built from.

An export is a folder or file of CSV with a header.  Its columns may have any of their
known names and stand in any order; those without a known name are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.constants import EXPORT_ALIASES, KEY, MEASURES, POLLUTANTS, TS
from smogcast.functions.timeparse import parse_local_time
from smogcast.sources.sinks import CSV_FORMAT

COLUMNS = [KEY, TS, *MEASURES]
REQUIRED = [KEY, TS, *POLLUTANTS]


def known_columns(names: list[str], aliases: dict[str, list[str]] = EXPORT_ALIASES) -> dict[str, str]:
    """The name that each canonical column has among ``names``; where it has several, its own or else the first alias."""
    found = {}
    for column in COLUMNS:
        present = [n for n in [column, *aliases.get(column, [])] if n in names]
        if present:
            found[column] = present[0]
    return found


def conform(export: DataFrame, found: dict[str, str]) -> DataFrame:
    """The canonical columns of an export of texts; absent ones are null, and rows without a readable time go."""
    def text(column):
        return F.col(f"`{found[column]}`")

    # Times are in UTC unless they state an offset.
    time = F.coalesce(parse_local_time(text(TS)).cast("timestamp"), text(TS).try_cast("timestamp"))
    measures = [(text(c).try_cast("double") if c in found else F.lit(None).cast("double")).alias(c) for c in MEASURES]
    return export.select(text(KEY).alias(KEY), time.alias(TS), *measures).where(F.col(TS).isNotNull())


def import_exports(spark: SparkSession, exports: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Rows of the exports (name: path) that can be read, and the names of the others with their missing columns.

    Weather may be missing.  An export without location, time or a pollutant is rejected whole.
    """
    accepted, rejected = [], []
    for name, path in exports.items():
        export = spark.read.options(**CSV_FORMAT).csv(path)
        found = known_columns(export.columns)
        missing = [c for c in REQUIRED if c not in found]
        if missing:
            rejected.append((name, missing))
        else:
            accepted.append(conform(export, found).select(F.lit(name).alias("export"), "*"))
    nothing = spark.createDataFrame([], f"export string, {KEY} string, {TS} timestamp, " + ", ".join(f"{c} double" for c in MEASURES))
    return reduce(DataFrame.unionByName, accepted, nothing), spark.createDataFrame(rejected, "export string, missing_columns array<string>")
