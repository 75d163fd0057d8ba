"""Writers: keyed Parquet tables, CSV exports and a versioned feature table.

Every write goes through the DataFrame writer so it is distributed and
atomic per job commit; nothing is collected to the driver.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.constants import TS
from smogcast.session import durable

# CSV in which any text comes back unchanged: quotes are doubled, and line breaks and outer spaces kept.
CSV_FORMAT = {"header": True, "timestampFormat": "yyyy-MM-dd HH:mm:ss", "escape": '"', "multiLine": True, "nullValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_keyed(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a table clustered and sorted on its key within files, so readers get tight min/max stats per file."""
    writer = df.repartition(*[F.col(k) for k in keys[:1]]).sortWithinPartitions(*keys).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as round-trip text (shortest repr) so values read back unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with header-first CSV files; nulls as empty fields, timestamps as yyyy-MM-dd HH:mm:ss (UTC)."""
    _csv_ready(df).write.mode("overwrite").options(**CSV_FORMAT, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_FORMAT).csv(path)


# --- versioned feature table ---------------------------------------------------------
#
# A version's folder v=<n> holds the parts that it wrote (rows of one month, or of some
# keys where rows have no time) and a manifest: for each part, the version whose files
# hold it.  So an upsert writes only the parts that new rows fall into.

_VERSION = re.compile(r"^v=(\d+)$")
PART, WRITTEN = "part", "written_by"
KEY_PARTS = 16
FEW_KEYS = 1_000_000


def file_system(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path`` (local disk, HDFS or object stores alike)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def create_once(spark: SparkSession, path: str) -> bool:
    """Creates an empty file; False if it exists, also where another run was faster."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        return False
    try:
        fs.create(p, False).close()
        return True
    except Exception:
        if fs.exists(p):
            return False
        raise


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    found = [(status.getPath(), _VERSION.match(status.getPath().getName())) for status in fs.listStatus(p)]
    return sorted(int(m.group(1)) for folder, m in found if m and fs.exists(folder.suffix("/manifest.json")))


def latest_version(spark: SparkSession, path: str) -> int | None:
    v = _versions(spark, path)
    return v[-1] if v else None


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v={version}"


def _manifest(spark: SparkSession, path: str, version: int) -> tuple[dict[str, int], T.StructType]:
    """The version that wrote each part, and the table's columns."""
    text = spark.read.text(f"{version_path(path, version)}/manifest.json", wholetext=True).first()[0]
    found = json.loads(text)
    return found["parts"], T.StructType.fromJson(found["columns"])


def _commit(spark: SparkSession, path: str, version: int, parts: dict[str, int], columns: T.StructType) -> None:
    """The manifest appears whole, by renaming it, and makes the version readable."""
    fs, draft = file_system(spark, f"{version_path(path, version)}/_draft")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps({"parts": parts, "columns": columns.jsonValue()}), "utf-8"))
    out.close()
    fs.rename(draft, file_system(spark, f"{version_path(path, version)}/manifest.json")[1])


def _read_parts(spark: SparkSession, path: str, parts: dict[str, int], columns: T.StructType) -> DataFrame:
    folders = [f"{version_path(path, v)}/{PART}={part}" for part, v in sorted(parts.items())]
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


def _written_parts(spark: SparkSession, path: str, version: int) -> set[str]:
    fs, folder = file_system(spark, version_path(path, version))
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {name.removeprefix(f"{PART}=") for name in names if name.startswith(f"{PART}=")}


def _rows_left(old: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``old`` whose key is not in ``gone``.

    The keys alone are compared first, as an upsert mostly replaces nearly all rows of a
    part: wide rows are then shuffled only where many of them stay.
    """
    left = durable(old.select(*keys).join(gone, keys, "left_anti").distinct().toDF(*[f"_left_{k}" for k in keys]))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_left_{k}")) for k in keys])
    return old.join(F.broadcast(left) if left.count() <= FEW_KEYS else left, same, "left_semi")


def drop_superseded(spark: SparkSession, path: str, own: list[int]) -> None:
    """Deletes the versions ``own``, which the caller published, but for parts that the last two versions read."""
    current = _versions(spark, path)[-2:]
    used = {(v, p) for version in current for p, v in _manifest(spark, path, version)[0].items()}
    for version in set(own) - set(current):
        fs, folder = file_system(spark, version_path(path, version))
        if not fs.exists(folder):
            continue
        for status in fs.listStatus(folder):
            if (version, status.getPath().getName().removeprefix(f"{PART}=")) not in used and not status.getPath().getName().endswith("_claim"):
                fs.delete(status.getPath(), True)


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A committed version of the table (the latest when ``version`` is None).

    ``origin`` is 'new' for the rows that this version brought and 'kept' for the others.
    """
    v = latest_version(spark, path) if version is None else version
    if v is None or v not in _versions(spark, path):
        raise FileNotFoundError(f"no committed version under {path}" if v is None else f"no committed version {v} under {path}")
    rows = _read_parts(spark, path, *_manifest(spark, path, v))
    return rows.withColumn("origin", F.when(F.col(WRITTEN) == v, "new").otherwise("kept")).drop(WRITTEN)


def read_features(spark: SparkSession, path: str, version: int, local: DataFrame | None = None) -> DataFrame:
    """Exactly that version of a published feature table, with its ``feature_source``.

    If the version is absent or empty, the rows of ``local`` are taken instead.
    Without ``local`` that is an error, as is a table without rows or times.
    """
    source = "feature_store"
    table = read_version(spark, path, version) if version in _versions(spark, path) else None
    if (table is None or table.isEmpty()) and local is not None:
        source, table = "local_features", local
    if table is None:
        raise FileNotFoundError(f"no committed version {version} under {path}")
    if TS not in table.columns or table.isEmpty():
        raise ValueError(f"the feature table read for version {version} has no rows or no column {TS}")
    return table.withColumn("feature_source", F.lit(source))


def upsert_version(spark: SparkSession, path: str, new_rows: DataFrame, keys: list[str], replaced: DataFrame | None = None) -> int:
    """Publish ``new_rows``, plus the previous version's rows whose key is not among them, as the next version.

    ``replaced`` names the keys whose earlier rows go, if they aren't just those of the new rows.

    Only parts that new rows fall into are written; the others stay where they are.
    ``new_rows`` are computed once, straight into the version's files.
    Earlier versions stay readable; the table is created when absent.  Reapplying the
    same rows yields the same content.  If another run publishes a version in the
    meantime, the rows are merged again, on top of it.
    """
    new_rows = new_rows.drop("origin")
    part = F.date_format(TS, "yyyy-MM") if TS in keys else F.pmod(F.xxhash64(keys[0]), F.lit(KEY_PARTS)).cast("string")
    part = F.coalesce(part, F.lit("none")).alias(PART)
    while True:
        prev = latest_version(spark, path)
        version = next(v for v in count((prev or 0) + 1) if create_once(spark, f"{version_path(path, v)}/_claim"))
        parts, columns = _manifest(spark, path, prev) if prev else ({}, T.StructType())
        merged = new_rows.withColumn(WRITTEN, F.lit(version))
        known = set(columns.names)
        columns = T.StructType([*columns, *(f for f in merged.schema if f.name not in known)])

        def write(rows: DataFrame, version: int = version) -> None:
            rows.select("*", part).write.mode("append").partitionBy(PART).parquet(version_path(path, version))

        write(merged)
        touched = _written_parts(spark, path, version)
        if replaced is None:
            gone = _read_parts(spark, path, dict.fromkeys(touched, version), columns).select(*keys)
        else:
            gone = replaced.select(*keys)
            touched |= {r[PART] for r in gone.select(part).distinct().collect()}
        if shared := {p: v for p, v in parts.items() if p in touched}:
            write(_rows_left(_read_parts(spark, path, shared, columns), gone, keys))
        if latest_version(spark, path) == prev:
            written = _written_parts(spark, path, version)
            parts = {p: v for p, v in parts.items() if p not in touched} | dict.fromkeys(written, version)
            _commit(spark, path, version, parts, columns)
            return version
