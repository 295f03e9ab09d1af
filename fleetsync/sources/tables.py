"""Stored tables: typed Parquet and CSV scans, and the atomic publish of a run.

A table lives under ``<path>/<format>/``. Each write goes to a fresh
``run-<n>/`` folder; when the data is complete, ``_manifest.json`` is renamed
into that folder through the Hadoop FileSystem API. The current table is the
highest-numbered run that has a manifest, so readers never see a partial or
failed run, and data and manifest are published by the same rename.

A table with a watermark is laid out in one folder for each month of it, and
the manifest lists the folders that make up the table. A run that changes a few
months writes these alone and takes the other folders over from earlier runs.
Earlier runs are left in place, for readers still using them and for later runs.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ENGINE_VERSION = "0.1.0"
MANIFEST = "_manifest.json"
FORMATS = ("parquet", "csv")
# Parquet codecs a table may be written with; "none" writes uncompressed.
PARQUET_CODECS = ("snappy", "gzip", "brotli", "zstd", "lz4", "none")
# Spark's "lz4" Parquet codec is the Hadoop framing; "lz4_raw" is the
# standard LZ4 codec other Parquet readers expect.
_SPARK_CODEC = {"snappy": "snappy", "gzip": "gzip", "zstd": "zstd", "lz4": "lz4_raw", "none": "uncompressed"}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class TableError(RuntimeError):
    """A stored table is missing, corrupted or would be published empty."""


class _FS:
    """Minimal Hadoop FileSystem access through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(self._conf)

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, p) -> bool:
        return self.fs.exists(p)

    def list_dirs(self, p) -> list[str]:
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p) if s.isDirectory()]

    def write_text(self, p, text: str) -> None:
        out = self.fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p) -> str:
        stream = self.fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def rename(self, src, dst) -> bool:
        return self.fs.rename(src, dst)


def _runs(fs: _FS, fmt: str) -> list[int]:
    out = []
    for name in fs.list_dirs(fs.path(fmt)):
        if name.startswith("run-") and name[4:].isdigit():
            out.append(int(name[4:]))
    return sorted(out)


def current_run(spark: SparkSession, path: str, fmt: str = "parquet") -> str | None:
    """Folder of the latest published run of the table, or None."""
    fs = _FS(spark, path)
    for n in reversed(_runs(fs, fmt)):
        if fs.exists(fs.path(fmt, f"run-{n}", MANIFEST)):
            return fs.path(fmt, f"run-{n}").toString()
    return None


def read_manifest(spark: SparkSession, path: str, fmt: str = "parquet") -> dict | None:
    run = current_run(spark, path, fmt)
    if run is None:
        return None
    fs = _FS(spark, run)
    return json.loads(fs.read_text(fs.path(MANIFEST)))


def check_columns(df: DataFrame, schema: StructType, what: str) -> None:
    """Refuse a stored table whose columns or types differ from the declared schema."""
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    if stored != declared:
        diff = sorted(set(stored.items()) ^ set(declared.items()))
        raise TableError(f"{what}: stored columns differ from the declared schema: {diff}")


def save_parquet(df: DataFrame, folder: str, codec: str) -> None:
    """Writes a new folder of Parquet files with one of the codecs."""
    writer, save = _writer(df, "parquet", codec)
    save(writer.mode("errorifexists"), folder)


def month_name(watermark: str) -> str:
    """The name that the folders of a watermark's months begin with."""
    return f"{watermark}_month"


def _month(folder: str) -> int | None:
    """The month of a folder as ``yyyymm``; null for rows without a watermark."""
    value = folder.rpartition("=")[2]
    return int(value) if value.isdigit() else None


def split_folders(folders: list[str], start: dt.datetime) -> tuple[list[str], list[str]]:
    """A table's folders that end before ``start`` or hold rows without a watermark, and the others."""
    first = start.year * 100 + start.month
    before = [f for f in folders if _month(f) is None or _month(f) < first]
    return before, [f for f in folders if f not in before]


def read_folders(spark: SparkSession, path: str, folders: list[str], schema: StructType | None, fmt: str = "parquet") -> DataFrame:
    """The rows of some folders of a table; a value that isn't of its declared type fails the read."""
    if not folders:
        return spark.createDataFrame([], schema or StructType())
    found = [f"{path.rstrip('/')}/{fmt}/{folder}" for folder in folders]
    if fmt == "parquet":
        return spark.read.parquet(*found)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(found)
    )


def _published_folders(spark: SparkSession, path: str, fmt: str) -> list[str]:
    manifest = read_manifest(spark, path, fmt)
    if manifest is None:
        raise TableError(f"no published {fmt} table under {path}")
    return manifest["folders"]


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read the current Parquet run of a table; a missing table is an error."""
    df = read_folders(spark, path, _published_folders(spark, path, "parquet"), schema)
    if schema is not None:
        check_columns(df, schema, path)
        df = df.select(*[f.name for f in schema.fields])
    return df


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current CSV run with the declared schema; a bad value fails the read."""
    return read_folders(spark, path, _published_folders(spark, path, "csv"), schema, "csv")


def scan(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    return parquet_scan(spark, path, schema) if fmt == "parquet" else csv_scan(spark, path, schema)


def _writer(df: DataFrame, fmt: str, compression: str | None):
    if fmt == "parquet":
        codec = compression or "snappy"
        if codec == "brotli":
            raise TableError("brotli Parquet output is not available in this Spark build")
        if codec not in _SPARK_CODEC:
            raise TableError(f"unknown parquet codec {codec!r}; expected one of {PARQUET_CODECS}")
        return df.write.option("compression", _SPARK_CODEC[codec]), lambda w, p: w.parquet(p)
    if fmt == "csv":
        if compression not in (None, "none"):
            raise TableError("csv tables are written without compression")
        w = (
            df.write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("encoding", "UTF-8")
        )
        return w, lambda w, p: w.csv(p)
    raise TableError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def _laid_out(df: DataFrame, name: str, value: Column, order: tuple[str, ...] | None) -> DataFrame:
    """Rows dealt out for one folder for each ``value``, large ones to several tasks.

    With ``order`` they also go by these columns, nulls first, so a table's rows are in order if its
    folders are read as the manifest lists them and files by name. The last of them isn't stored.
    """
    if name in df.columns:
        raise TableError(f"the table has a column named {name}")
    df = df.withColumn(name, value)
    if order is None:
        return df.hint("rebalance", name)
    return df.repartitionByRange(name, *order).sortWithinPartitions(name, *order).drop(order[-1])


def publish(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    compression: str | None = "snappy",
    manifest: dict,
    watermark: str | None,
    taken_over: list[str] | tuple = (),
    rows_taken_over: int = 0,
    place: str | None = None,
    by: tuple[str, Column] | None = None,
    allow_empty: bool = False,
    extra: dict[str, DataFrame] | None = None,
) -> dict:
    """Write ``df`` as a new run of the table and publish it with its manifest.

    ``taken_over`` names folders of earlier runs that belong to the table as well, with
    ``rows_taken_over`` rows. The manifest's ``record_count`` and ``most_recent_record_utc`` are observed
    while rows are written, so nothing is read again. An empty table is refused unless ``allow_empty``: the run stays unpublished.
    ``place`` is a column that isn't stored, by which rows of equal watermarks are ordered. ``by`` names another value
    than the month to lay a table without a watermark out by. ``extra`` frames (such as the
    quarantine list) are written next to the data in the same run folder.
    """
    spark = df.sparkSession
    fs = _FS(spark, path)
    runs = _runs(fs, fmt)
    n = (runs[-1] + 1) if runs else 1
    run = fs.path(fmt, f"run-{n}").toString()
    seen = Observation()
    if watermark:
        by = month_name(watermark), F.year(watermark) * 100 + F.month(watermark)
    rows = _laid_out(df, *by, (watermark, place) if place else None) if by else df
    rows = rows.observe(seen, F.count(F.lit(1)).alias("n"), (F.max(watermark) if watermark else F.lit(None).cast("timestamp")).alias("latest"))
    writer, save = _writer(rows, fmt, compression)
    save(writer.mode("errorifexists").partitionBy(*([by[0]] if by else [])), run)
    for name, frame in (extra or {}).items():
        frame.write.mode("errorifexists").parquet(fs.path(fmt, f"run-{n}", f"_{name}").toString())
    written, latest = seen.get["n"], seen.get["latest"]
    folders = [f"run-{n}"]
    if by:
        folders = own = [f"run-{n}/{name}" for name in fs.list_dirs(fs.path(fmt, f"run-{n}")) if name.startswith(f"{by[0]}=")]
    if watermark:
        folders = sorted([*taken_over, *own], key=lambda f: (_month(f) is None, _month(f), f))
        dated = [f for f in folders if _month(f) is not None]
        if latest is None and dated:  # every dated row was taken over
            latest = read_folders(spark, path, dated[-1:], df.schema, fmt).agg(F.max(watermark)).first()[0]
    if written + rows_taken_over == 0 and not allow_empty:
        raise TableError(f"refusing to publish an empty table at {path}")
    if watermark and latest is None:
        raise TableError(f"every {watermark} is null; the table would have no high watermark")
    record = manifest | {
        "record_count": written + rows_taken_over,
        "most_recent_record_utc": latest.astimezone(dt.timezone.utc).isoformat() if latest else None,
        "output_format": fmt,
        "compression": compression if fmt == "parquet" else None,
        "run_completed_utc": dt.datetime.now(dt.timezone.utc).isoformat(),
        "engine_version": ENGINE_VERSION,
        "run": n,
        "folders": folders,
    }
    tmp = fs.path(fmt, f"run-{n}", "_manifest.tmp")
    fs.write_text(tmp, json.dumps(record, sort_keys=True))
    if not fs.rename(tmp, fs.path(fmt, f"run-{n}", MANIFEST)):
        raise TableError(f"could not publish run {run}")
    return record


def manifest_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Manifests as rows with typed timestamps."""
    rows = []
    for r in records:
        rows.append(
            (
                r["endpoint"],
                r.get("engine_version", ENGINE_VERSION),
                r.get("run_mode"),
                _ts(r.get("run_started_utc")),
                _ts(r.get("run_completed_utc")),
                _ts(r.get("most_recent_record_utc")),
                int(r["record_count"]),
                r.get("output_format"),
                r.get("compression"),
                r.get("filters_hash"),
                r.get("lessee_codes"),
            )
        )
    return spark.createDataFrame(
        rows,
        "endpoint string, engine_version string, run_mode string, run_started_utc timestamp,"
        " run_completed_utc timestamp, most_recent_record_utc timestamp, record_count bigint,"
        " output_format string, compression string, filters_hash string, lessee_codes array<string>",
    )


def _ts(value):
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)
