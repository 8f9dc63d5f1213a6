"""Stream sources and replay-safe sink tables."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featline.session import shared_dir

BATCH_COLUMN = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream.

    A folder of Parquet files (a landing zone) streams file by file; a single
    Parquet file streams as one micro-batch.
    """
    root = data_dir.rstrip("/")
    schema = spark.read.parquet(f"{root}/{name}.parquet").schema if not path_is_dir(spark, f"{root}/{name}") else None
    r = spark.readStream
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if schema is None:
        folder = f"{root}/{name}"
        return r.schema(spark.read.parquet(folder).schema).parquet(folder)
    # A single file: stream it through a one-file glob rooted at its folder.
    return r.schema(schema).option("basePath", root).parquet(f"{root}/[{name[0]}]{name[1:]}.parquet")


def run_available(query_builder, checkpoint: str):
    """Start a ``writeStream`` builder on everything available now and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


class BatchFolder:
    """A table made of one folder per micro-batch; replaying a batch overwrites its folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{BATCH_COLUMN}={batch_id}")

    def read(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        if not path_is_dir(spark, self.root):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        if before is not None:
            df = df.where(F.col(BATCH_COLUMN) < before)
        return df.drop(BATCH_COLUMN)


class VersionedTable:
    """A key-upserted table stored as immutable, hash-bucketed versions.

    Rows live in ``buckets`` files by a hash of the key columns.  Version ``n``
    is a manifest mapping each bucket to the folder holding its rows; an upsert
    rewrites only the buckets its updated keys fall in and points the new
    manifest at the old folders for the rest.  The manifest is written last
    (create, then rename), so a reader sees either the old or the new version,
    and a replayed batch rewrites the same version.
    """

    def __init__(self, root: str, keys: list[str], buckets: int = 64):
        self.root = root.rstrip("/")
        self.keys = keys
        self.buckets = buckets

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_manifest/v={version:012d}.json"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def versions(self, spark: SparkSession) -> list[int]:
        fs, p = _fs(spark, f"{self.root}/_manifest")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and name.endswith(".json"):
                out.append(int(name[2:-5]))
        return sorted(out)

    def _load(self, spark: SparkSession, version: int) -> dict[int, str]:
        fs, p = _fs(spark, self._manifest(version))
        stream = fs.open(p)
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return {int(k): v for k, v in json.loads(text).items()}

    def _save(self, spark: SparkSession, version: int, manifest: dict[int, str]) -> None:
        fs, final = _fs(spark, self._manifest(version))
        tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._manifest(version) + ".tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps({str(k): v for k, v in sorted(manifest.items())}).encode()))
        finally:
            out.close()
        if fs.exists(final):
            fs.delete(final, False)
        fs.rename(tmp, final)

    def read(self, spark: SparkSession, schema: T.StructType, version: int | None = None) -> DataFrame | None:
        vs = self.versions(spark)
        if version is None:
            if not vs:
                return None
            version = vs[-1]
        elif version not in vs:
            return None
        paths = sorted(set(self._load(spark, version).values()))
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    def write(
        self, df: DataFrame, version: int, base: dict[int, str] | None = None, touched: set[int] | None = None
    ) -> None:
        """Write ``df``'s rows as the buckets they fall in; the ``touched`` buckets are
        replaced and every other bucket is taken from ``base``."""
        folder = f"{self.root}/data/v={version:012d}"
        b = df.withColumn("_bucket", self._bucket())
        b.write.mode("overwrite").partitionBy("_bucket").parquet(folder)
        spark = df.sparkSession
        fs, p = _fs(spark, folder)
        written = {}
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("_bucket="):
                written[int(name.split("=", 1)[1])] = f"{folder}/{name}"
        manifest = {k: v for k, v in (base or {}).items() if k not in (touched or set())}
        manifest.update(written)
        self._save(spark, version, manifest)

    def _touched_buckets(self, df: DataFrame) -> list[int]:
        # At most ``buckets`` values.
        return [r[0] for r in df.select(self._bucket().alias("_b")).distinct().collect()]

    def upsert(self, spark: SparkSession, updates: DataFrame, base_version: int | None, new_version: int) -> None:
        """Rows of ``updates`` replace rows with equal keys; untouched buckets are not rewritten.

        Without a ``base_version`` the updates are the first version.  The updates
        are computed once and kept in the shared folder while they are merged.
        """
        shared_dir(spark)
        updates = updates.checkpoint()
        if base_version is None:
            self.write(updates, new_version)
            return
        if base_version not in self.versions(spark):
            raise ValueError(f"{self.root} has no version {base_version} to update")
        base = self._load(spark, base_version)
        touched = set(self._touched_buckets(updates))
        paths = sorted({v for k, v in base.items() if k in touched})
        if paths:
            prev = spark.read.schema(updates.schema).parquet(*paths)
            merged = upsert(prev, updates, self.keys)
        else:
            merged = updates
        self.write(merged, new_version, base, touched)


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with equal keys (nulls match nulls)."""
    u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(u[f"_u_{k}"])
        cond = c if cond is None else cond & c
    kept = current.join(u, cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))
