"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "skywatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every derived time and text is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local session without the setting gets a fresh folder of its own.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="skywatch-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run; writers create it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a reused table under the shared checkpoint folder and read it back.

    Its inputs run once and the lineage is cut, so a lost executor costs a
    reread instead of a recomputation.  Shuffle files of the finished write are
    released at once.  One write job, unlike ``checkpoint()``, which recomputes
    its input to write it.  Zstandard keeps the copies of whole texts small, since
    they stay until the run's folder is cleared.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark, name)}/data"
    release = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(release, "false")
    spark.conf.set(release, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(release, before)
    return spark.read.schema(df.schema).parquet(path)


def _versions(spark: SparkSession, table: str, pattern: str) -> list[int]:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = jvm.org.apache.hadoop.fs.Path(f"{table}/{pattern}")
    return [int(m.group(1)) for f in found.getFileSystem(conf).globStatus(found) or []
            if (m := re.search(r"/version=(\d+)", f.getPath().toString()))]


def lasting_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of a lasting table; none if no version was completed."""
    complete = _versions(spark, table, "version=*/_SUCCESS")
    return spark.read.parquet(f"{table}/version={max(complete):06d}") if complete else None


def store_lasting(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as the next version of the lasting table in the folder ``table`` and read it back.

    Readers see a version once Spark has marked its write as complete, so a run that
    stops halfway leaves the table as it was.  Earlier versions stay until they are
    cleared by hand.
    """
    spark = df.sparkSession
    number = max(_versions(spark, table, "version=*"), default=0) + 1
    df.write.parquet(f"{table}/version={number:06d}")
    return lasting_table(spark, table)


def tables_folder(spark: SparkSession, source: str) -> str:
    """Where the lasting tables made from the folder ``source`` are kept.

    The place stays the same in later applications if ``spark.checkpoint.dir`` is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    name = re.sub(r"\W+", "-", source.rstrip("/")).strip("-")
    return f"{root.rstrip('/')}/tables/{name}"
