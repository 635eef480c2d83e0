"""File sinks, folder scans and the shared working folder.

Every job that writes intermediate or final files puts them under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that executors on
other machines see them and lineage can be cut with a written table.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.sources.tables import read_typed

_WORK_SUBDIR = "basketry-work"


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random subfolder; share its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh folder
    is made and registered as the checkpoint folder; on a cluster a missing
    setting is an error, since a machine-local folder is not shared.
    """
    root = _conf_checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="basketry-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """Stable folder for ``job`` run on the inputs named by ``keys``.

    A rerun on the same inputs gets the same folder, so outputs are replaced
    rather than duplicated and saved stage tables can be found again.
    """
    digest = hashlib.sha1("\0".join(keys).encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), _WORK_SUBDIR, job, digest)


def input_version(spark: SparkSession, path: str) -> str:
    """A value that changes when the files of a Parquet table are replaced or added to."""
    parts = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    found = spark.read.parquet(path).select(F.xxhash64(*parts).alias("file")).distinct()
    return str(found.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0])


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (cuts lineage)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as header CSV, replacing whatever ``path`` held before."""
    writer = df.write.mode("overwrite").option("header", True)
    # text is written as it is, spaces at its ends included
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read every CSV part in a folder, gzip-compressed or not, as one table."""
    return read_typed(spark, path, schema, "csv")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with every column type inferred from the text.

    Handy for a first look at an unknown file.  Inference costs an extra pass
    over the data and turns zero-padded ids into numbers, so the jobs read the
    retail tables with :func:`read_csv_folder` and a declared schema instead.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def csv_roundtrip(df: DataFrame, path: str, schema) -> DataFrame:
    """Write ``df`` as header CSV (replacing earlier output) and read it back."""
    write_csv(df, path)
    return read_csv_folder(df.sparkSession, path, schema)


def write_submission(recs: DataFrame, path: str, compression: str | None = None) -> tuple[DataFrame, int]:
    """Write ``customer_id,prediction`` with a header and count the rows read back."""
    write_csv(recs.select("customer_id", "prediction"), path, compression)
    back = read_csv_folder(recs.sparkSession, path, schemas.SCORING_TARGETS)
    return back, back.count()


def run_stamp(now: _dt.datetime | None = None) -> str:
    """Export stamp ``dd-MM-yyyy_HH`` of the run's local time."""
    now = now or _dt.datetime.now()
    return now.strftime("%d-%m-%Y_%H")


def stamp_column(ts_col) -> "F.Column":
    """The same stamp as a column expression over a timestamp column."""
    return F.date_format(ts_col, "dd-MM-yyyy_HH")


def write_stamped_submission(recs: DataFrame, folder: str, prefix: str = "submission") -> tuple[str, str, DataFrame]:
    """Write the submission gzip-compressed under ``<prefix>_<stamp>.csv.gz``.

    Returns the stamp, the output path and the rows read back.
    """
    stamp = run_stamp()
    path = os.path.join(folder, f"{prefix}_{stamp}.csv.gz")
    back, _ = write_submission(recs, path, compression="gzip")
    return stamp, path, back


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and return the reloaded table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written Spark table."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def stage_table(spark: SparkSession, path: str, build, reuse: bool = True) -> DataFrame:
    """Return the stage table at ``path``, building and saving it when absent.

    ``build`` is a zero-argument callable returning the DataFrame to save.  A
    rerun with ``reuse=True`` reads the saved table instead of recomputing it.
    """
    if reuse and table_exists(spark, path):
        return spark.read.parquet(path)
    return save_table(build(), path)
