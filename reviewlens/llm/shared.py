"""Small helpers shared by the text-preparation operators."""

from __future__ import annotations

import gc
import time
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_dir, run_folder
from reviewlens.sources.tables import table_path


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of tables that ``stored`` returned


def fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    The rows survive a lost executor. Spark removes checkpoints and shuffle files once
    its JVM has collected what refers to them, so a collection is asked for after each
    step; a loop over many steps would fill the disks otherwise.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    kept = df.checkpoint()
    spark.sparkContext._jvm.System.gc()
    return kept


def release(spark: SparkSession) -> None:
    """Free the shuffle files of finished steps now that nothing refers to their plans.

    The JVM keeps a plan until Python has let go of it, which the bridge between the two tells it
    with a delay of about a second.
    """
    gc.collect()
    time.sleep(1.5)
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared work folder, and read back.

    Smaller than a checkpoint where columns compress well. ``discard`` removes it again.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    table = df.sparkSession.read.parquet(folder)
    _FOLDERS[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Remove the files behind a table that ``stored`` returned, once nothing reads it any more."""
    spark, folder = table.sparkSession, _FOLDERS.pop(table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def in_batches(df: DataFrame, most: str = "4m") -> DataFrame:
    """``df``, whose texts are to reach Python in batches of about ``most`` bytes.

    Spark's default of 10,000 rows takes much memory where texts are long. The bound is a
    setting of the session, and stays for the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)
    return df


def texts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table, cut to the named columns."""
    return spark.read.parquet(table_path(tables_dir, "documents")).select(*columns)


def is_held_out(id_column: str = "doc_id", folds: int = 4, fold: int = 2):
    """True for the documents that no model may learn from, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold
