"""Replace a Parquet table only after its successor is fully written.

``mode("overwrite")`` deletes the target before the new job runs, so a
failing job leaves nothing behind.  ``replace_parquet`` instead writes to a
fresh staging folder beside the target, reads the staged table back to check
its schema and row count, and only then swaps it in with two renames through
the Hadoop ``FileSystem`` of the target path (HDFS, object stores and local
disk alike).  The previous table is renamed aside rather than deleted, so it
stays available for rollback; pruning old copies is left to the owner's
retention policy.  If anything fails, the staging folder (made by this call)
is removed and the previous table is put back.

Limits: there is a short moment between the two renames when the path is
absent, one writer per target is assumed, and renames on object stores are
not atomic.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewlens.session import hadoop_fs

log = logging.getLogger(__name__)


class ExportCheckError(RuntimeError):
    """The table read back from storage differs from the one written."""


def replace_parquet(df: DataFrame, path: str, drop_replaced: bool = False) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing the previous table only on success.

    Returns the stored table as read back from ``path``.  The rows written
    are counted while they stream into the writer (``observe``), so ``df`` is
    computed once.  Raises :class:`ExportCheckError` when the staged table's
    schema or row count differs; the previous table is then left untouched.

    ``drop_replaced`` deletes the replaced table after the swap.  Only a
    caller that wrote that table itself earlier in the same run (a streaming
    sink rewriting its own result) should set it.
    """
    spark = df.sparkSession
    fs, target = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    parent = target.getParent()
    name = target.getName()
    tag = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    staging = jvm.org.apache.hadoop.fs.Path(parent, f"_{name}.staging-{tag}")
    aside = jvm.org.apache.hadoop.fs.Path(parent, f"_{name}.replaced-{tag}")
    moved_aside = False
    swapped = False
    try:
        written = Observation(f"replace_parquet_{tag}")
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(
            staging.toString()
        )
        stored = spark.read.parquet(staging.toString())
        if _columns(stored) != _columns(df):
            raise ExportCheckError(
                f"stored schema {stored.schema.simpleString()} differs from "
                f"{df.schema.simpleString()}"
            )
        expected = written.get["rows"]
        got = stored.count()
        if got != expected:
            raise ExportCheckError(f"stored {got} rows, wrote {expected}")
        if fs.exists(target):
            if not fs.rename(target, aside):
                raise OSError(f"could not move {path} aside")
            moved_aside = True
        if not fs.rename(staging, target):
            raise OSError(f"could not move staged output to {path}")
        swapped = True
        if moved_aside and drop_replaced:
            fs.delete(aside, True)
        elif moved_aside:
            log.info("previous table kept at %s", aside.toString())
    except BaseException:
        if moved_aside and not fs.exists(target):
            fs.rename(aside, target)
        if not swapped and fs.exists(staging):
            fs.delete(staging, True)
        raise
    # The staged schema was just checked; reuse it rather than infer it again.
    return spark.read.schema(stored.schema).parquet(path)


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    """Column names and type names; nullability is left out because Parquet does not keep it."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
