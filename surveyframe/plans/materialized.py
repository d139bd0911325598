"""Tables written once per landing snapshot and shared by later jobs.

The response table and the codebook feed most summaries.  Each is written
to a folder under the session's checkpoint
directory the first time a job needs it, keyed by the landed files it was
built from (path, size and modification time), and later jobs of the same
application read the written table.  Writing also cuts the lineage, so a
summary never recomputes the pipeline behind it, and a lost executor costs
only the tasks of the current job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveyframe.sources.shared import new_state_dir

#: Bytes of landed files for each bucket of a written table.
BUCKET_BYTES = 4 << 20

_WRITTEN: dict[tuple, str] = {}
_SCHEMAS: dict[str, StructType] = {}


def snapshot(spark: SparkSession, paths: list[str]) -> tuple:
    """Identity of the landed files under ``paths``: names, sizes and
    modification times, so a changed landing builds a new table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((path, None))
            continue
        files = fs.listFiles(p, True)
        seen = []
        while files.hasNext():
            st = files.next()
            seen.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        out.append((path, tuple(sorted(seen))))
    return tuple(out)


def written_table(
    spark: SparkSession,
    name: str,
    inputs: list[str],
    build: Callable[[], DataFrame],
    columns: list[str],
) -> DataFrame:
    """The table ``build()`` gives, written once per input snapshot and read
    back with ``columns`` in order."""
    key = (spark.sparkContext.applicationId, name, snapshot(spark, inputs))
    path = _WRITTEN.get(key)
    if path is None:
        path = new_state_dir(spark, name)
        built = build()
        _SCHEMAS[path] = built.schema
        built.write.parquet(path)
        _WRITTEN[key] = path
    return spark.read.schema(_SCHEMAS[path]).parquet(path).select(*columns)


def bucketed_table(
    spark: SparkSession,
    name: str,
    inputs: list[str],
    build: Callable[[int], DataFrame],
    keys: list[str],
) -> DataFrame:
    """As ``written_table``, in buckets by ``keys``, so that later jobs group and
    join by the keys without moving rows.

    ``build`` takes the number of buckets, which grows with the input, and
    gives rows that already lie in as many partitions by the keys: each task then
    writes few files, and keeps one open per bucket instead of sorting its rows."""
    landed = snapshot(spark, inputs)
    key = (spark.sparkContext.applicationId, name, landed)
    if key not in _WRITTEN:
        size = sum(file[1] for _, files in landed for file in files or ())
        buckets = max(spark.sparkContext.defaultParallelism, size // BUCKET_BYTES)
        path = new_state_dir(spark, name)
        table = path.rsplit("/", 1)[-1].replace("-", "_")
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        before = spark.conf.get(writers)
        spark.conf.set(writers, 64)
        try:
            build(buckets).write.bucketBy(buckets, *keys).option("path", path).saveAsTable(table)
        finally:
            spark.conf.set(writers, before)
        _WRITTEN[key] = table
    return spark.table(_WRITTEN[key])
