"""Tables that are kept from run to run and changed a few keys at a time.

A kept table is cut into buckets by its key.  A change writes new folders for
the buckets that hold its keys and then commits one small table that names the
folder of every bucket.  Until that commit readers see the table as it was, so
a run that stops midway changes nothing and can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.operators.catalog import current_catalog, merge_catalog_state, survey_catalog
from surveyframe.operators.definitions import codebook_refresh
from surveyframe.streaming.store import VersionedTable

PLACES = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("folder", T.StringType())])


class KeptTable:
    """Rows by key under ``path``, in as many buckets as given when it was first written."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64) -> None:
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self.places = VersionedTable(spark, f"{self.path}/places", PLACES)

    def _folders(self) -> dict[int, str]:
        """The folder of each bucket that has rows; as many entries as buckets at most."""
        return {r["bucket"]: r["folder"] for r in self.places.read().collect()}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, of: DataFrame | None = None) -> DataFrame | None:
        """The table, or None without rows.  With ``of``, only the buckets that keys of these rows fall in."""
        folders = self._folders()
        if of is not None:
            wanted = {r[0] for r in of.select(self._bucket()).distinct().collect()}
            folders = {b: f for b, f in folders.items() if b in wanted}
        if not folders:
            return None
        return self.spark.read.parquet(*[f"{self.path}/data/{f}/bucket={b}" for b, f in sorted(folders.items())])

    def replace(self, rows: DataFrame) -> int:
        """Put ``rows`` in place of all rows with their keys; returns the buckets written.

        Rows have the columns of the table.  Without rows no version is made.
        """
        fresh = f"{self.path}/incoming/{uuid.uuid4().hex}"
        rows.write.parquet(fresh)
        rows = self.spark.read.schema(rows.schema).parquet(fresh)
        touched = [r[0] for r in rows.select(self._bucket()).distinct().collect()]
        if touched:
            self._commit(rows, touched)
        # only this run knows the folder
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return len(touched)

    def _commit(self, rows: DataFrame, touched: list[int]) -> None:
        """Write the touched buckets with ``rows`` in them, then the folders of all buckets."""
        name = uuid.uuid4().hex
        folders = self._folders()
        old = [f"{self.path}/data/{folders[b]}/bucket={b}" for b in touched if b in folders]
        if old:
            kept = self.spark.read.schema(rows.schema).parquet(*old)
            rows = rows.unionByName(kept.join(rows.select(self.key).distinct(), self.key, "left_anti"))
        rows = rows.withColumn("bucket", self._bucket()).repartition("bucket")
        rows.write.partitionBy("bucket").parquet(f"{self.path}/data/{name}")
        places = sorted((folders | dict.fromkeys(touched, name)).items())
        self.places.write(self.spark.createDataFrame(places, PLACES).coalesce(1), (self.places.latest_version() or 0) + 1)


def upsert_catalog(table: KeptTable, pages: DataFrame) -> DataFrame:
    """The current catalog after a batch of catalog pages is merged into ``table`` by survey.

    Batches may come in any order and more than once: a survey keeps its
    newest listing, and surveys that a batch doesn't change aren't written.
    """
    rows = survey_catalog(pages)
    batch = merge_catalog_state(None, rows)
    old = table.read(of=batch)
    merged = merge_catalog_state(old, rows).join(batch.select("survey_id"), "survey_id", "left_semi")
    if old is not None:
        before = old.select("survey_id", F.struct(*[c for c in old.columns if c != "survey_id"]).alias("before"))
        now = F.struct(*[c for c in old.columns if c != "survey_id"])
        merged = merged.join(before, "survey_id", "left").filter(~now.eqNullSafe(F.col("before"))).drop("before")
    table.replace(merged)
    state = table.read()
    return current_catalog(batch if state is None else state)


def refresh_codebook(table: KeptTable, definitions: DataFrame) -> DataFrame:
    """The codebook table after a batch of definition fetches.

    A survey's rows are replaced together, once a usable fetch is newer than
    the one that they came from.
    """
    table.replace(codebook_refresh(table.read(of=definitions), definitions))
    state = table.read()
    # no definition was ever usable
    return codebook_refresh(None, definitions) if state is None else state
