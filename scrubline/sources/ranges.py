"""Tables that grow by parts, one for each load.

A load adds a part with the rows that it changes and leaves the earlier ones as
they are; for each key the row in the newest part counts. The parts of all
tables become visible together when the load's commit, a single small file, is
written. A run that stops before that leaves nothing that anyone reads. When a
table has many parts, the next load merges them into one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scrubline.operators.integrity import rows_of_keys
from scrubline.sources.storage import COMPRESSION, new_version, read_or_empty

#: Keys per range; commits name the ranges that a load changed.
SPAN = 1_000_000

#: Parts of a table that are merged by the load that finds them.
MANY_PARTS = 8

_COMMITS = StructType(
    [
        StructField("sequence", LongType()),
        StructField("load", StringType()),
        StructField("table_name", StringType()),
        StructField("part", StringType()),
        StructField("replaces", LongType()),
        StructField("range", LongType()),
    ]
)


class RangedTables:
    """Tables under ``folder``; the first column of each is its key, a whole number, unique within a part and never NULL.

    One writer at a time: two loads that run together may lose changes.
    """

    def __init__(self, spark: SparkSession, folder: str, span: int = SPAN):
        self.spark, self.folder, self.span = spark, folder, span
        self.staged: list[DataFrame] = []

    def _range(self, key: str) -> Column:
        return F.floor(F.col(key) / self.span).cast("long")

    def commits(self) -> DataFrame:
        """One row per load, table and range that was changed, and one per part without a range."""
        return read_or_empty(self.spark, f"{self.folder}/_commits", _COMMITS)

    def loads(self) -> list[str]:
        """Names of the loads in the tables, in the order of their commits."""
        return [r["load"] for r in self.commits().select("sequence", "load").distinct().orderBy("sequence").collect()]

    def _parts(self, name: str) -> list[str]:
        """Folders of the table's parts that count, oldest first."""
        parts = self.commits().where((F.col("table_name") == name) & F.col("range").isNull())
        parts = parts.select("part", "sequence", "replaces").orderBy("sequence", F.col("replaces").desc_nulls_last()).collect()
        merged = max((i for i, p in enumerate(parts) if p["replaces"]), default=0)
        return [p["part"] for p in parts[merged:]]

    def part(self, name: str, load: str) -> DataFrame:
        """The rows that the newest load of that name added to the table."""
        own = self.commits().where((F.col("table_name") == name) & (F.col("load") == load) & F.col("part").isNotNull() & F.col("replaces").isNull())
        return self.spark.read.parquet(own.agg(F.max_by("part", "sequence")).first()[0])

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The table as the last commit left it; empty before the first."""
        parts = self._parts(name)
        if not parts:
            return read_or_empty(self.spark, f"{self.folder}/{name}/none", schema)
        first, *later = [self.spark.read.schema(schema).parquet(p) for p in parts]
        return reduce(lambda rows, part: rows_of_keys(rows, schema[0].name, part, others=True).unionByName(part), later, first)

    def merge_parts(self, name: str, schema: StructType) -> None:
        """Write a table of many parts as one, at the next commit."""
        parts = self._parts(name)
        if len(parts) >= MANY_PARTS:
            self._stage(name, self.read(name, schema), len(parts))

    def _stage(self, name: str, rows: DataFrame, replaces: int | None) -> DataFrame:
        part = new_version(f"{self.folder}/{name}")
        rows.write.parquet(part, compression=COMPRESSION)
        place = [F.lit(name).alias("table_name"), F.lit(part).alias("part"), F.lit(replaces).cast("long").alias("replaces")]
        self.staged.append(self.spark.range(1).select(*place, F.lit(None).cast("long").alias("range")))
        return self.spark.read.schema(rows.schema).parquet(part)

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Take ``rows`` in at the next commit, in place of those with the same keys; returns them as written."""
        rows = self._stage(name, rows, None)
        touched = rows.select(self._range(rows.columns[0]).alias("range")).distinct()
        none = F.lit(None)
        self.staged.append(touched.select(F.lit(name).alias("table_name"), none.cast("string").alias("part"), none.cast("long").alias("replaces"), "range"))
        return rows

    def commit(self, load: str) -> None:
        """Make everything put in since the last commit visible under the name of the load."""
        sequence = (self.commits().agg(F.max("sequence")).first()[0] or 0) + 1
        rows = reduce(DataFrame.unionByName, self.staged)
        rows = rows.select(F.lit(sequence).cast("long").alias("sequence"), F.lit(load).alias("load"), "table_name", "part", "replaces", "range")
        rows.coalesce(1).write.mode("append").parquet(f"{self.folder}/_commits")
        self.staged = []
