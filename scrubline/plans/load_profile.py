"""A running profile of the order tables, kept in one small summary per load and column.

Each load, a month of arrivals, is summarised once: counts, a HyperLogLog
sketch of the distinct values and a KLL sketch of the numbers. The profile
merges the stored summaries, so a new load reads no earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType

from scrubline.functions.dates import utc_day
from scrubline.functions.text import is_blank
from scrubline.sources.storage import job_folder, read_or_empty
from scrubline.sources.tables import Tables

#: Columns whose median the profile estimates.
MEASURED = ("shipping_cost", "total_amount", "quantity", "unit_price_at_order", "discount_pct")

#: Sketch sizes: distinct counts stay within about 2%, ranks of medians within about 0.5%.
HLL_BITS, KLL_SIZE = 14, 800

SUMMARIES = StructType(
    [
        StructField("table_name", StringType()),
        StructField("month", DateType()),
        StructField("mark", StringType()),
        StructField("column_name", StringType()),
        StructField("rows", LongType()),
        StructField("missing", LongType()),
        StructField("distinct_values", BinaryType()),
        StructField("numbers", BinaryType()),
    ]
)


def _summarised(name: str, kind: object) -> Column:
    """Counts and sketches of one column, as a struct."""
    c = F.col(name)
    missing = c.isNull() | (F.coalesce(is_blank(c), F.lit(False)) if isinstance(kind, StringType) else F.lit(False))
    comparable = F.unix_micros(c) if isinstance(kind, TimestampType) else c.cast("string") if isinstance(kind, DecimalType) else c
    if isinstance(kind, StringType):
        comparable = F.concat(F.lit("="), c)  # the sketch leaves out empty texts
    numbers = F.kll_sketch_agg_double(c.cast("double"), F.lit(KLL_SIZE)) if name in MEASURED else F.lit(None).cast("binary")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing"),
        F.hll_sketch_agg(comparable, F.lit(HLL_BITS)).alias("distinct_values"),
        numbers.alias("numbers"),
    )


def summarise_loads(table: DataFrame, name: str, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Summaries of the loads of ``table`` that ``stored`` lacks, and the mark of every load.

    A load's mark follows from its files: a load whose files were replaced is
    summarised again.
    """
    month = F.trunc(utc_day("ingested_at"), "month")
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").cast("decimal(38,0)")
    files = table.select(month.alias("month"), file.alias("file")).where("month is not null").groupBy("month")
    marks = files.agg(F.concat_ws(":", F.count(F.lit(1)), F.sum("file")).alias("mark")).withColumn("table_name", F.lit(name))
    marks = table.sparkSession.createDataFrame(marks.collect(), marks.schema)  # one row per month
    new = [r["month"] for r in marks.join(stored, ["table_name", "month", "mark"], "left_anti").select("month").distinct().collect()]
    columns = [_summarised(f.name, f.dataType) for f in table.schema.fields]
    rows = table.withColumn("month", month).where(F.col("month").isin(new) if new else F.lit(False))
    found = rows.groupBy("month").agg(F.array(*columns).alias("columns")).join(marks, "month")
    return found.select("table_name", "month", "mark", F.inline("columns")), marks


def running_profile(summaries: DataFrame) -> DataFrame:
    """Profile of each table and column up to the end of each load's month, from one summary per load."""
    ends = summaries.select("table_name", "column_name", F.col("month").alias("end"))
    upto = summaries.join(ends, ["table_name", "column_name"]).where("month <= end").groupBy("table_name", "column_name", F.col("end").alias("month"))
    merged = upto.agg(
        F.sum("rows").alias("rows"),
        F.sum("missing").alias("missing"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).cast("double").alias("distinct_estimate"),
        F.kll_merge_agg_double("numbers").alias("_numbers"),
    )
    measured = F.col("column_name").isin(*MEASURED)
    some = F.when(measured, F.kll_sketch_get_n_double("_numbers")) > 0
    return merged.withColumn("median_estimate", F.when(some, F.kll_sketch_get_quantile_double("_numbers", F.lit(0.5)))).drop("_numbers")


def running_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, missing and distinct values and medians of the order tables, month by month of arrival."""
    t = Tables(spark, base_dir)
    path = f"{job_folder(spark, 'running_load_profile', base_dir, HLL_BITS, KLL_SIZE)}/summaries"
    marks = None
    for name in ("shop_orders", "order_items"):
        new, own = summarise_loads(t.get(name), name, read_or_empty(spark, path, SUMMARIES))
        new.coalesce(1).write.mode("append").parquet(path)
        marks = own if marks is None else marks.unionByName(own)
    # A load that two runs summarised at the same time counts once.
    current = read_or_empty(spark, path, SUMMARIES).join(marks, ["table_name", "month", "mark"], "left_semi")
    return running_profile(current.dropDuplicates(["table_name", "month", "column_name"]))
