"""Structured Streaming jobs over arriving orders and order lines.

Sources are file streams over the raw tables, so new files dropped into a
table's folder are picked up by the next micro-batch. Every job keeps its
checkpoint and its sinks under one folder in the shared checkpoint
location, and runs with ``availableNow`` so it processes what has arrived
and stops; calling it again resumes from the checkpoint.

Exactly-once output without a transactional table format:

* ``foreachBatch`` sinks write each micro-batch to its own ``epoch=N``
  folder with ``overwrite``; a batch replayed after a failure rewrites the
  same folder, so no row is lost or repeated.
* Keyed tables (current orders, first arrivals) are a compacted base plus
  one delta per micro-batch (``KeyedLog``); readers reduce base and deltas
  per key, so a micro-batch writes only its own rows.
* Append-only outputs without a merge use Spark's file sink, whose commit
  log makes them exactly-once.

Each job returns the final result read back from its sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from scrubline.functions.dates import parse_store_day, utc_day, utc_midnight_micros
from scrubline.functions.text import is_missing
from scrubline.operators.dedupe import first_arrivals, latest_versions
from scrubline.operators.integrity import has_parent
from scrubline.sources.schemas import ORDER_ITEMS, RAW_TABLES, SHOP_ORDERS
from scrubline.sources.storage import job_folder, materialize, read_if_present, read_or_empty
from scrubline.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame over a raw table's files, with its declared schema."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(RAW_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        # A table stored as a single file: stream its folder, restricted to that file.
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _run(stream: DataFrame, checkpoint: str, batch_fn=None, sink_path: str | None = None) -> None:
    """Process everything that has arrived, then stop; resumes from ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        query = writer.foreachBatch(batch_fn).start()
    else:
        query = writer.format("parquet").option("path", sink_path).outputMode("append").start()
    query.awaitTermination()


def _write_epoch(df: DataFrame, folder: str, epoch: int, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{folder}/epoch={epoch}")


class KeyedLog:
    """A keyed table kept as a compacted base plus one delta folder per micro-batch.

    ``reduce`` picks one row per key from any set of versions (latest version,
    first arrival); it is associative and order-independent, so reducing the
    base together with the deltas gives the same table as merging batch by
    batch. Each micro-batch writes only its own reduced rows, so its cost
    grows with the batch, not with the table; every ``compact_every`` epochs
    the base is rewritten to fold the deltas in. A replayed epoch overwrites
    its own delta (and base) folder with the same rows.
    """

    def __init__(self, folder: str, schema: StructType, reduce, compact_every: int = 16, partition_by: str | None = None):
        self.folder = folder
        self.schema = schema
        self.reduce = reduce
        self.compact_every = compact_every
        self.partition_by = partition_by

    def _base_epoch(self, spark: SparkSession, upto: int | None) -> int | None:
        base = read_if_present(spark, f"{self.folder}/base")
        if base is None:
            return None
        if upto is not None:
            base = base.where(F.col("epoch") <= F.lit(upto))
        return base.agg(F.max("epoch")).first()[0]

    def versions(self, spark: SparkSession, upto: int | None = None, base_upto: int | None = None) -> DataFrame:
        """Base and deltas up to epoch ``upto`` (all when None), not yet reduced.

        The base is the newest one written at or before ``base_upto``
        (default ``upto``); the deltas after it fill the gap.
        """
        cols = self.schema.fieldNames()
        b = self._base_epoch(spark, upto if base_upto is None else base_upto)
        parts = []
        if b is not None:
            parts.append(spark.read.schema(self.schema).parquet(f"{self.folder}/base/epoch={b}").select(*cols))
        deltas = read_if_present(spark, f"{self.folder}/deltas")
        if deltas is not None:
            keep = F.lit(True) if b is None else F.col("epoch") > F.lit(b)
            if upto is not None:
                keep = keep & (F.col("epoch") <= F.lit(upto))
            parts.append(deltas.where(keep).select(*cols))
        if not parts:
            return spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table as of epoch ``upto`` (the latest when None)."""
        return self.reduce(self.versions(spark, upto))

    def append(self, batch: DataFrame, epoch: int) -> None:
        """foreachBatch function: record a micro-batch, compacting periodically."""
        spark = batch.sparkSession
        delta = self.reduce(batch.select(*self.schema.fieldNames()))
        _write_epoch(delta, f"{self.folder}/deltas", epoch, self.partition_by)
        if (epoch + 1) % self.compact_every == 0:
            # Built from older bases only, so a replay never reads what it overwrites.
            merged = self.reduce(self.versions(spark, upto=epoch, base_upto=epoch - 1))
            _write_epoch(merged, f"{self.folder}/base", epoch, self.partition_by)


# ------------------------------------------------------------------ jobs


def validation_reason() -> F.Column:
    """Name of the first failed validation check of an order row, NULL when valid."""
    day = parse_store_day("order_date")
    total = F.col("total_amount")
    return (
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(F.col("order_status").isNull(), F.lit("missing_status"))
        .when(day.isNull(), F.lit("unreadable_order_date"))
        .when(total.isNull() | (total <= 0), F.lit("non_positive_total"))
    )


def stream_order_validation(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Valid arriving orders with a real order day; the rest quarantined with a reason."""
    folder = job_folder(spark, "stream_order_validation", base_dir)
    stream = table_stream(spark, base_dir, "shop_orders", files_per_batch).select(
        "*", parse_store_day("order_date").alias("order_day"), validation_reason().alias("reason")
    )
    valid_cols = ["order_id", "customer_id", "order_day", "order_status", "total_amount", "ingested_at"]

    def batch_fn(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        _write_epoch(batch.where(F.col("reason").isNull()).select(*valid_cols), f"{folder}/valid", epoch)
        _write_epoch(batch.where(F.col("reason").isNotNull()).drop("order_day"), f"{folder}/quarantine", epoch)
        batch.unpersist()

    _run(stream, f"{folder}/checkpoint", batch_fn)
    schema = StructType([*SHOP_ORDERS.fields, StructField("order_day", DateType())])
    out = read_if_present(spark, f"{folder}/valid")
    if out is None:
        return spark.createDataFrame([], schema).select(*valid_cols)
    return out.select(*valid_cols)


def stream_order_upsert(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Current-orders table kept up to date from the order stream, latest version per id."""
    folder = job_folder(spark, "stream_order_upsert", base_dir)
    log = KeyedLog(f"{folder}/current", SHOP_ORDERS, lambda df: latest_versions(df, "order_id"))
    _run(table_stream(spark, base_dir, "shop_orders", files_per_batch), f"{folder}/checkpoint", log.append)
    return log.read(spark)


STREAM_LINE_DEDUP_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price_at_order, discount_pct, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at ASC, order_item_id,
  order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
  discount_pct NULLS FIRST) AS rn FROM order_items) WHERE rn = 1
"""


def stream_line_dedup(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving order lines without re-deliveries: the first arrival of each line id."""
    folder = job_folder(spark, "stream_line_dedup", base_dir)
    log = KeyedLog(f"{folder}/lines", ORDER_ITEMS, lambda df: first_arrivals(df, "order_item_id"))
    _run(table_stream(spark, base_dir, "order_items", files_per_batch), f"{folder}/checkpoint", log.append)
    return log.read(spark)


STREAM_RETURNS_CAPTURE_SQL = f"""
SELECT order_item_id, CAST(abs(quantity) AS INTEGER) AS quantity_returned,
  DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER) AS return_date
FROM ({STREAM_LINE_DEDUP_SQL}) WHERE quantity < 0
"""

def stream_returns_capture(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A return for each order line whose first arrival has a negative quantity.

    The first arrivals are kept by line id whatever their quantity, so a
    return is corrected, added or withdrawn when an earlier arrival of its
    line is delivered later. The returns table is written anew after each run.
    """
    folder = job_folder(spark, "stream_returns_capture", base_dir)
    log = KeyedLog(f"{folder}/lines", ORDER_ITEMS, lambda df: first_arrivals(df, "order_item_id"))
    _run(table_stream(spark, base_dir, "order_items", files_per_batch), f"{folder}/checkpoint", log.append)
    returns = log.read(spark).where(F.col("quantity") < 0)
    return materialize(
        returns.select(
            "order_item_id", F.abs("quantity").cast("int").alias("quantity_returned"), utc_day("ingested_at").alias("return_date")
        ),
        f"{folder}/returns",
    )


STREAM_ORDER_VALIDATION_SQL = """
SELECT order_id, customer_id, order_day, order_status, total_amount, ingested_at FROM (
  SELECT *, CASE
    WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z') THEN try_strptime(order_date, '%Y-%m-%d')::DATE
    WHEN regexp_matches(order_date, '^[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}\\z') THEN try_strptime(order_date, '%d.%m.%Y')::DATE
    WHEN regexp_matches(order_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z') THEN try_strptime(order_date, '%d/%m/%Y')::DATE
  END AS order_day FROM shop_orders)
WHERE customer_id IS NOT NULL AND order_status IS NOT NULL AND order_day IS NOT NULL AND total_amount > 0
"""

_DAILY_SCHEMA = "order_day date, orders bigint, missing_payment bigint, bad_total bigint"


def stream_daily_order_quality(
    spark: SparkSession, base_dir: str, late_after_days: int = 8, files_per_batch: int | None = None
) -> DataFrame:
    """Orders and defects per order day; rows arriving a week or more late go to a side output.

    Each micro-batch writes its partial counts per day; the result adds the
    partials, so it is the same however the stream was cut into batches.
    """
    folder = job_folder(spark, "stream_daily_order_quality", base_dir)
    stream = table_stream(spark, base_dir, "shop_orders", files_per_batch).withColumn("order_day", parse_store_day("order_date"))

    def batch_fn(batch: DataFrame, epoch: int) -> None:
        dated = batch.where(F.col("order_day").isNotNull())
        on_time = F.unix_micros("ingested_at") < utc_midnight_micros("order_day", late_after_days)
        dated = dated.withColumn("_on_time", on_time).persist()
        _write_epoch(dated.where(~F.col("_on_time")).drop("_on_time"), f"{folder}/late", epoch)
        total = F.col("total_amount")
        partial = dated.where(F.col("_on_time")).groupBy("order_day").agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(is_missing("payment_method")).alias("missing_payment"),
            F.count_if(total.isNull() | (total <= 0)).alias("bad_total"),
        )
        _write_epoch(partial, f"{folder}/partials", epoch)
        dated.unpersist()

    _run(stream, f"{folder}/checkpoint", batch_fn)
    partials = read_if_present(spark, f"{folder}/partials")
    if partials is None:
        return spark.createDataFrame([], _DAILY_SCHEMA)
    return partials.groupBy("order_day").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("missing_payment").cast("bigint").alias("missing_payment"),
        F.sum("bad_total").cast("bigint").alias("bad_total"),
    )


STREAM_DAILY_ORDER_QUALITY_SQL = """
WITH d AS (SELECT *, CASE
    WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z') THEN try_strptime(order_date, '%Y-%m-%d')::DATE
    WHEN regexp_matches(order_date, '^[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}\\z') THEN try_strptime(order_date, '%d.%m.%Y')::DATE
    WHEN regexp_matches(order_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z') THEN try_strptime(order_date, '%d/%m/%Y')::DATE
  END AS order_day FROM shop_orders)
SELECT order_day, count(*) AS orders,
  count(*) FILTER (WHERE payment_method IS NULL OR trim(payment_method, ' ') = '') AS missing_payment,
  count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0) AS bad_total
FROM d WHERE order_day IS NOT NULL AND epoch_us(ingested_at) < ((order_day - DATE '1970-01-01') + 8) * 86400000000
GROUP BY order_day
"""


def stream_orphan_line_watch(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving order lines whose product is NULL or unknown to the product table."""
    folder = job_folder(spark, "stream_orphan_line_watch", base_dir)
    products = read_table(spark, base_dir, "products")
    lines = table_stream(spark, base_dir, "order_items", files_per_batch).select("order_item_id", "order_id", "product_id", "ingested_at")
    flagged = has_parent(lines, "product_id", products, "product_id", "_known")
    orphans = flagged.where(~F.col("_known")).drop("_known")
    _run(orphans, f"{folder}/checkpoint", sink_path=f"{folder}/orphans")
    out = read_if_present(spark, f"{folder}/orphans")
    cols = ["order_item_id", "order_id", "product_id", "ingested_at"]
    if out is None:
        return spark.createDataFrame([], StructType([ORDER_ITEMS[c] for c in cols]))
    return out.select(*cols)


STREAM_ORPHAN_LINE_WATCH_SQL = """
SELECT order_item_id, order_id, product_id, ingested_at FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


def stream_late_line_alerts(
    spark: SparkSession, base_dir: str, late_after_days: int = 7, files_per_batch: int | None = None
) -> DataFrame:
    """Order lines that arrive more than a week after the first arrival of their order.

    Both tables are streams, and lines and orders may be delivered in any
    order: the first arrival of each order and the lines seen so far are kept,
    and the alerts are drawn from them into a table of their own.
    """
    folder = job_folder(spark, "stream_late_line_alerts", base_dir)
    arrival = StructType([SHOP_ORDERS["order_id"], SHOP_ORDERS["ingested_at"]])
    first = KeyedLog(f"{folder}/arrivals", arrival, lambda df: df.groupBy("order_id").agg(F.min("ingested_at").alias("ingested_at")))
    _run(table_stream(spark, base_dir, "shop_orders", files_per_batch), f"{folder}/orders_checkpoint", first.append)
    columns = ["order_item_id", "order_id", "ingested_at"]
    lines = table_stream(spark, base_dir, "order_items", files_per_batch).where("order_id is not null").select(*columns)
    _run(lines, f"{folder}/lines_checkpoint", sink_path=f"{folder}/lines")
    seen = read_or_empty(spark, f"{folder}/lines", StructType([ORDER_ITEMS[c] for c in columns]))
    orders = first.read(spark).select(F.col("order_id").alias("_order"), F.col("ingested_at").alias("order_arrived_at"))
    delay = F.unix_micros("ingested_at") - F.unix_micros("order_arrived_at")
    day = 86_400_000_000
    late = seen.join(orders, F.col("order_id") == F.col("_order")).where(delay > late_after_days * day)
    return materialize(
        late.select("order_item_id", "order_id", "order_arrived_at", "ingested_at", F.floor(delay / day).cast("int").alias("delay_days")),
        f"{folder}/alerts",
    )


STREAM_LATE_LINE_ALERTS_SQL = """
SELECT i.order_item_id, i.order_id, o.arrived AS order_arrived_at, i.ingested_at,
  CAST((epoch_us(i.ingested_at) - epoch_us(o.arrived)) // 86400000000 AS INTEGER) AS delay_days
FROM order_items i JOIN (SELECT order_id, min(ingested_at) AS arrived FROM shop_orders GROUP BY order_id) o ON i.order_id = o.order_id
WHERE epoch_us(i.ingested_at) - epoch_us(o.arrived) > 7 * 86400000000
"""


def quarantined_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that ``stream_order_validation`` quarantined, with the first failed check in ``reason``."""
    out = read_if_present(spark, f"{job_folder(spark, 'stream_order_validation', base_dir)}/quarantine")
    cols = [*SHOP_ORDERS.fieldNames(), "reason"]
    if out is None:
        return spark.createDataFrame([], StructType([*SHOP_ORDERS.fields, StructField("reason", StringType())]))
    return out.select(*cols)


def late_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that ``stream_daily_order_quality`` left out for arriving a week or more late."""
    out = read_if_present(spark, f"{job_folder(spark, 'stream_daily_order_quality', base_dir)}/late")
    cols = [*SHOP_ORDERS.fieldNames(), "order_day"]
    if out is None:
        return spark.createDataFrame([], StructType([*SHOP_ORDERS.fields, StructField("order_day", DateType())]))
    return out.select(*cols)
