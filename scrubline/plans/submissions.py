"""Orders sent again within minutes, told from genuine second orders by time and basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.bursts import number_bursts
from scrubline.operators.integrity import delete_by_keys, splittable
from scrubline.sources.schemas import ORDER_SUBMISSIONS
from scrubline.sources.storage import job_folder, materialize
from scrubline.sources.tables import Tables, read_table

#: Seconds after which the same basket counts as a new order.
GAP_SECONDS = 600


def repeated_submissions(submissions: DataFrame, orders: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """``order_id`` of each order that repeats an earlier one, and ``kept_order_id``, the first of its burst.

    Guests' submissions and empty baskets never repeat another. Submissions
    without a row in ``orders`` only link others of their burst.
    """
    # Sorted entries are equal for baskets that hold the same, whatever its order.
    basket = F.sha2(F.to_json(F.array_sort("basket")), 256).alias("basket")
    sent = submissions.where("customer_id is not null and size(basket) > 0").select("customer_id", basket, "submitted_at", "order_id")
    burst = ["customer_id", "basket", "burst"]
    bursts = number_bursts(sent, ["customer_id", "basket"], "submitted_at", ["order_id"], gap)
    placed = bursts.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    placed = materialize(placed, job_folder(submissions.sparkSession, "submission_bursts"))
    first = placed.groupBy(*splittable(*burst)).agg(F.min(F.struct("submitted_at", "order_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").select(*burst, F.col("first.order_id").alias("kept_order_id"))
    return placed.join(first, burst).where("order_id <> kept_order_id").select("order_id", "kept_order_id")


def remove_repeated_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders sent again within minutes with the same basket, with the order kept and the number of their lines.

    Writes the orders without them and the order lines without theirs.
    """
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "remove_repeated_submissions", base_dir)
    removed = repeated_submissions(read_table(spark, base_dir, "order_submissions", ORDER_SUBMISSIONS), t.shop_orders)
    removed = materialize(removed, f"{folder}/removed_orders")
    materialize(delete_by_keys(t.shop_orders, "order_id", removed), f"{folder}/orders")
    materialize(delete_by_keys(t.order_items, "order_id", removed), f"{folder}/order_items")
    lines = t.order_items.join(removed.select("order_id"), "order_id", "left_semi").groupBy(F.col("order_id").alias("_id"))
    lines = lines.agg(F.count(F.lit(1)).alias("lines_removed"))
    return removed.join(lines, F.col("order_id") == F.col("_id"), "left").select(
        "order_id", "kept_order_id", F.coalesce("lines_removed", F.lit(0)).cast("long").alias("lines_removed")
    )


REMOVE_REPEATED_SUBMISSIONS_SQL = """
WITH s AS (SELECT order_id, customer_id, submitted_at, list_sort(list_transform(basket, lambda e: coalesce(CAST(e.product_id AS VARCHAR), '-')
    || ':' || coalesce(CAST(e.quantity AS VARCHAR), '-'))) AS basket
  FROM order_submissions WHERE customer_id IS NOT NULL AND len(basket) > 0),
g AS (SELECT *, CASE WHEN epoch_us(submitted_at) - lag(epoch_us(submitted_at)) OVER w <= 600000000 THEN 0 ELSE 1 END AS starts
  FROM s WINDOW w AS (PARTITION BY customer_id, basket ORDER BY submitted_at, order_id)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id, basket ORDER BY submitted_at, order_id ROWS UNBOUNDED PRECEDING) AS burst FROM g),
p AS (SELECT *, first_value(order_id) OVER (PARTITION BY customer_id, basket, burst ORDER BY submitted_at, order_id) AS kept_order_id
  FROM b WHERE order_id IN (SELECT order_id FROM shop_orders))
SELECT order_id, kept_order_id, (SELECT count(*) FROM order_items i WHERE i.order_id = p.order_id) AS lines_removed
FROM p WHERE order_id <> kept_order_id
"""
