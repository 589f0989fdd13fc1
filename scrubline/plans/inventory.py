"""Stock jobs: audit and repair of stock levels and warehouse names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.audit import audit_rows
from scrubline.operators.repair import clamped_min
from scrubline.plans import retail
from scrubline.sources.storage import job_folder, materialize
from scrubline.sources.tables import Tables


def inventory_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows with negative or NULL stock, or a padded warehouse name."""
    inv = Tables(spark, base_dir).inventory
    return audit_rows(inv, ["product_id", "stock_quantity", "warehouse_location"], retail.inventory_rules())


INVENTORY_AUDIT_SQL = """
SELECT product_id, stock_quantity, warehouse_location, 'negative_stock' AS rule FROM inventory WHERE stock_quantity < 0
UNION ALL SELECT product_id, stock_quantity, warehouse_location, 'null_stock' FROM inventory WHERE stock_quantity IS NULL
UNION ALL SELECT product_id, stock_quantity, warehouse_location, 'padded_location' FROM inventory
  WHERE warehouse_location <> trim(warehouse_location, ' ')
"""


def clean_inventory_table(inventory: DataFrame) -> DataFrame:
    """Negative stock raised to zero and warehouse names trimmed, in one projection."""
    return inventory.select(
        "product_id", clamped_min("stock_quantity", 0).alias("stock_quantity"), F.trim("warehouse_location").alias("warehouse_location")
    )


def clean_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned stock rows, written under the job folder."""
    inv = Tables(spark, base_dir).inventory
    folder = job_folder(spark, "clean_inventory", base_dir)
    return materialize(clean_inventory_table(inv), f"{folder}/inventory")


CLEAN_INVENTORY_SQL = """
SELECT product_id, CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END AS stock_quantity,
  trim(warehouse_location, ' ') AS warehouse_location FROM inventory
"""
