"""Declared schemas of the store's raw tables.

Every column may be NULL; the loaders never rely on the file's own schema,
so a drifting export is caught by ``scrubline.sources.tables.validate``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city", StringType()),
    ("postal_code", StringType()),
    ("registration_date", StringType()),
    ("birth_date", DateType()),
    ("marketing_channel", StringType()),
    ("loyalty_member", BooleanType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", StringType()),
    ("order_status", StringType()),
    ("payment_method", StringType()),
    ("shipping_cost", MONEY),
    ("total_amount", MONEY),
    ("marketing_channel", StringType()),
    ("ingested_at", TimestampType()),
)

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price_at_order", MONEY),
    ("discount_pct", IntegerType()),
    ("ingested_at", TimestampType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("unit_price", MONEY),
    ("unit_cost", MONEY),
    ("launch_date", DateType()),
    ("is_active", BooleanType()),
)

INVENTORY = _schema(
    ("product_id", LongType()),
    ("stock_quantity", IntegerType()),
    ("warehouse_location", StringType()),
)

RETURNS = _schema(
    ("return_id", LongType()),
    ("order_item_id", LongType()),
    ("quantity_returned", IntegerType()),
    ("return_date", DateType()),
)

ORDER_BILLS = _schema(
    ("bill_id", LongType()),
    ("order_id", LongType()),
    ("shipping_cost", MONEY),
    ("total_amount", MONEY),
)

ORDER_SUBMISSIONS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("submitted_at", TimestampType()),
    ("basket", ArrayType(_schema(("product_id", LongType()), ("quantity", IntegerType())))),
)

CITY_VARIANTS = _schema(
    ("entry_no", IntegerType()),
    ("variant", StringType()),
    ("canonical", StringType()),
)

# Raw tables in load order: name -> declared schema.
RAW_TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "prior_returns": RETURNS,
    "city_variants": CITY_VARIANTS,
}

# Tables of other systems that some reviews compare with.
OTHER_TABLES: dict[str, StructType] = {"order_bills": ORDER_BILLS, "order_submissions": ORDER_SUBMISSIONS}

# The five store tables that the cleaning pipeline repairs.
STORE_TABLES = ("customers", "shop_orders", "order_items", "products", "inventory")
