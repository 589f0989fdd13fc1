"""Re-check rules shared by the violation counts, the sample and the quality report.

Row rules of one table are counted together in a single aggregation pass;
group rules (repeated emails, repeated customer days) and the orphan-line
rule (a join) are counted separately. The same definitions run on raw and
on cleaned tables, so before and after numbers are comparable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.dates import is_iso_shaped
from scrubline.functions.text import ALIAS_MARKER, is_padded, normal_form
from scrubline.operators.audit import Rule, count_rules
from scrubline.operators.integrity import has_parent, orphans
from scrubline.plans import retail


def row_rules() -> dict[str, list[Rule]]:
    """Row-level re-check rules per table, in report order."""
    email, phone, postal = F.col("email"), F.col("phone"), F.col("postal_code")
    order_date = F.col("order_date").cast("string")
    return {
        "customers": [
            Rule("email_not_normal", retail.email_not_normal(email)),
            Rule("phone_bad_format", retail.phone_bad_format(phone)),
            Rule("postal_bad_format", retail.postal_bad(postal)),
            Rule("alias_emails", email.contains(ALIAS_MARKER)),
        ],
        "shop_orders": [Rule("order_date_not_iso", order_date.isNotNull() & ~is_iso_shaped(order_date))],
        "products": [Rule("product_price_non_positive", F.col("unit_price") <= 0)],
        "inventory": [
            Rule("negative_stock", F.col("stock_quantity") < 0),
            Rule("padded_location", F.col("warehouse_location").isNotNull() & is_padded("warehouse_location")),
        ],
    }


RULE_ORDER = [
    "email_not_normal",
    "phone_bad_format",
    "postal_bad_format",
    "repeated_emails",
    "alias_emails",
    "repeated_customer_day_orders",
    "order_date_not_iso",
    "product_price_non_positive",
    "orphan_lines",
    "negative_stock",
    "padded_location",
]

RULE_TABLE = {
    "email_not_normal": "customers",
    "phone_bad_format": "customers",
    "postal_bad_format": "customers",
    "repeated_emails": "customers",
    "alias_emails": "customers",
    "repeated_customer_day_orders": "shop_orders",
    "order_date_not_iso": "shop_orders",
    "product_price_non_positive": "products",
    "orphan_lines": "order_items",
    "negative_stock": "inventory",
    "padded_location": "inventory",
}


def _counts(df: DataFrame, rules: list[Rule], repeated: str, keys: list) -> DataFrame:
    """Row rules and repeated groups of one table in one pass: rows are counted per group, then groups are added up."""
    per_group = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)]
    )
    sums = [F.coalesce(F.sum(f"_r{i}"), F.lit(0)).alias(r.name) for i, r in enumerate(rules)]
    totals = per_group.agg(F.count_if(F.col("_n") > 1).alias(repeated), *sums)
    return totals.unpivot([], totals.columns, "rule", "violations")


def violation_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per re-check rule over the given tables: columns rule, violations."""
    parts = []
    groups = {
        "customers": ("repeated_emails", [normal_form("email").alias("_email")]),
        "shop_orders": ("repeated_customer_day_orders", ["customer_id", "order_date"]),
    }
    for table, rules in row_rules().items():
        parts.append(_counts(tables[table], rules, *groups[table]) if table in groups else count_rules(tables[table], rules))
    lost = orphans(tables["order_items"].select("product_id"), "product_id", tables["products"], "product_id")
    parts.append(lost.agg(F.count(F.lit(1)).alias("violations")).select(F.lit("orphan_lines").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sampled_rates(tables: Mapping[str, DataFrame], fraction: float = 0.01, seed: int = 20260819) -> DataFrame:
    """Row-rule violation rates estimated from an independent Bernoulli sample of each table.

    Columns: rule, sampled_rows, violations_in_sample, estimated_rate.
    """
    parts = []
    for table, rules in row_rules().items():
        sample = tables[table].sample(withReplacement=False, fraction=fraction, seed=seed)
        aggs = [F.count(F.lit(1)).alias("_m")] + [
            F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"_v{i}") for i, r in enumerate(rules)
        ]
        stats = sample.agg(*aggs)
        entries = [F.struct(F.lit(r.name).alias("rule"), F.col(f"_v{i}").alias("v")) for i, r in enumerate(rules)]
        parts.append(stats.select("_m", F.explode(F.array(*entries)).alias("_e")).select("_e.rule", "_m", "_e.v"))
    items = tables["order_items"].sample(withReplacement=False, fraction=fraction, seed=seed).select("product_id")
    known = has_parent(items, "product_id", tables["products"], "product_id", "_known")
    parts.append(
        known.agg(F.count(F.lit(1)).alias("_m"), F.count_if(~F.col("_known")).alias("v")).select(
            F.lit("orphan_lines").alias("rule"), "_m", "v"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "rule",
        F.col("_m").alias("sampled_rows"),
        F.col("v").alias("violations_in_sample"),
        F.when(F.col("_m") > 0, F.col("v") / F.col("_m")).cast("double").alias("estimated_rate"),
    )
