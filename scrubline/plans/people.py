"""Customer records of one person, told by all their details together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import digits_only, normal_form, strip_all_alias_markers
from scrubline.operators.graph import connected_components
from scrubline.operators.integrity import remap_foreign_key
from scrubline.operators.linkage import DIFFERENT, evidence, match_weights, neighbours
from scrubline.sources.storage import job_folder, materialize
from scrubline.sources.tables import Tables

#: Facts that are compared, with the typing errors that still count as close.
FACTS = {"first": 1, "last": 1, "email": 2, "phone": 1, "city": 1, "postal": 0, "birth": 0}

#: Sorted orders in which records of one person stand close to each other.
ORDERS = (("birth", "first", "last"), ("last", "first", "postal", "city"), ("email", "birth"), ("phone", "birth"))

#: How far apart records may stand in such an order to be compared.
REACH = 5

#: Odds, as a logarithm, above which two records are one person.
LEAST_EVIDENCE = 3.0


def customer_facts(customers: DataFrame) -> DataFrame:
    """Distinct records of every customer id with comparable facts; what is missing or unusable is NULL."""
    digits = digits_only("phone")
    text = {
        "first": F.lower(F.trim("first_name")),
        "last": F.lower(F.trim("last_name")),
        "email": strip_all_alias_markers(normal_form("email")),
        "phone": F.when(F.length(digits) >= 9, F.right(digits, F.lit(9))),
        "city": F.lower(F.trim("city")),
        "postal": F.regexp_replace("postal_code", "[^0-9]", ""),
        "birth": F.col("birth_date").cast("string"),
    }
    facts = [F.nullif(c, F.lit("")).alias(name) for name, c in text.items()]
    rows = customers.where("customer_id is not null").select("customer_id", *facts).distinct()
    return rows.withColumn("record", F.xxhash64(*rows.columns))


def people(customers: DataFrame, work: str) -> DataFrame:
    """``person_id``, the smallest customer id of its person, for every distinct ``customer_id``.

    Two records with different first names and different birth dates are never
    taken for one person, however much else they share.
    """
    records = materialize(customer_facts(customers), f"{work}/records")
    found = [neighbours(records, [F.col(c) for c in order], REACH, FACTS) for order in ORDERS]
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    candidates = materialize(pairs.distinct(), f"{work}/candidates")
    place = {name: i for i, name in enumerate(FACTS)}
    others = (F.col("levels")[place["first"]] == DIFFERENT) & (F.col("levels")[place["birth"]] == DIFFERENT)
    if candidates.isEmpty():
        same = candidates
    else:
        same = candidates.where(evidence(F.col("levels"), *match_weights(candidates)) > LEAST_EVIDENCE).where(~others)
    link = F.concat_ws("-", "a", "b").alias("key")
    linked = same.select(F.explode(F.array("a", "b")).alias("record"), link).join(records.select("record", "customer_id"), "record")
    ids = records.select(F.col("customer_id").alias("id")).distinct()
    groups = connected_components(ids, linked.select(F.col("customer_id").alias("id"), "key"))
    return groups.select(F.col("id").alias("customer_id"), F.col("component").alias("person_id"))


def merge_customers_by_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person of every customer id, by all details together; writes the orders under their person's id."""
    t = Tables(spark, base_dir)
    folder = job_folder(spark, "merge_customers_by_evidence", base_dir)
    merged = materialize(people(t.customers, f"{folder}/work"), f"{folder}/people")
    materialize(remap_foreign_key(t.shop_orders, "customer_id", merged, "customer_id", "person_id"), f"{folder}/orders")
    return merged
