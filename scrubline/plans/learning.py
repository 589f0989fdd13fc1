"""Learned checks: category prediction, price anomalies, duplicate-customer matching.

All three train and score with Spark ML estimators, so fitting is
distributed over partitions and scoring is a projection. Features come from
built-in tokenizers and hashing; nothing is collected to the driver except
the fitted model's coefficients. Models are fitted on the tables as they are
at each call.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.dates import parse_iso_day
from scrubline.functions.text import digits_only, is_missing, name_form, normal_form, strip_all_alias_markers
from scrubline.operators.dedupe import column_order, keep_first
from scrubline.operators.integrity import splittable
from scrubline.plans import retail
from scrubline.sources.storage import job_folder, materialize
from scrubline.sources.tables import Tables

# Words are runs of letters or digits in any script.
_WORD_SPLIT = r"[^\p{L}\p{N}]+"


# ------------------------------------------------------------------ categories


def category_model(num_features: int = 1 << 14) -> Pipeline:
    """Multinomial logistic regression over hashed words of the product name.

    The product noun carries the category; a discriminative model weights it
    above colours, brands and model numbers, which naive Bayes does not.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="name", outputCol="words", pattern=_WORD_SPLIT, minTokenLength=1),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100, family="multinomial"),
        ]
    )


def labelled_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled rows with name and label_text, unlabelled rows with a non-blank name)."""
    cat = retail.canonical_category("category")
    named = products.select("product_id", F.col("product_name").alias("name"), cat.alias("label_text"))
    known = F.col("label_text").isin(*retail.CANONICAL_CATEGORIES)
    labelled = named.where(known & ~is_missing("name"))
    unlabelled = named.where(~F.coalesce(known, F.lit(False)) & ~is_missing("name")).drop("label_text")
    return labelled, unlabelled


def fit_category_model(labelled: DataFrame):
    """(label indexer, fitted name pipeline) trained on rows with name and label_text."""
    indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(labelled)
    return indexer, category_model().fit(indexer.transform(labelled))


def predict_categories(fitted, rows: DataFrame) -> DataFrame:
    """product_id, predicted_category and the posterior probability of that category."""
    indexer, model = fitted
    scored = model.transform(rows)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    return to_text.transform(scored).select(
        "product_id", "predicted_category", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def category_from_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical category predicted from the name for products without a recognised one.

    Without a single recognised category there is nothing to learn from, and no row.
    """
    labelled, unlabelled = labelled_products(Tables(spark, base_dir).products)
    # The optimiser passes over the training rows many times: read them once.
    labelled = materialize(labelled, f"{job_folder(spark, 'category_from_name', base_dir)}/labelled")
    if labelled.isEmpty():
        return spark.createDataFrame([], "product_id bigint, predicted_category string, confidence double")
    return predict_categories(fit_category_model(labelled), unlabelled)


def held_out_accuracy(products: DataFrame) -> float:
    """Accuracy on odd product ids of a model trained on even ids."""
    labelled, _ = labelled_products(products)
    train = labelled.where(F.col("product_id") % 2 == 0)
    test = labelled.where(F.col("product_id") % 2 == 1)
    pred = predict_categories(fit_category_model(train), test.drop("label_text")).join(test.select("product_id", "label_text"), "product_id")
    row = pred.agg(F.avg((F.col("predicted_category") == F.col("label_text")).cast("double"))).first()
    return float(row[0])


# ------------------------------------------------------------------ price anomalies


def price_anomaly_model(num_features: int = 1 << 12) -> Pipeline:
    """Ridge regression of log price on category, brand and name words, all hashed, and the median price paid."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="traits", outputCol="trait_vec", numFeatures=num_features),
            VectorAssembler(inputCols=["trait_vec", "paid_log", "has_paid"], outputCol="features"),
            LinearRegression(
                featuresCol="features", labelCol="log_price", regParam=0.01, standardization=False, maxIter=100, solver="l-bfgs"
            ),
        ]
    )


def price_anomaly_scores(spark: SparkSession, base_dir: str, threshold: float = 3.5) -> DataFrame:
    """Robust anomaly score of each product's list price against a learned price model, one row per product row.

    The model predicts log list price from category, brand, name words and
    the median price actually paid on the product's order lines; the score
    is the residual divided by 1.4826 times the median absolute residual.
    Prices entered ten times too high stand out against what customers paid.
    It learns from positive prices only. A price of zero or less counts as
    one grosz, which is far below any expectation; a missing price has no
    score and is no anomaly.
    """
    t = Tables(spark, base_dir)
    name = F.coalesce(name_form("product_name"), F.lit(""))
    category = F.coalesce(F.nullif(retail.canonical_category("category"), F.lit("")), F.lit("(none)"))
    brand = F.coalesce(F.nullif(normal_form("brand"), F.lit("")), F.lit("(none)"))
    paid = (
        t.order_items.where(F.col("unit_price_at_order") > 0)
        .groupBy(*splittable("product_id"))
        .agg(F.percentile_approx(F.col("unit_price_at_order").cast("double"), 0.5, 1_000).alias("median_paid"))
        .drop("_part")
    )
    products = t.products.select(
        "product_id",
        "product_name",
        category.alias("category"),
        "unit_price",
        F.concat(
            F.split(name, _WORD_SPLIT), F.array(F.concat(F.lit("category:"), category), F.concat(F.lit("brand:"), brand))
        ).alias("traits"),
        F.log(F.greatest(F.col("unit_price").cast("double"), F.lit(0.01))).alias("log_price"),
    ).join(paid, "product_id", "left")
    products = products.select(
        "*",
        F.coalesce(F.log("median_paid"), F.lit(0.0)).alias("paid_log"),
        F.col("median_paid").isNotNull().cast("double").alias("has_paid"),
    )
    # The model is fitted twice and scored twice; write the feature rows once.
    products = materialize(products, f"{job_folder(spark, 'price_anomaly_scores', base_dir)}/features")
    priced = products.where(F.col("unit_price") > 0)
    residual = F.abs(F.col("log_price") - F.col("prediction"))

    def spread(scored: DataFrame) -> float:
        """1.4826 times the median absolute residual: the standard deviation of well-behaved residuals."""
        return max(float(scored.agg(F.percentile_approx(residual, 0.5, 10_000)).first()[0] or 0.0) * 1.4826, 1e-6)

    if priced.limit(1).count() == 0:
        expected = products.withColumn("prediction", F.lit(None).cast("double"))
        scale = 1.0
    else:
        # Fit, drop the rows the first fit finds far off, and refit, so that prices
        # ten times too high do not pull the model towards themselves.
        first = price_anomaly_model().fit(priced).transform(priced)
        model = price_anomaly_model().fit(first.where(residual <= threshold * spread(first)).select(*products.columns))
        expected = model.transform(products)
        scale = spread(expected.where(F.col("unit_price") > 0))
    score = F.when(F.col("unit_price").isNotNull(), residual / scale)
    return expected.select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        F.round(F.exp("prediction"), 2).alias("expected_price"),
        F.col("median_paid").alias("median_order_price"),
        (F.col("unit_price").cast("double") / F.col("median_paid")).alias("list_to_paid_ratio"),
        score.alias("anomaly_score"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
    )


# ------------------------------------------------------------------ duplicate customers


def _customer_keys(customers: DataFrame) -> DataFrame:
    d = digits_only("phone")
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.lower(F.trim("first_name")).alias("first"),
        F.lower(F.trim("last_name")).alias("last"),
        strip_all_alias_markers(normal_form("email")).alias("email_key"),
        F.when(F.length(d) >= 9, F.right(d, F.lit(9))).alias("phone_key"),
        F.lower(F.trim("city")).alias("city_key"),
        F.regexp_replace("postal_code", "[^0-9]", "").alias("postal_key"),
        "birth_date",
        parse_iso_day("registration_date").alias("registered"),
    )


def candidate_pairs(keys: DataFrame) -> DataFrame:
    """All pairs of records that agree on a narrow key: two facts that strangers rarely share.

    Every pair inside a block is compared. Blocks stay small because each key
    joins a name with an address or date of its own.
    """
    blocks = {
        "phone": ("phone_key", "last"),
        "email": ("email_key", "last"),
        "birth": ("last", "birth_date"),
        "postal": ("last", "first", "postal_key"),
    }

    def joined(name: str, parts: tuple[str, ...]) -> Column:
        there = [F.nullif(F.col(p).cast("string"), F.lit("")) for p in parts]
        return F.when(~F.array_contains(F.transform(F.array(*there), lambda x: x.isNull()), True), F.concat_ws("|", F.lit(name), *there))

    keyed = keys.select("customer_id", F.explode(F.array_compact(F.array(*[joined(k, v) for k, v in blocks.items()]))).alias("block"))
    keyed = keyed.distinct()
    a, b = keyed.withColumnRenamed("customer_id", "id_a"), keyed.withColumnRenamed("customer_id", "id_b")
    return a.join(b, "block").where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()


def pair_features(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Comparison features of two customer records (one row per id pair, first rows of each id)."""
    one = keep_first(keys, ["customer_id"], column_order(keys))
    a = one.select(*[F.col(c).alias(f"a_{c}") for c in one.columns])
    b = one.select(*[F.col(c).alias(f"b_{c}") for c in one.columns])
    j = pairs.join(a, pairs["id_a"] == a["a_customer_id"]).join(b, pairs["id_b"] == b["b_customer_id"])

    def same(col: str) -> F.Column:
        return F.coalesce((F.col(f"a_{col}") == F.col(f"b_{col}")).cast("double"), F.lit(0.0))

    def sim(col: str) -> F.Column:
        x, y = F.coalesce(F.col(f"a_{col}"), F.lit("")), F.coalesce(F.col(f"b_{col}"), F.lit(""))
        longest = F.greatest(F.length(x), F.length(y), F.lit(1))
        return F.lit(1.0) - F.levenshtein(x, y) / longest

    return j.select(
        "id_a",
        "id_b",
        sim("first").alias("first_sim"),
        sim("last").alias("last_sim"),
        sim("email_key").alias("email_sim"),
        same("phone_key").alias("same_phone"),
        same("city_key").alias("same_city"),
        same("postal_key").alias("same_postal"),
        same("birth_date").alias("same_birth"),
        F.coalesce(F.abs(F.datediff("a_registered", "b_registered")) <= 30, F.lit(False)).cast("double").alias("close_registration"),
        same("email_key").alias("same_email"),
        # One person if most of what identifies people agrees; no single fact decides.
        (same("email_key") + same("phone_key") + same("birth_date") + same("postal_key") * same("city_key") >= 3).cast("double").alias("label"),
    )


MATCH_FEATURES = ["first_sim", "last_sim", "email_sim", "same_phone", "same_city", "same_postal", "same_birth", "close_registration"]


def duplicate_customer_matcher(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Probability that two customer records are one person, for blocked candidate pairs.

    Trained by weak supervision: pairs that agree on most of email, phone,
    birth date and address are taken as one person, and a logistic regression
    learns how names, email, phone, town, postal code and dates predict that.
    Scores then also rank pairs of which some facts differ or are missing.
    """
    keys = _customer_keys(Tables(spark, base_dir).customers)
    # Fitting passes over the pairs many times; build them once.
    feats = materialize(pair_features(candidate_pairs(keys), keys), f"{job_folder(spark, 'duplicate_customer_matcher', base_dir)}/pairs")
    assembler = VectorAssembler(inputCols=MATCH_FEATURES, outputCol="features")
    data = assembler.transform(feats)
    classes = feats.agg(F.count_distinct("label")).first()[0]
    if classes < 2:
        scored = data.withColumn("match_probability", F.col("label"))
    else:
        model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50).fit(data)
        scored = model.transform(data).withColumn("match_probability", vector_to_array("probability")[1])
    return scored.select(
        F.col("id_a").alias("customer_id_a"),
        F.col("id_b").alias("customer_id_b"),
        *MATCH_FEATURES,
        (F.col("same_email") > 0).alias("same_email"),
        "match_probability",
        (F.col("match_probability") >= F.lit(threshold)).alias("is_match"),
    )
