"""Predict product categories from names and brands using multinomial naive Bayes.

The model is a table of token counts joined to the products, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    right,
    size,
    struct,
    upper,
    when,
)

from shelfline.functions.text import clean_id
from shelfline.plans.entities import get_current_products
from shelfline.scratch import store, store_with_count
from shelfline.sources.bronze import PRODUCTS, Bronze

SMOOTHING = 0.1

# Labelled products with these id suffixes are held out as a test set for measuring accuracy.
TEST_ID_ENDINGS = ("0", "5")


def product_tokens() -> Column:
    """Tokenize the product name into distinct words, plus one token for the brand."""
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    brand = concat(lit("brand:"), lower(clean_id("brand")))
    return array_distinct(array_compact(array_append(words, brand)))


def classify(items: DataFrame) -> DataFrame:
    """Train on the labelled rows of ``items`` (id, tokens, label) and return (id, predicted) for all rows.

    Candidate labels are those seen with any of the item's tokens. Items with none get the most frequent label.
    """
    tokens = items.select("id", "label", explode("tokens").alias("token"))
    token_counts = store(
        tokens.filter("label IS NOT NULL").groupBy("token", "label").count()
    )
    vocabulary, vocabulary_size = store_with_count(
        token_counts.select("token").distinct()
    )
    log_normalizer = log(F.sum(size("tokens")) / SMOOTHING + vocabulary_size).alias(
        "cost_per_token"
    )
    labels = store(
        items.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(count("*").alias("items"), log_normalizer)
    )
    # Each in-vocabulary token subtracts the label's log normalizer; those seen with the label add a log-count term.
    known_counts = (
        tokens.join(vocabulary, "token", "left_semi")
        .groupBy("id")
        .agg(count("*").alias("known"))
    )
    evidence = (
        tokens.drop("label")
        .join(token_counts, "token")
        .groupBy("id", "label")
        .agg(F.sum(log1p(col("count") / SMOOTHING)).alias("earned"))
    )
    # Round so that floating-point summation order cannot break ties.
    score = expr("round(ln(items) + earned - known * cost_per_token, 9)")
    predictions = (
        evidence.join(known_counts, "id")
        .join(labels, "label")
        .groupBy("id")
        .agg(max_by("label", struct(score, "label")).alias("best"))
    )
    majority_label = labels.agg(max_by("label", struct("items", "label"))).scalar()
    return items.join(predictions, "id", "left").select(
        "id", coalesce("best", majority_label).alias("predicted")
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product's predicted category, known category and data split."""
    split = (
        when(isnull("known_category"), "unlabelled")
        .when(right("product_id", lit(1)).isin(*TEST_ID_ENDINGS), "test")
        .otherwise("train")
    )
    items = store(
        products.withColumn("known_category", upper(clean_id("category"))).select(
            col("product_id").alias("id"),
            split.alias("data_split"),
            "known_category",
            product_tokens().alias("tokens"),
            when(split == "train", col("known_category")).alias("label"),
        )
    )
    return items.join(classify(items), "id").selectExpr(
        "id AS product_id",
        "data_split",
        "known_category",
        "predicted AS predicted_category",
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for the current products, to fill in missing ones and check existing ones."""
    catalog = Bronze(spark, data_dir).read(PRODUCTS)
    return suggest_categories(
        get_current_products(catalog, "product_name", "category", "brand")
    )
