"""Infer product types from text and price, to impute missing types and validate existing ones."""

from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import union_all
from starloom.plans.warehouse.model import PRODUCTS
from starloom.plans.warehouse.star import Star
from starloom.session import run_in_parallel
from starloom.storage.scratch import materialize

# Tokens are hashed into this many buckets, so the model's size does not grow with the catalogue.
_NUM_HASH_FEATURES = 2**13


def infer_product_type(
    spark: SparkSession, folder: str, num_folds: int = 4
) -> DataFrame:
    """Return each product's stored type and its out-of-fold naive Bayes prediction.

    Products are assigned to folds by name and description, and each fold is scored by a model
    trained on the others. This prevents label leakage, even from the same product at another price.
    """
    products = Star.open(spark, folder)[PRODUCTS].select(
        "product_id",
        "product_type",
        F.pmod(F.xxhash64(_product_text()), F.lit(num_folds)).alias("fold"),
        _feature_tokens().alias("clues"),
    )
    hasher = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="clues",
        outputCol="features",
    )
    products = materialize(hasher.transform(products).drop("clues"))
    labels = products.select("fold", "product_type").dropna().distinct().collect()
    fallback_type = min((label.product_type for label in labels), default=None)

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = products.where(F.col("fold") == fold)
        classes = sorted({label.product_type for label in labels if label.fold != fold})
        if not classes:
            return holdout_df.withColumn(
                "predicted_type", F.lit(fallback_type).cast("string")
            )
        train_df = products.where(F.col("fold") != fold).dropna(subset="product_type")
        return _classify(train_df, holdout_df, classes)

    predictions = run_in_parallel(
        spark, [partial(predict_fold, fold) for fold in range(num_folds)]
    )
    return union_all(
        df.select("product_id", "product_type", "predicted_type") for df in predictions
    )


def _classify(
    train_df: DataFrame, products: DataFrame, classes: list[str]
) -> DataFrame:
    class_names = F.lit(classes)
    label = F.array_position(class_names, F.col("product_type")) - 1
    # Complement naive Bayes keeps majority classes from dominating minority classes.
    classifier = NaiveBayes(modelType="complement", smoothing=0.1)
    model = classifier.fit(train_df.withColumn("label", label))
    predicted_type = F.get(class_names, F.col("prediction").cast("int"))
    return model.transform(products).withColumn("predicted_type", predicted_type)


def _product_text() -> Column:
    return F.trim(F.lower(F.concat_ws(" ", "product_name", "product_description")))


def _feature_tokens() -> Column:
    """Tokenize the full product text and append a token for the price bucket."""
    words = F.regexp_extract_all(_product_text(), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0)
    price_bucket = F.floor(F.log1p("product_price") * 2).cast("string")
    return F.array_append(words, F.concat_ws(":", F.lit("price band"), price_bucket))
