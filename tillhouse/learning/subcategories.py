"""Predict sub-categories for new products so that those missing one can be loaded."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.staging import trim_lines

# Feature hashing keeps the model size independent of the catalogue size.
_NUM_HASH_FEATURES = 1 << 15
# Keep only alphabetic tokens, as sizes and model numbers are weak predictors of sub-category.
_WORD_PATTERN = r"[\p{L}\p{M}]{2,}"
_SMOOTHING = 0.05
# The model stores one weight per hash bucket and sub-category, so this caps it at 256 MB.
_MAX_SUBCATEGORIES = 1024


def find_new_products(landing_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the latest record for each landed product that is not in ``products_df``."""
    lines_df = trim_lines(landing_df).dropna(subset="product_id")
    return (
        latest_per_key(lines_df, ["product_id"], ["product_name", "sub_category"])
        .join(products_df.select("product_id").distinct(), "product_id", "left_anti")
        .select(
            "product_id",
            "product_name",
            F.col("sub_category").alias("landed_sub_category"),
        )
    )


def suggest_subcategories(unlabeled_df: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Add predicted_sub_category and confidence to ``unlabeled_df``, based on product_name.

    Trains a naive Bayes classifier on the tokenized product names in ``labeled_df``. Both columns
    are null if no labeled product has both a name and a sub_category.
    """
    training_df = labeled_df.select(
        F.col("product_name").alias("text"), "sub_category"
    ).dropna()
    if training_df.isEmpty():
        return unlabeled_df.withColumns(
            {
                "predicted_sub_category": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    input_df = unlabeled_df.withColumn("text", F.coalesce("product_name", F.lit("")))
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    predictions_df = _train(training_df).transform(input_df)
    return predictions_df.select(
        *unlabeled_df.columns, "predicted_sub_category", confidence
    )


def _train(training_df: DataFrame) -> PipelineModel:
    indexer = StringIndexer(inputCol="sub_category", outputCol="label")
    indexer_model = indexer.setStringOrderType("alphabetAsc").fit(training_df)
    if len(indexer_model.labels) > _MAX_SUBCATEGORIES:
        raise ValueError(
            f"The products have more than {_MAX_SUBCATEGORIES} sub-categories"
        )
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=_WORD_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_sub_category",
            labels=indexer_model.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(indexer_model.transform(training_df))
