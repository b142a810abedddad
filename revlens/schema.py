"""Declared schemas, column lists and default parameters.

Every reader in the library applies one of these schemas instead of inferring
one, so a malformed file can never change column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen review columns, in file order.
REVIEW_COLUMNS = [
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

INT_COLUMNS = ["star_rating", "helpful_votes", "total_votes"]
DATE_COLUMNS = ["review_date"]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType()
            if name in INT_COLUMNS
            else T.DateType()
            if name in DATE_COLUMNS
            else T.StringType(),
            True,
        )
        for name in REVIEW_COLUMNS
    ]
)

# The header line of a review file: the column names joined by tabs.
REVIEW_HEADER = "\t".join(REVIEW_COLUMNS)

REVIEW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

MODEL_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("auc", T.DoubleType(), True),
        T.StructField("accuracy", T.DoubleType(), True),
        T.StructField("f1", T.DoubleType(), True),
        T.StructField("precision", T.DoubleType(), True),
        T.StructField("recall", T.DoubleType(), True),
        T.StructField("rmse", T.DoubleType(), True),
        T.StructField("mae", T.DoubleType(), True),
        T.StructField("r2", T.DoubleType(), True),
        T.StructField("train_time_sec", T.DoubleType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("labels", T.ArrayType(T.StringType(), True), True),
    ]
)

TRAINING_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("training_date", T.StringType(), True),
        T.StructField("user", T.StringType(), True),
        T.StructField("mode", T.StringType(), True),
        T.StructField("master_url", T.StringType(), True),
        T.StructField("data_source", T.StringType(), True),
        T.StructField("data_path", T.StringType(), True),
        T.StructField("models_path", T.StringType(), True),
        T.StructField("output_path", T.StringType(), True),
        T.StructField("total_samples", T.LongType(), True),
        T.StructField("raw_samples", T.LongType(), True),
        T.StructField("sample_fraction", T.DoubleType(), True),
        T.StructField("models", T.ArrayType(MODEL_ENTRY_SCHEMA, True), True),
    ]
)

TEST_PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("review_id", T.StringType(), True),
        T.StructField("sentiment", T.StringType(), True),
        T.StructField("label", T.DoubleType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("probability", T.ArrayType(T.DoubleType(), True), True),
    ]
)

SCORING_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "reviews": REVIEW_SCHEMA,
    "review_lines": REVIEW_LINES_SCHEMA,
    "training_runs": TRAINING_RUN_SCHEMA,
    "test_predictions": TEST_PREDICTION_SCHEMA,
    "scoring_requests": SCORING_REQUEST_SCHEMA,
}

# Model names as runs record them.
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
NAIVE_BAYES = "naive_bayes"
RATING = "rating_prediction"
BINARY_MODELS = (LOGISTIC, FOREST)
CLASSIFIERS = (LOGISTIC, FOREST, NAIVE_BAYES)

# Training defaults.
SEED = 42
SAMPLE_FRACTION = 0.3
TRAIN_RATIO = 0.8
NUM_TEXT_FEATURES = 10000

# Names of the four numeric slots that follow the text slots, in order.
NUMERIC_FEATURES = ["review_length", "word_count", "helpfulness_ratio", "is_verified"]
