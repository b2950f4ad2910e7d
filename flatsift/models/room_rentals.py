"""Classify rentals as rooms or whole homes, avoiding keyword-rule false positives such as "living room"."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from flatsift.distributed.scratch import checkpoint
from flatsift.functions.text import null_to_empty
from flatsift.models.features import (
    NUM_HASH_FEATURES,
    MAX_ITERATIONS,
    TARGET_COLUMN,
    TERMS_COLUMN,
    TOLERANCE,
    categorical_term,
    warn_if_not_converged,
    tokenize,
)
from flatsift.operators.eligibility import is_whole_home
from flatsift.operators.standardize import standardize
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input

# L2 regularization strength, in units of listings. Labels are noisy, so rare terms must not dominate.
_SHRINKAGE = 4.0
# Number of log-scale buckets per doubling of price or area.
_STEPS_PER_DOUBLING = 2


def classify_room_rentals(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_from: date = date(2023, 1, 1),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability that each rental is room-only, using logistic regression on hand-labelled listings.

    Listings with conflicting labels are treated as unlabelled. Labelled listings dated on or after `holdout_from`
    are held out (role "test"). Falls back to the keyword rule if either class is missing from the training set.
    """
    labels_by_id = read_input(spark, folder, "room_labels").groupBy(
        col("id").alias("Id")
    )
    labels_df = labels_by_id.agg(
        when(F.min("is_room") == F.max("is_room"), F.min("is_room")).alias("label")
    )
    role = (
        when(col("label").isNull(), "unlabelled")
        .when(col("Date") >= holdout_from, "test")
        .otherwise("train")
    )
    rentals_df = checkpoint(
        standardize(read_input(spark, folder, "raw_listings"))
        .filter(col("offerType") == "rent")
        .select(
            "Id",
            "Date",
            "Title",
            "Description",
            "Arrangement",
            "propertyType",
            "Price",
            "Currency",
            "livingArea",
        )
        .distinct()
        .join(labels_df, "Id", "left")
        .withColumn("role", role)
    ).withColumn(TERMS_COLUMN, _feature_terms())

    train_df = rentals_df.filter(col("role") == "train").withColumn(
        TARGET_COLUMN, col("label").cast("double")
    )
    n_rows, n_classes = train_df.agg(count("*"), count_distinct("label")).first()
    if n_classes == 2:
        model = _build_classifier(n_rows, max_iterations).fit(train_df)
        warn_if_not_converged(
            "classifier", model.stages[-1].summary.totalIterations, max_iterations
        )
        rentals_df = model.transform(rentals_df)
        score = vector_to_array(col("probability"))[1]
    else:
        score = is_whole_home(settings).eqNullSafe(False).cast("double")
    return rentals_df.select(
        "Id",
        "role",
        "label",
        score.alias("room_score"),
        (score >= 0.5).alias("predicted_room"),
    )


def _build_classifier(n_rows: int, max_iterations: int) -> Pipeline:
    hashing_tf = HashingTF(
        inputCol=TERMS_COLUMN,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    regression = LogisticRegression(
        labelCol=TARGET_COLUMN,
        regParam=_SHRINKAGE / n_rows,
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )
    return Pipeline(stages=[hashing_tf, regression])


def _feature_terms() -> Column:
    def bucketize_log_scale(col_name: str) -> Column:
        return floor(log2(col_name) * _STEPS_PER_DOUBLING)

    categorical_terms = array(
        categorical_term("type", "propertyType"),
        categorical_term("layout", lower("Arrangement")),
        categorical_term("price", bucketize_log_scale("Price"), "Currency"),
        categorical_term("area", bucketize_log_scale("livingArea")),
    )
    title_terms = transform(tokenize("Title"), lambda word: concat(lit("title="), word))
    # Bigrams distinguish "obývací pokoj" (living room) from "volný pokoj" (vacant room).
    bigrams = regexp_extract_all(
        lower(null_to_empty("Description")), lit(r"(?<!\p{L})(?=(\p{L}++ \p{L}++))"), 1
    )
    return concat(categorical_terms, title_terms, tokenize("Description"), bigrams)
