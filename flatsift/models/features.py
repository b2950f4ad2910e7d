"""Shared utilities for the linear models: term features and robust ridge regression."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    greatest,
    lit,
    lower,
    percentile_approx,
    regexp_extract_all,
    stddev_pop,
)

from flatsift.distributed.scratch import checkpoint
from flatsift.functions.text import null_to_empty

# Models are trained on listings posted before this date and evaluated on the rest.
HOLDOUT_FROM = date(2024, 1, 1)

TERMS_COLUMN = "terms"
TARGET_COLUMN = "target"
NUM_HASH_FEATURES = 2**15
# Training stops when the relative loss improvement falls below this value. The iteration limit is only a safeguard.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1_000
# L2 regularization strength. Halves the coefficient of a term that occurs in only one listing.
_REGULARIZATION = 1.0
# Rows are down-weighted beyond this multiple of the median residual. Targets are on a log scale, so the floor on
# the median corresponds to a 1% error.
_OUTLIER_RESIDUAL_FACTOR = 2.5
_MIN_RESIDUAL = 0.01

_log = logging.getLogger(__name__)


def categorical_term(name: str, *cols: Column | str) -> Column:
    """Build a categorical term such as "town=Brno" from one or more columns. Nulls are encoded as empty strings."""
    parts = [
        null_to_empty((F.col(col) if isinstance(col, str) else col).cast("string"))
        for col in cols
    ]
    return concat_ws("=", lit(name), *parts)


def tokenize(text_col: str) -> Column:
    """Extract all words from `text_col`, lowercased and in their original order."""
    return regexp_extract_all(lower(null_to_empty(text_col)), lit(r"\p{L}++"), 0)


def fit_robust(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit a robust ridge regression of `TARGET_COLUMN` on `numeric_cols` and `TERMS_COLUMN`.

    Requires at least one training row. Feature hashing keeps the model size fixed without dropping any terms.
    Huber weights limit the influence of outliers, so values need no clipping. The first fit derives its weights
    from deviations from the median, and the second from the residuals of the first.
    """
    hashing_tf = HashingTF(
        inputCol=TERMS_COLUMN,
        outputCol="hashed_terms",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, hashing_tf.getOutputCol()], outputCol="features"
    )
    features_df = checkpoint(
        assembler.transform(hashing_tf.transform(train_df)).select(
            TARGET_COLUMN, _strip_metadata("features")
        )
    )
    n_rows, stddev, median = features_df.agg(
        count("*"), stddev_pop(TARGET_COLUMN), percentile_approx(TARGET_COLUMN, 0.5)
    ).first()
    regression = LinearRegression(
        labelCol=TARGET_COLUMN,
        weightCol="weight",
        solver="l-bfgs",
        # Spark divides the penalty by the standard deviation of the target.
        regParam=_REGULARIZATION * stddev / n_rows,
        standardization=False,
        maxIter=max_iterations,
        tol=TOLERANCE,
    )

    def fit_weighted(
        df: DataFrame, prediction: Column | float
    ) -> LinearRegressionModel:
        residuals_df = df.withColumn(
            "residual", F.abs(F.col(TARGET_COLUMN) - prediction)
        )
        huber_threshold = _OUTLIER_RESIDUAL_FACTOR * max(
            residuals_df.approxQuantile("residual", [0.5], 0.01)[0], _MIN_RESIDUAL
        )
        weight = huber_threshold / greatest("residual", lit(huber_threshold))
        model = regression.fit(
            residuals_df.select(TARGET_COLUMN, "features", weight.alias("weight"))
        )
        warn_if_not_converged(
            "regression", model.summary.totalIterations, max_iterations
        )
        return model

    return PipelineModel(
        [
            hashing_tf,
            assembler,
            fit_weighted(
                fit_weighted(features_df, median).transform(features_df),
                F.col("prediction"),
            ),
        ]
    )


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        _log.warning(
            "the %s had not converged after %d iterations; raise max_iterations",
            model_name,
            iterations,
        )


def _strip_metadata(vector_col: str) -> Column:
    """Remove the per-feature ML attribute names from a vector column to avoid serializing them with every task."""
    return F.col(vector_col).alias(vector_col, metadata={"ml_attr": {}})
