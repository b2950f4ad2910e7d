"""Market segmentation: k-means clustering of apartments for sale by area and unit price."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    floor,
    greatest,
    lit,
    log,
    stddev_pop,
    when,
)

from flatsift.distributed.scratch import checkpoint
from flatsift.distributed.together import run_concurrently
from flatsift.models.features import MAX_ITERATIONS, warn_if_not_converged
from flatsift.plans.market import MarketData
from flatsift.settings import DEFAULT_SETTINGS, Settings

_FEATURE_COLUMNS = ["log_area", "log_unit_price"]
# Grid cell size as a fraction of the standard deviation. Apartments in a cell are aggregated into one weighted point.
_GRID_STEP = 0.02
_NUM_INITIALIZATIONS = 4


def segment_apartment_market(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    segments: int = 6,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each apartment for sale to one of `segments` clusters by area and price per square metre.

    The model is fitted on a weighted grid whose size barely grows with the number of listings. This makes it
    cheap to run several random initializations and keep the best.
    """
    sales_df = MarketData(spark, folder, settings).apartments.filter(
        F.col("offerType") == "sale"
    )
    features_df = checkpoint(
        sales_df.select("Id", log("livingArea"), log("PricePerM2")).toDF(
            "Id", *_FEATURE_COLUMNS
        )
    )
    stddevs = [
        when(F.min(col) < F.max(col), stddev_pop(col)) for col in _FEATURE_COLUMNS
    ]
    max_stddev = features_df.agg(greatest(*stddevs)).first()[0]
    if max_stddev is None:
        return features_df.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    cell_size = max_stddev * _GRID_STEP
    cells = features_df.groupBy(
        *[floor(F.col(col) / cell_size) for col in _FEATURE_COLUMNS]
    )
    weighted_df = cells.agg(
        count("*").alias("weight"), *[avg(col).alias(col) for col in _FEATURE_COLUMNS]
    )
    grid_df = checkpoint(
        assembler.transform(weighted_df.select("weight", *_FEATURE_COLUMNS))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        model = KMeans(
            k=segments,
            weightCol="weight",
            seed=seed,
            maxIter=max_iterations,
            tol=cell_size / 2,
        ).fit(grid_df)
        warn_if_not_converged("clustering", model.summary.numIter, max_iterations)
        return model

    best_model = min(
        run_concurrently(spark, fit_kmeans, range(_NUM_INITIALIZATIONS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(assembler.transform(features_df)).select(
        "Id", *_FEATURE_COLUMNS, F.col("prediction").alias("segment")
    )
