"""Models learned from the typed tables with Spark MLlib.

* :func:`incident_hotspot_clusters` - k-means over incident coordinates;
* :func:`flight_delay_classifier` - logistic regression predicting a late
  departure from carrier, route, date and scheduled time;
* :func:`rating_prediction_model` - alternating least squares factors of the
  rating matrix, used to recommend unseen movies.

Training data stays distributed; every estimator here is MLlib's own, which
trains with tree-aggregated gradients or blocked factor updates rather than
on one machine. Held-out splits are seeded so that results repeat.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.numbers import as_decimal, as_integer
from linewise.operators.inner_product import best_unseen_items
from linewise.plans import inputs
from linewise.sources.ingest import VALID, ingest_flights
from linewise.sources.lines import FLIGHTS, read_line_table
from linewise.plans.crime import is_arrest
from linewise.plans.movies import current_catalog
from linewise.sources.ingest import BLANK_COORDINATE

SEED = 42


# Incident hotspots -----------------------------------------------------------


def incident_points(incidents: DataFrame) -> DataFrame:
    """Incidents with real coordinates (the blank default and non-numbers left out)."""
    lat, lon = as_decimal(F.col("latitude")), as_decimal(F.col("longitude"))
    return incidents.select(
        "line_no", lat.alias("lat"), lon.alias("lon"), is_arrest().alias("arrested")
    ).where(
        (F.col("lat").isNotNull()) & (F.col("lon").isNotNull())
        & (F.col("latitude") != BLANK_COORDINATE) & (F.col("longitude") != BLANK_COORDINATE)
    )


def fit_hotspots(points: DataFrame, k: int = 12, max_iter: int = 30):
    """Fit k-means (k-means|| initialisation) on ``lat, lon``; returns the model."""
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    return KMeans(k=k, seed=SEED, maxIter=max_iter, featuresCol="features").fit(features)


def incident_hotspot_clusters(incidents: DataFrame, k: int = 12) -> DataFrame:
    """Spatial hotspots: one row per cluster with its centre, size and arrest share.

    Columns ``cluster, center_lat, center_lon, n_incidents, n_arrests,
    arrest_share``; clusters are numbered by size, largest first.
    """
    points = incident_points(incidents)
    model = fit_hotspots(points, k)
    assigned = model.transform(
        VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    )
    centers = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "prediction INT, center_lat DOUBLE, center_lon DOUBLE",
    )
    sizes = assigned.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n_incidents"), F.count_if("arrested").alias("n_arrests")
    )
    joined = sizes.join(centers, "prediction")
    return joined.select(
        F.row_number().over(Window.orderBy(F.desc("n_incidents"), "prediction")).alias("cluster"),
        "center_lat",
        "center_lon",
        "n_incidents",
        "n_arrests",
        (F.col("n_arrests") / F.col("n_incidents")).alias("arrest_share"),
    )


# Flight delay classifier -----------------------------------------------------


def flight_features(flights: DataFrame) -> DataFrame:
    """Label and features known before departure: carrier, route, month, day and scheduled hour.

    ``flights`` are typed flights with ``scheduled``, the planned departure as ``hhmm`` text.
    """
    parts = F.split(F.col("flight_date"), "-")
    hhmm = F.lpad(F.col("scheduled"), 4, "0")
    return flights.select(
        "line_no",
        (F.col("dep_delay") > 0).cast("double").alias("label"),
        "airline",
        "origin",
        "dest",
        F.coalesce(as_integer(parts[1]), F.lit(0)).cast("double").alias("month"),
        F.coalesce(as_integer(parts[2]), F.lit(0)).cast("double").alias("day"),
        F.coalesce(as_integer(F.substring(hhmm, 1, 2)), F.lit(0)).cast("double").alias("hour"),
    )


def delay_pipeline(reg: float = 0.01) -> Pipeline:
    """Index and one-hot the categorical columns, assemble, and fit a logistic regression."""
    cats = ["airline", "origin", "dest"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["month", "day", "hour"],
                          outputCol="features")
    lr = LogisticRegression(regParam=reg, maxIter=50)
    return Pipeline(stages=[*idx, enc, asm, lr])


def flight_delay_classifier(flights: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Train on a split by hashed line number and report held-out quality.

    One row: training and test sizes, the late share of the test set, the
    test accuracy of the model and of always predicting the majority class,
    and the area under the ROC curve.
    """
    data = flight_features(flights)
    held_out = F.pmod(F.xxhash64("line_no", F.lit(SEED)), F.lit(1000)) < 1000 * test_fraction
    train, test = data.where(~held_out), data.where(held_out)
    model = delay_pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("label").alias("late_share"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    ).select(
        F.lit(train.count()).cast("bigint").alias("n_train"),
        "n_test",
        "late_share",
        "accuracy",
        F.greatest(F.col("late_share"), 1 - F.col("late_share")).alias("majority_accuracy"),
        F.lit(auc).alias("auc"),
    )


# Rating prediction -------------------------------------------------------------


def fit_rating_model(ratings: DataFrame, rank: int = 10, reg: float = 0.1, max_iter: int = 10):
    """Alternating least squares on (user_id, movie_id, rating)."""
    als = ALS(
        userCol="user_id", itemCol="movie_id", ratingCol="rating", rank=rank, regParam=reg,
        maxIter=max_iter, seed=SEED, coldStartStrategy="drop", nonnegative=True,
    )
    return als.fit(ratings.select("user_id", "movie_id", "rating"))


def rating_model_quality(ratings: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Held-out RMSE of the factor model and of predicting the training mean, on the same rows.

    Ratings are held out by a hash of user and movie, so repeated ratings stay on one
    side. Test rows whose user or movie was never trained on count for neither figure.
    """
    held_out = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(10_000)) < int(10_000 * test_fraction)
    train = ratings.where(~held_out)
    scored = fit_rating_model(train).transform(ratings.where(held_out))
    mean = train.agg(F.avg("rating")).first()[0]
    return scored.agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("baseline_rmse"),
    )


def rating_prediction_model(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` recommended movies per user, from factors learned on all ratings.

    Columns ``user_id, rank, movie_id, title, predicted_rating``; movies the user already
    rated are not recommended. An index over the movies' factors finds them, so that no
    user is scored against every movie; nearly all are the true best.
    """
    model = fit_rating_model(ratings)
    seen = ratings.select("user_id", F.col("movie_id").alias("item_id"))
    found = best_unseen_items(model.userFactors, model.itemFactors, seen, n)
    catalog = current_catalog(movies).select("movie_id", "title")
    return found.withColumnRenamed("item_id", "movie_id").join(catalog, "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", F.col("score").cast("double").alias("predicted_rating")
    )


# Entry points over a dataset folder of line tables.


def incident_hotspot_clusters_at(spark: SparkSession, folder: str) -> DataFrame:
    return incident_hotspot_clusters(inputs.incidents(spark, folder))


def flight_delay_classifier_at(spark: SparkSession, folder: str) -> DataFrame:
    ingested = ingest_flights(read_line_table(spark, folder, FLIGHTS))
    scheduled = F.split("line", ",")[9].alias("scheduled")
    return flight_delay_classifier(ingested.outcomes.where(F.col("outcome") == VALID).select(*ingested.columns, scheduled))


def rating_prediction_model_at(spark: SparkSession, folder: str) -> DataFrame:
    return rating_prediction_model(inputs.ratings(spark, folder), inputs.movies(spark, folder))


def rating_model_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    return rating_model_quality(inputs.ratings(spark, folder))
