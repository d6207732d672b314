"""Movie-catalogue and rating reports.

Listings count each time they appear (repeats and corrections included)
unless a report works on the current catalogue, which keeps the latest
listing per movie id. Ratings need not match a catalogue entry.

One movie holds a large share of all ratings, so reports that bring ratings
and the catalogue together first reduce ratings per movie id with a map-side
combine; the join then sees one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.overlap import by_slice, common_raters
from linewise.operators.ranking import top_rows
from linewise.plans import inputs
from linewise.sources.storage import staged

CATALOG_COLUMNS = ("movie_id", "line_no", "title", "genres", "year")


def movies_per_year(movies: DataFrame) -> DataFrame:
    """Listings per title-year text (``1995``, ``arbo`` and ``Pilo`` alike)."""
    return movies.groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"))


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Rating rows per UTC year of rating."""
    return ratings.groupBy("year").agg(F.count(F.lit(1)).alias("n_ratings"))


def distinct_genres(movies: DataFrame) -> DataFrame:
    """Every genre text in any listing, once."""
    return movies.select(F.explode("genres").alias("genre")).distinct()


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Listings holding each genre; a genre repeated within a listing counts once."""
    return (
        movies.select(F.explode(F.array_distinct("genres")).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


def movies_with_genre(movies: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Listings whose genres hold an element exactly equal to ``genre``."""
    return movies.where(F.array_contains("genres", genre)).select(
        "line_no", "movie_id", "title", "genres", "year"
    )


def avg_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """Mean rating per movie id."""
    return ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))


def avg_rating_per_user(ratings: DataFrame) -> DataFrame:
    """Mean rating per user id."""
    return ratings.groupBy("user_id").agg(F.avg("rating").alias("avg_rating"))


def movie_rating_by_year(ratings: DataFrame, movie_id: int = 1) -> DataFrame:
    """Mean rating of one movie in each UTC year it was rated."""
    return (
        ratings.where(F.col("movie_id") == movie_id)
        .groupBy("year")
        .agg(F.avg("rating").alias("avg_rating"))
    )


def current_catalog(movies: DataFrame) -> DataFrame:
    """One row per movie id: its listing with the greatest line_no."""
    latest = F.max_by(F.struct("line_no", "title", "genres", "year"), "line_no")
    return movies.groupBy("movie_id").agg(latest.alias("_m")).select(
        "movie_id", "_m.line_no", "_m.title", "_m.genres", "_m.year"
    )


def _per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")
    )


def genre_avg_rating(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings, mean rating and rated movies per genre of the current catalogue.

    A rating counts once for every distinct genre of its movie; ratings of
    movies not in the catalogue are left out.
    """
    per_movie = _per_movie(ratings).join(catalog.select("movie_id", "genres"), "movie_id")
    exploded = per_movie.select(
        "movie_id", "n_ratings", "sum_rating", F.explode(F.array_distinct("genres")).alias("genre")
    )
    return exploded.groupBy("genre").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_movies"),
    )


def top_movies_by_rating_count(ratings: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-rated movie ids (ties to the smaller id) with title and mean."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    top = top_rows(per_movie, [F.desc("n_ratings"), F.asc("movie_id")], n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("n_ratings"), F.asc("movie_id"))).cast("int"),
    )
    return ranked.join(catalog.select("movie_id", "title"), "movie_id", "left").select(
        "rank", "movie_id", "title", "n_ratings", "avg_rating"
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value and their share of all valid rows.

    The total is a scalar subquery over the per-value counts, which reuses
    their shuffle instead of scanning the ratings again.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = counts.agg(F.sum("n_ratings")).scalar()
    return counts.select("rating", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact rating count and approximate distinct raters (HyperLogLog++) per movie."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_approx"),
    )


def shared_audiences(ratings: DataFrame, slice_size: int = 2_000_000, nearest: int | None = None) -> DataFrame:
    """``movie_a, movie_b, n, n_either`` for movies with common raters, ``movie_a <= movie_b``.

    ``n`` users rated both movies, ``n_either`` at least one of them. A movie paired with
    itself counts its own raters. The catalogue is cut into slices of about ``slice_size``
    raters in all, and one task counts all pairs between two slices, so that only the raters
    travel and no pair does.

    With ``nearest``, pairs of different movies come in both orders, and each task keeps those
    of a ``movie_a`` with the largest ``n / n_either``, ties to the smaller ``movie_b``. The
    ``nearest`` best of each movie over all tasks are then its best of all.
    """
    seen = staged(ratings.where("movie_id IS NOT NULL").select("user_id", "movie_id").repartition("user_id").distinct()
                  .sortWithinPartitions("user_id", "movie_id"), "audiences")
    n_seen = seen.count()
    slices = max(1 + n_seen // slice_size, min(8, 1 + n_seen // 10_000))
    user = F.coalesce(F.col("user_id").cast("bigint"), F.lit(-1 << 63))
    dealt = seen.select(F.pmod(F.hash("movie_id"), F.lit(slices)).alias("slice"), user.alias("user"), "movie_id").mapInArrow(
        by_slice, "slice INT, users ARRAY<BIGINT>, movies ARRAY<INT>")
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    high, low = F.greatest("slice", "other"), F.least("slice", "other")
    tasks = met.repartitionById(slices * (slices + 1) // 2, (high * (high + 1) / 2 + low).cast("int"))
    return tasks.select("slice", "users", "movies").mapInArrow(
        common_raters(nearest), "movie_a INT, movie_b INT, n BIGINT, n_either BIGINT")


def similar_movies(ratings: DataFrame, catalog: DataFrame, most: int = 10) -> DataFrame:
    """For each movie, the others whose audience overlaps most with its own.

    ``similarity`` is the share of the users of either movie who rated both; ties go to the
    smaller movie id. Ratings' values and repeated ratings play no part.
    """
    pairs = shared_audiences(ratings, nearest=most).withColumn("similarity", F.col("n") / F.col("n_either"))
    order = Window.partitionBy("movie_a").orderBy(F.desc("similarity"), "movie_b")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    titles = catalog.select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("similar_title"))
    return ranked.select(F.col("movie_a").alias("movie_id"), "rank", F.col("movie_b").alias("similar_movie_id"),
                         F.col("n").alias("n_both"), "similarity").join(titles, "similar_movie_id", "left").select(
        "movie_id", "rank", "similar_movie_id", "similar_title", "n_both", "similarity")


# Entry points over a dataset folder of line tables.


def movies_per_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return movies_per_year(inputs.movies(spark, folder))


def ratings_per_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_per_year(inputs.ratings(spark, folder))


def distinct_genres_at(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_genres(inputs.movies(spark, folder))


def movies_per_genre_at(spark: SparkSession, folder: str) -> DataFrame:
    return movies_per_genre(inputs.movies(spark, folder))


def movies_with_genre_at(spark: SparkSession, folder: str) -> DataFrame:
    return movies_with_genre(inputs.movies(spark, folder))


def avg_rating_per_movie_at(spark: SparkSession, folder: str) -> DataFrame:
    return avg_rating_per_movie(inputs.ratings(spark, folder))


def avg_rating_per_user_at(spark: SparkSession, folder: str) -> DataFrame:
    return avg_rating_per_user(inputs.ratings(spark, folder))


def movie_rating_by_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_by_year(inputs.ratings(spark, folder))


def current_catalog_at(spark: SparkSession, folder: str) -> DataFrame:
    return current_catalog(inputs.movies(spark, folder))


def genre_avg_rating_at(spark: SparkSession, folder: str) -> DataFrame:
    return genre_avg_rating(inputs.ratings(spark, folder), current_catalog(inputs.movies(spark, folder)))


def top_movies_by_rating_count_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_movies_by_rating_count(
        inputs.ratings(spark, folder), current_catalog(inputs.movies(spark, folder))
    )


def rating_value_histogram_at(spark: SparkSession, folder: str) -> DataFrame:
    return rating_value_histogram(inputs.ratings(spark, folder))


def approx_distinct_raters_per_movie_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_raters_per_movie(inputs.ratings(spark, folder))


def similar_movies_at(spark: SparkSession, folder: str) -> DataFrame:
    return similar_movies(inputs.ratings(spark, folder), current_catalog(inputs.movies(spark, folder)))
