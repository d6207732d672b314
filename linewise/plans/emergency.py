"""Emergency-call reports, alone and matched to zip-code geography.

Calls match zip rows on equal integer zip (inner join): unmatched calls drop
out and a zip listed k times counts its calls k times.

The count reports never join raw calls: calls are first counted per
(zip, category) with a map-side combine, which also absorbs the zip that
takes a large share of all calls, and only those counts meet the zip table.
The zip table is a fixed lookup file; the join strategy is left to the
planner, whose broadcast threshold (and adaptive execution's runtime size)
is the size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions.text import hour_start, local_timestamp
from linewise.operators.nearest import nearest_places
from linewise.plans import inputs


def calls_with_geography(calls: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """One row per matching (call, zip row) pair: the call's line_no, zip and category."""
    geo = zipcodes.select("zip", "state", "city")
    return calls.select("line_no", "zip", "category").join(geo, "zip").select(
        "line_no", "zip", "category", "state", "city"
    )


def _matched_counts(calls: DataFrame, zipcodes: DataFrame, place: str) -> DataFrame:
    per_zip = calls.groupBy("zip", "category").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_zip.join(zipcodes.select("zip", place), "zip")
        .groupBy(place, "category")
        .agg(F.sum("n").cast("bigint").alias("n_calls"))
    )


def calls_by_state_category(calls: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Matched calls per (state, category); every pair is returned."""
    return _matched_counts(calls, zipcodes, "state")


def calls_by_city_category(calls: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Matched calls per (city, category); same-named cities of different states merge."""
    return _matched_counts(calls, zipcodes, "city")


def top_category_per_state(calls: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Each state's most frequent category (ties to the smallest) and its share."""
    counts = calls_by_state_category(calls, zipcodes)
    by_state = Window.partitionBy("state")
    ranked = counts.select(
        "*",
        F.row_number().over(by_state.orderBy(F.desc("n_calls"), F.asc("category"))).alias("_rank"),
        F.sum("n_calls").over(by_state).cast("bigint").alias("n_state_calls"),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "state",
        "category",
        "n_calls",
        "n_state_calls",
        (F.col("n_calls") / F.col("n_state_calls")).alias("share"),
    )


def calls_per_township_category(calls: DataFrame) -> DataFrame:
    """Valid calls per (township, category), without zip matching."""
    return calls.groupBy("township", "category").agg(F.count(F.lit(1)).alias("n_calls"))


def unmatched_call_zips(calls: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Zips of valid calls missing from the zip table, with the calls they lose."""
    per_zip = calls.groupBy("zip").agg(F.count(F.lit(1)).alias("n_calls"))
    return per_zip.join(zipcodes.select("zip"), "zip", "left_anti")


def duplicate_zip_codes(zipcodes: DataFrame) -> DataFrame:
    """Zips listed two or more times, with their distinct cities and states sorted."""
    return (
        zipcodes.groupBy("zip")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("city")).alias("cities"),
            F.sort_array(F.collect_set("state")).alias("states"),
        )
        .where(F.col("n_rows") >= 2)
    )


def calls_located_by_position(calls: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Calls whose zip is not listed, with the zip row nearest to where they came from.

    Equal distances go to the smaller zip, then to the earlier zip row. A call without a
    position on the sphere, or without any zip row that has one, keeps its row with nulls.
    """
    lost = calls.join(zipcodes.select("zip"), "zip", "left_anti").withColumn("id", F.col("line_no"))
    places = zipcodes.select("zip", "line_no", "state", "city", "latitude", "longitude")
    near = nearest_places(lost, places, ["zip", "line_no"]).withColumnRenamed("id", "line_no")
    return lost.join(near, "line_no", "left").select(
        "line_no", "zip", "category", F.col("place.zip").alias("near_zip"), "place.state", "place.city", "distance_km")


def township_daily_calls(calls: DataFrame) -> DataFrame:
    """Calls per township and calendar day, beside the mean of the seven days before.

    The calendar runs from the first to the last day with a call anywhere, and days without
    a call count 0. The mean is null on the calendar's first seven days. Calls without a
    real time are left out.
    """
    day = F.to_date(local_timestamp("called_at")).alias("day")
    counts = calls.select("township", day).where("day IS NOT NULL").groupBy("township", "day").agg(
        F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    calendar = F.explode(F.sequence(span["first"], span["last"])).alias("day")
    filled = counts.select("township").distinct().select("township", calendar).join(counts, ["township", "day"], "left")
    before = Window.partitionBy("township").orderBy("day").rowsBetween(-7, -1)
    n_calls = F.coalesce("n", F.lit(0))
    return filled.select("township", "day", n_calls.cast("bigint").alias("n_calls"), F.when(
        F.count(F.lit(1)).over(before) == 7, F.avg(n_calls).over(before)).alias("prev_mean"))


# Entry points over a dataset folder of line tables.


def calls_with_geography_at(spark: SparkSession, folder: str) -> DataFrame:
    return calls_with_geography(inputs.calls(spark, folder), inputs.zipcodes(spark, folder))


def calls_by_state_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return calls_by_state_category(inputs.calls(spark, folder), inputs.zipcodes(spark, folder))


def calls_by_city_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return calls_by_city_category(inputs.calls(spark, folder), inputs.zipcodes(spark, folder))


def top_category_per_state_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_category_per_state(inputs.calls(spark, folder), inputs.zipcodes(spark, folder))


def calls_per_township_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return calls_per_township_category(inputs.calls(spark, folder))


def unmatched_call_zips_at(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_call_zips(inputs.calls(spark, folder), inputs.zipcodes(spark, folder))


def duplicate_zip_codes_at(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_zip_codes(inputs.zipcodes(spark, folder))


def calls_by_hour_of_day(calls: DataFrame) -> DataFrame:
    """Valid calls per category and clock hour of the day (0-23), all days together.

    Calls whose time is not a valid ``yyyy-MM-dd HH:mm:ss`` are left out; for
    staffing by time of day.
    """
    hour = F.hour(hour_start(F.col("called_at")))
    return (
        calls.select("category", hour.alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("category", "hour")
        .agg(F.count(F.lit(1)).alias("n_calls"))
    )


def calls_by_hour_of_day_at(spark: SparkSession, folder: str) -> DataFrame:
    return calls_by_hour_of_day(inputs.calls(spark, folder))


def calls_located_by_position_at(spark: SparkSession, folder: str) -> DataFrame:
    return calls_located_by_position(inputs.calls(spark, folder), inputs.zipcodes(spark, folder))


def township_daily_calls_at(spark: SparkSession, folder: str) -> DataFrame:
    return township_daily_calls(inputs.calls(spark, folder))
