"""Police-incident reports.

Every report counts valid rows: repeated lines and repeated case numbers
count each time. Text comparisons are exact (``THEFT`` is not ``Theft`` or
``THEFT ``, and only the lower-case ``true`` is an arrest). All of them are
two-phase hash aggregates, so a skewed district or the large blank-location
group is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.ranking import max_by_label, top_rows
from linewise.plans import inputs

ARREST = "true"


def is_arrest(col="arrest"):
    """Exactly ``true``; ``TRUE`` and ``Y`` are not arrests."""
    return F.col(col) == ARREST


def incidents_by_fbi_code(incidents: DataFrame) -> DataFrame:
    """Rows per FBI code text (``06`` and ``6`` differ)."""
    return incidents.groupBy("fbi_code").agg(F.count(F.lit(1)).alias("n_incidents"))


def theft_arrests_by_district(incidents: DataFrame) -> DataFrame:
    """Rows of type exactly ``THEFT`` with arrest exactly ``true``, per district."""
    return (
        incidents.where((F.col("primary_type") == "THEFT") & is_arrest())
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("n_arrests"))
    )


def narcotics_case_count(incidents: DataFrame) -> DataFrame:
    """Number of rows of type exactly ``NARCOTICS``, arrested or not; 0 when none."""
    return incidents.where(F.col("primary_type") == "NARCOTICS").agg(
        F.count(F.lit(1)).alias("n_cases")
    )


def incident_types_by_location(incidents: DataFrame) -> DataFrame:
    """Primary types at each location text, repeats kept and sorted, with the group size.

    Rows are first counted per (location, type), so only distinct types reach
    the per-location step; the sorted list with repeats is rebuilt from those
    counts. A huge location (the blank one) never buffers its rows in one
    task - only the final array has its full length.
    """
    per_type = incidents.groupBy("location", "primary_type").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_type.groupBy("location").agg(
        F.sort_array(F.collect_list(F.struct("primary_type", "n"))).alias("_t"),
        F.sum("n").alias("n_incidents"),
    )
    types = F.flatten(
        F.transform("_t", lambda t: F.array_repeat(t["primary_type"], t["n"].cast("int")))
    )
    return grouped.select("location", types.alias("types"), "n_incidents")


def incidents_by_district(incidents: DataFrame) -> DataFrame:
    """Rows per district number (``007`` and ``7`` are one district)."""
    return incidents.groupBy("district").agg(F.count(F.lit(1)).alias("n_incidents"))


def top_district(incidents: DataFrame) -> DataFrame:
    """The district with the most rows; ties to the lowest district number."""
    return top_rows(
        incidents_by_district(incidents), [F.desc("n_incidents"), F.asc("district")], 1
    )


def district_label(district="district"):
    """District number right-aligned with spaces to width 2 (wider numbers unchanged)."""
    return F.format_string("%2s", F.col(district).cast("string"))


def max_by_label_district(incidents: DataFrame) -> DataFrame:
    """The district whose width-2 label is greatest as text (``25`` beats ``100`` and `` 7``)."""
    return max_by_label(incidents_by_district(incidents), district_label())


def arrest_rate_by_type(incidents: DataFrame) -> DataFrame:
    """Rows, arrests and arrest percentage per exact primary type."""
    return (
        incidents.groupBy("primary_type")
        .agg(
            F.count(F.lit(1)).alias("n_incidents"),
            F.count_if(is_arrest()).alias("n_arrests"),
        )
        .withColumn("pct_arrested", F.col("n_arrests") * 100.0 / F.col("n_incidents"))
    )


def incident_arrest_trend(incidents: DataFrame) -> DataFrame:
    """Rows, arrests and the share of rows with an arrest per year and exact primary type."""
    return incidents.groupBy("year", "primary_type").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count_if(is_arrest()).alias("n_arrests"),
    ).withColumn("arrest_share", F.col("n_arrests") / F.col("n_incidents"))


def incidents_by_district_year_type(incidents: DataFrame) -> DataFrame:
    """Rows and arrests per (district, year, primary type)."""
    return incidents.groupBy("district", "year", "primary_type").agg(
        F.count(F.lit(1)).alias("n_incidents"),
        F.count_if(is_arrest()).alias("n_arrests"),
    )


def approx_top_locations(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest non-empty locations with their counts.

    Counting is a map-side-combined hash aggregate, so it is exact at no
    extra cost and well inside any approximation bound; the top ``n`` is a
    bounded per-partition selection.
    """
    counts = (
        incidents.where(F.col("location") != "")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n_approx"))
    )
    return top_rows(counts, [F.desc("n_approx"), F.asc("location")], n)


# Entry points over a dataset folder of line tables.


def incidents_by_fbi_code_at(spark: SparkSession, folder: str) -> DataFrame:
    return incidents_by_fbi_code(inputs.incidents(spark, folder))


def theft_arrests_by_district_at(spark: SparkSession, folder: str) -> DataFrame:
    return theft_arrests_by_district(inputs.incidents(spark, folder))


def narcotics_case_count_at(spark: SparkSession, folder: str) -> DataFrame:
    return narcotics_case_count(inputs.incidents(spark, folder))


def incident_types_by_location_at(spark: SparkSession, folder: str) -> DataFrame:
    return incident_types_by_location(inputs.incidents(spark, folder))


def incidents_by_district_at(spark: SparkSession, folder: str) -> DataFrame:
    return incidents_by_district(inputs.incidents(spark, folder))


def top_district_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_district(inputs.incidents(spark, folder))


def max_by_label_district_at(spark: SparkSession, folder: str) -> DataFrame:
    return max_by_label_district(inputs.incidents(spark, folder))


def arrest_rate_by_type_at(spark: SparkSession, folder: str) -> DataFrame:
    return arrest_rate_by_type(inputs.incidents(spark, folder))


def incident_arrest_trend_at(spark: SparkSession, folder: str) -> DataFrame:
    return incident_arrest_trend(inputs.incidents(spark, folder))


def incidents_by_district_year_type_at(spark: SparkSession, folder: str) -> DataFrame:
    return incidents_by_district_year_type(inputs.incidents(spark, folder))


def approx_top_locations_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_locations(inputs.incidents(spark, folder))
