"""Whole jobs: raw lines in, typed tables, quarantine and every report out.

Each job

1. ingests its inputs in one scan each, writing the typed table and the
   quarantined lines side by side (:func:`linewise.sources.storage.write_ingested`);
2. reads the typed table back (columnar, only the columns the reports use),
   which also cuts the lineage to the raw text, so a lost executor never
   re-parses input;
3. writes each report under the output folder and returns them in one long
   DataFrame.

Inputs are line tables (``line_no, line`` parquet) or, with ``text=True``,
raw text files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.numbers import truncating_divide
from linewise.operators.ranking import max_by_label
from linewise.plans import bank, crime, flights, movies
from linewise.plans.ingestion import run_ingest
from linewise.sources import ingest as I
from linewise.sources import lines as L
from linewise.sources import storage


def _lines(spark: SparkSession, path: str, text: bool) -> DataFrame:
    if text:
        return L.read_text_lines(spark, path)
    return spark.read.schema(L.LINE_SCHEMA).parquet(path).select("line_no", "line")


def _out(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}"


def _write(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write a result under the output folder (never over an existing one) and read it back."""
    df.write.parquet(_out(output, name))
    return df.sparkSession.read.schema(df.schema).parquet(_out(output, name))


def _ingest(
    spark: SparkSession, table: str, path: str, output: str, text: bool, columns: tuple[str, ...]
) -> DataFrame:
    return run_ingest(spark, table, _lines(spark, path, text), output, columns)


# Bank ledgers --------------------------------------------------------------


def ledger_cube(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both ledgers reduced per (ledger, account, year): rows, unsigned and signed sums.

    Every ledger figure is a roll-up of this table, which is far smaller than
    the ledgers (accounts x years), so the ledgers are scanned once.
    """
    def conform(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("ledger"),
            "account_id",
            "year",
            F.col("amount").alias("unsigned"),
            bank.signed_amount(F.col("txn_type"), F.col("amount")).alias("signed"),
        )

    return (
        conform(a, "a").unionByName(conform(b, "b"))
        .groupBy("ledger", "account_id", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("unsigned").cast("bigint").alias("total"),
            F.sum("signed").cast("bigint").alias("signed"),
        )
    )


def _figure(metric: str, ledger: Column | str, key: Column | str, value: Column) -> list[Column]:
    def as_col(x: Column | str) -> Column:
        return F.lit(x) if isinstance(x, str) else x

    return [
        F.lit(metric).alias("metric"),
        as_col(ledger).alias("ledger"),
        as_col(key).cast("string").alias("key"),
        value.cast("double").alias("value"),
    ]


def ledger_figures(cube: DataFrame) -> DataFrame:
    """Every ledger figure, long format (metric, ledger, key, value), from the cube."""
    def side(name: str) -> DataFrame:
        return cube.where(F.col("ledger") == name)

    parts = []
    for name in ("a", "b"):
        s = side(name).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("t"),
        )
        for key, value in (
            ("n_txns", F.col("n")),
            ("total_amount", F.col("t")),
            ("avg_amount", truncating_divide("t", "n")),
        ):
            parts.append(s.select(*_figure("summary", name, key, value)))
    per_account = {
        name: side(name).groupBy("account_id").agg(
            F.sum("n").alias(f"n_{name}"), F.sum("total").alias(f"s_{name}")
        )
        for name in ("a", "b")
    }
    pairs = per_account["a"].join(per_account["b"], "account_id").agg(
        F.coalesce(F.sum(F.col("n_a") * F.col("n_b")), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(
            F.sum(F.col("s_a") * F.col("n_b") + F.col("s_b") * F.col("n_a")), F.lit(0)
        ).cast("bigint").alias("t"),
    )
    for key, value in (
        ("n_pairs", F.col("n")),
        ("total_amount", F.col("t")),
        ("avg_amount", F.when(F.col("n") > 0, F.col("t") / F.col("n"))),
    ):
        parts.append(pairs.select(*_figure("pair", "ab", key, value)))
    yearly = cube.groupBy("ledger", "year").agg(
        truncating_divide(F.sum("total"), F.sum("n")).alias("avg")
    )
    parts.append(yearly.select(*_figure("yearly", F.col("ledger"), F.col("year"), F.col("avg"))))
    ya = yearly.where(F.col("ledger") == "a").select("year", F.col("avg").alias("avg_a"))
    yb = yearly.where(F.col("ledger") == "b").select("year", F.col("avg").alias("avg_b"))
    blended = ya.join(yb, "year").select(
        "year", truncating_divide(F.col("avg_a") + F.col("avg_b"), F.lit(2)).alias("avg")
    )
    parts.append(blended.select(*_figure("blended", "ab", F.col("year"), F.col("avg"))))
    balances = cube.groupBy("account_id").agg(F.sum("signed").cast("bigint").alias("balance"))
    parts.append(
        balances.select(*_figure("balance", "ab", F.col("account_id"), F.col("balance")))
    )
    top = max_by_label(balances, F.col("account_id"))
    parts.append(top.select(*_figure("top", "ab", F.col("account_id"), F.col("balance"))))
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull())


def bank_ledger_job(
    spark: SparkSession, ledger_a_path: str, ledger_b_path: str, output: str, text: bool = False
) -> DataFrame:
    """The whole bank job: both ledgers in, typed tables, quarantine and all figures out.

    Writes ``ledger_a_lines/`` and ``ledger_b_lines/`` (typed + quarantine),
    ``ledger_cube/`` and ``ledger_figures/`` under ``output``.
    """
    cols = ("account_id", "year", "txn_type", "amount", "line_no")
    a = _ingest(spark, L.LEDGER_A, ledger_a_path, output, text, cols)
    b = _ingest(spark, L.LEDGER_B, ledger_b_path, output, text, cols)
    cube = _write(ledger_cube(a, b), output, "ledger_cube")
    return _write(ledger_figures(cube), output, "ledger_figures")


# Crime ---------------------------------------------------------------------


def incident_cube(incidents: DataFrame) -> DataFrame:
    """Rows per (fbi_code, district, theft-arrest flag, narcotics flag)."""
    theft_arrest = (F.col("primary_type") == "THEFT") & crime.is_arrest()
    return incidents.groupBy(
        "fbi_code",
        "district",
        theft_arrest.alias("theft_arrest"),
        (F.col("primary_type") == "NARCOTICS").alias("narcotics"),
    ).agg(F.count(F.lit(1)).alias("n"))


def crime_reports(cube: DataFrame) -> DataFrame:
    """All incident count reports, long format (report, key, n), from the cube."""
    def part(report: str, key: Column, df: DataFrame) -> DataFrame:
        return df.select(F.lit(report).alias("report"), key.cast("string").alias("key"), "n")

    n = F.sum("n").cast("bigint").alias("n")
    by_district = cube.groupBy("district").agg(n)
    parts = [
        part("fbi_code", F.col("fbi_code"), cube.groupBy("fbi_code").agg(n)),
        part(
            "theft_arrests",
            F.col("district"),
            cube.where("theft_arrest").groupBy("district").agg(n),
        ),
        part(
            "narcotics",
            F.lit(""),
            cube.where("narcotics").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")),
        ),
        part("district", F.col("district"), by_district),
        part(
            "top_district_label",
            F.col("district"),
            max_by_label(by_district, crime.district_label()),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def crime_report_job(
    spark: SparkSession, incidents_path: str, output: str, text: bool = False
) -> DataFrame:
    """The whole crime job: incident lines in, typed table, quarantine and reports out."""
    cols = ("fbi_code", "district", "primary_type", "arrest")
    incidents = _ingest(spark, L.INCIDENTS, incidents_path, output, text, cols)
    cube = _write(incident_cube(incidents), output, "incident_cube")
    return _write(crime_reports(cube), output, "crime_reports")


# Emergency calls -----------------------------------------------------------


def emergency_calls_job(
    spark: SparkSession, calls_path: str, zipcodes_path: str, output: str, text: bool = False
) -> DataFrame:
    """The whole emergency-call job: calls per state and per city by category."""
    calls = _ingest(spark, L.CALLS, calls_path, output, text, ("zip", "category"))
    zips = _ingest(spark, L.ZIPCODES, zipcodes_path, output, text, ("zip", "state", "city"))
    per_zip = _write(
        calls.groupBy("zip", "category").agg(F.count(F.lit(1)).alias("n_calls")),
        output,
        "calls_per_zip_category",
    )
    by_state = _write(_rollup(per_zip, zips, "state"), output, "calls_by_state_category")
    by_city = _write(_rollup(per_zip, zips, "city"), output, "calls_by_city_category")
    return by_state.select(
        F.lit("state").alias("level"), F.col("state").alias("place"), "category", "n_calls"
    ).unionByName(
        by_city.select(F.lit("city").alias("level"), F.col("city").alias("place"), "category", "n_calls")
    )


def _rollup(per_zip: DataFrame, zips: DataFrame, place: str) -> DataFrame:
    return (
        per_zip.join(zips.select("zip", place), "zip")
        .groupBy(place, "category")
        .agg(F.sum("n_calls").cast("bigint").alias("n_calls"))
    )


# Flights -------------------------------------------------------------------


def flight_delay_job(
    spark: SparkSession,
    flights_path: str,
    output: str,
    cap: int | None = None,
    text: bool = False,
) -> DataFrame:
    """The whole flight job: typed flights, the one-row summary and the airline report.

    With ``cap`` only the first ``cap`` kept lines (line_no order) are used.
    """
    lines = _lines(spark, flights_path, text)
    if cap is not None:
        lines = flights.cap_kept_lines(lines, cap)
    typed = run_ingest(spark, L.FLIGHTS, lines, output, ("airline", "dep_delay", "arr_delay", "distance"))
    late_dep, late_arr = F.col("dep_delay") > 0, F.col("arr_delay") > 0
    per_airline = _write(
        typed.groupBy("airline").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(late_dep).alias("n_dep"),
            F.sum(F.when(late_dep, F.col("dep_delay"))).alias("s_dep"),
            F.count_if(late_arr).alias("n_arr"),
            F.sum(F.when(late_arr, F.col("arr_delay"))).alias("s_arr"),
            F.sum("distance").alias("dist"),
        ),
        output,
        "flight_airline_cube",
    )
    totals = per_airline.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum("dist"), F.lit(0.0)).alias("total_distance"),
        F.coalesce(F.sum("n_dep"), F.lit(0)).cast("bigint").alias("n_dep_delayed"),
        F.coalesce(F.sum("n_arr"), F.lit(0)).cast("bigint").alias("n_arr_delayed"),
        F.sum("s_dep").alias("s_dep"),
        F.sum("s_arr").alias("s_arr"),
    )
    summary = totals.select(
        F.col("n").alias("n_flights"),
        "total_distance",
        "n_dep_delayed",
        "n_arr_delayed",
        truncating_divide(F.col("n_dep_delayed") * 100, "n").alias("pct_dep_delayed"),
        truncating_divide(F.col("n_arr_delayed") * 100, "n").alias("pct_arr_delayed"),
        (F.col("s_dep") / F.nullif(F.col("n_dep_delayed"), F.lit(0))).alias("avg_dep_delay"),
        (F.col("s_arr") / F.nullif(F.col("n_arr_delayed"), F.lit(0))).alias("avg_arr_delay"),
    )
    _write(summary, output, "flight_summary")
    report = per_airline.select(
        "airline",
        flights.airline_name(F.col("airline")).alias("airline_name"),
        F.col("n").alias("n_flights"),
        F.col("n_dep").alias("n_delayed"),
        (F.col("n_dep") * 100.0 / F.col("n")).alias("pct_delayed"),
        (F.col("s_dep") / F.nullif(F.col("n_dep"), F.lit(0))).alias("avg_delay"),
    )
    return _write(report, output, "airline_delay_report")


# Movies --------------------------------------------------------------------


def movie_stats_job(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    movie_id: int = 1,
    text: bool = False,
) -> DataFrame:
    """The whole movie job: year, genre and rating statistics, long format.

    Columns ``report, key, n, avg_rating``; counts leave ``avg_rating`` null
    and means leave ``n`` null.
    """
    mv = _ingest(spark, L.MOVIES, movies_path, output, text, I.MOVIE_COLUMNS)
    rt = _ingest(
        spark, L.RATINGS, ratings_path, output, text, ("user_id", "movie_id", "rating", "year")
    )

    def counts(report: str, df: DataFrame, key: str, n: str) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"),
            F.col(key).cast("string").alias("key"),
            F.col(n).cast("bigint").alias("n"),
            F.lit(None).cast("double").alias("avg_rating"),
        )

    def means(report: str, df: DataFrame, key: str) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"),
            F.col(key).cast("string").alias("key"),
            F.lit(None).cast("bigint").alias("n"),
            F.col("avg_rating"),
        )

    parts = {
        "movies_per_year": counts("movies_per_year", movies.movies_per_year(mv), "year", "n_movies"),
        "ratings_per_year": counts(
            "ratings_per_year", movies.ratings_per_year(rt), "year", "n_ratings"
        ),
        "movies_per_genre": counts(
            "movies_per_genre", movies.movies_per_genre(mv), "genre", "n_movies"
        ),
        "avg_rating_per_movie": means(
            "avg_rating_per_movie", movies.avg_rating_per_movie(rt), "movie_id"
        ),
        "avg_rating_per_user": means(
            "avg_rating_per_user", movies.avg_rating_per_user(rt), "user_id"
        ),
        f"movie_{movie_id}_by_year": means(
            f"movie_{movie_id}_by_year", movies.movie_rating_by_year(rt, movie_id), "year"
        ),
    }
    written = [_write(df, output, name) for name, df in parts.items()]
    return reduce(DataFrame.unionByName, written)


# Entry points over a dataset folder, writing under the shared work folder.


def bank_ledger_job_at(spark: SparkSession, folder: str) -> DataFrame:
    return bank_ledger_job(
        spark,
        L.line_table_path(folder, L.LEDGER_A),
        L.line_table_path(folder, L.LEDGER_B),
        storage.fresh_folder(spark, "bank_ledger_job"),
    )


def crime_report_job_at(spark: SparkSession, folder: str) -> DataFrame:
    return crime_report_job(
        spark, L.line_table_path(folder, L.INCIDENTS), storage.fresh_folder(spark, "crime_report_job")
    )


def emergency_calls_job_at(spark: SparkSession, folder: str) -> DataFrame:
    return emergency_calls_job(
        spark,
        L.line_table_path(folder, L.CALLS),
        L.line_table_path(folder, L.ZIPCODES),
        storage.fresh_folder(spark, "emergency_calls_job"),
    )


def flight_delay_job_at(spark: SparkSession, folder: str) -> DataFrame:
    return flight_delay_job(
        spark, L.line_table_path(folder, L.FLIGHTS), storage.fresh_folder(spark, "flight_delay_job")
    )


def movie_stats_job_at(spark: SparkSession, folder: str) -> DataFrame:
    return movie_stats_job(
        spark,
        L.line_table_path(folder, L.MOVIES),
        L.line_table_path(folder, L.RATINGS),
        storage.fresh_folder(spark, "movie_stats_job"),
    )
