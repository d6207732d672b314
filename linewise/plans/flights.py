"""Flight-delay reports.

A flight is late when its delay is above zero. Overall percentages truncate
to whole numbers; per-airline percentages do not. Means of delays are taken
over late flights only. All per-key reports are single conditional
aggregates, so one scan feeds every measure and skewed carriers are combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.format import fixed_decimals
from linewise.functions.numbers import as_integer, truncating_divide
from linewise.functions.text import calendar_date, field, normalize_midnight
from linewise.operators.ranking import first_n_cutoff
from linewise.plans import inputs
from linewise.sources import ingest as I
from linewise.sources import lines as L

# Display names of the fourteen known carrier codes, as the reports print them.
AIRLINE_NAMES = {
    "B6": "JetBlue Airways",
    "UA": "United airlines_Inc",
    "AA": "American airlines_Inc",
    "US": "US Airways_Inc",
    "F9": "Frontier Airlines_Inc",
    "OO": "Skywest Airlines_Inc",
    "AS": "Alaska Airlines_Inc",
    "NK": "Spirit Airlines_Inc",
    "WN": "Southwest AirlinesCo.",
    "DL": "Delta Air Lines_Inc",
    "EV": "Atlantic SoutheastAirlines",
    "HA": "Hawaiian Airlines_Inc",
    "MQ": "American Eagle Airlines_Inc",
    "VX": "virgin America",
}

# Row cap of the capped flagship report: the first 400,000 kept lines.
FIRST_LINES_CAP = 400_000


def airline_name(code: Column) -> Column:
    """Display name by exact, case-sensitive code; unknown codes are their own name.

    A literal map evaluated in the projection: no join, no shuffle.
    """
    names = F.create_map(*[F.lit(x) for kv in AIRLINE_NAMES.items() for x in kv])
    return F.coalesce(F.element_at(names, code), code)


def late(col: str) -> Column:
    return F.col(col) > 0


def airline_name_lookup(flights: DataFrame) -> DataFrame:
    """Each valid flight with its airline's display name."""
    return flights.select("line_no", "airline", airline_name(F.col("airline")).alias("airline_name"))


def flight_totals(flights: DataFrame) -> DataFrame:
    """Number of flights and total distance (0.0 when there are none)."""
    return flights.agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("total_distance"),
    )


def flight_delay_rates(flights: DataFrame) -> DataFrame:
    """Late departures and arrivals with truncated whole-number percentages."""
    agg = flights.agg(
        F.count_if(late("dep_delay")).alias("n_dep_delayed"),
        F.count_if(late("arr_delay")).alias("n_arr_delayed"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "n_dep_delayed",
        "n_arr_delayed",
        truncating_divide(F.col("n_dep_delayed") * 100, "_n").alias("pct_dep_delayed"),
        truncating_divide(F.col("n_arr_delayed") * 100, "_n").alias("pct_arr_delayed"),
    )


def _late_mean(col: str) -> Column:
    return F.avg(F.when(late(col), F.col(col)))


def flight_mean_delays(flights: DataFrame) -> DataFrame:
    """Mean departure and arrival delay, each over late flights only."""
    return flights.agg(
        _late_mean("dep_delay").alias("avg_dep_delay"),
        _late_mean("arr_delay").alias("avg_arr_delay"),
    )


def _airline_measures(flights: DataFrame, *keys: Column | str) -> DataFrame:
    return flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(late("dep_delay")).alias("n_delayed"),
        _late_mean("dep_delay").alias("avg_delay"),
    ).withColumn("pct_delayed", F.col("n_delayed") * 100.0 / F.col("n_flights"))


def airline_delay_rates(flights: DataFrame) -> DataFrame:
    """Per airline: flights, late departures and the untruncated percentage late."""
    return _airline_measures(flights, "airline").select(
        "airline", "n_flights", "n_delayed", "pct_delayed"
    )


def airline_mean_delay(flights: DataFrame) -> DataFrame:
    """Per airline: total (0.0 when none) and mean of positive departure delays."""
    return flights.groupBy("airline").agg(
        F.coalesce(F.sum(F.when(late("dep_delay"), F.col("dep_delay"))), F.lit(0.0)).alias(
            "total_delay"
        ),
        _late_mean("dep_delay").alias("avg_delay"),
    )


def airline_delay_report(flights: DataFrame) -> DataFrame:
    """The flagship per-airline report: name, flights, late, percentage late, mean delay."""
    return _airline_measures(flights, "airline").select(
        "airline",
        airline_name(F.col("airline")).alias("airline_name"),
        "n_flights",
        "n_delayed",
        "pct_delayed",
        "avg_delay",
    )


def cap_kept_lines(lines: DataFrame, cap: int = FIRST_LINES_CAP) -> DataFrame:
    """Flight lines up to the ``cap``-th kept line in line_no order.

    Kept means past the header and gap filters; kept lines that then fail to
    type still use up the cap. Only the line numbers are ranked to find the
    cut-off, and the cut then prunes the scan by line_no.
    """
    kept = lines.where(~I.flight_drop_condition())
    cut = first_n_cutoff(kept, "line_no", cap)
    if cut is None:
        return lines
    return lines.where(F.col("line_no") <= F.lit(cut))


def capped_flights(lines: DataFrame, cap: int = FIRST_LINES_CAP) -> DataFrame:
    """Valid flights among the first ``cap`` kept lines in line_no order."""
    return I.ingest_flights(cap_kept_lines(lines, cap)).valid


def airline_delay_report_capped(lines: DataFrame, cap: int = FIRST_LINES_CAP) -> DataFrame:
    """The flagship report over the first ``cap`` kept lines only."""
    return airline_delay_report(capped_flights(lines, cap))


def _fixed(x: Column, decimals: int) -> Column:
    return fixed_decimals(x, decimals)


def airline_report_lines(report: DataFrame) -> DataFrame:
    """The per-airline report as labelled, right-aligned text lines.

    Widths are minimums, never cuts; decimals round half up from the stored
    double; a missing mean prints ``NaN``.
    """
    avg = F.when(F.col("avg_delay").isNull(), F.lit("NaN")).otherwise(_fixed(F.col("avg_delay"), 1))
    line = F.concat(
        F.lit("(Airline_Company-"),
        F.format_string("%25s", F.col("airline_name")),
        F.lit(",  Total_Flights-"),
        F.format_string("%5d", F.col("n_flights")),
        F.lit(", Delayed_Flights-"),
        F.format_string("%5d", F.col("n_delayed")),
        F.lit(", Percentage_Delayed--"),
        _fixed(F.col("pct_delayed"), 2),
        F.lit("%, Average_Delayed--"),
        avg,
        F.lit(")"),
    )
    return report.select("airline", line.alias("line"))


def airline_monthly_delays(flights: DataFrame) -> DataFrame:
    """Per airline and month: flights, late departures, percentage and mean delay."""
    month = as_integer(F.split(F.col("flight_date"), "-").getItem(1)).alias("month")
    return _airline_measures(flights.withColumn("month", month), "airline", "month").select(
        "airline", "month", "n_flights", "n_delayed", "pct_delayed", "avg_delay"
    )


def origin_airport_delays(flights: DataFrame) -> DataFrame:
    """Per origin: departures, late departures and their mean delay."""
    return flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_departures"),
        F.count_if(late("dep_delay")).alias("n_dep_delayed"),
        _late_mean("dep_delay").alias("avg_dep_delay"),
    )


def route_delays(flights: DataFrame) -> DataFrame:
    """Per ordered (origin, dest): flights, distance, mean arrival delay, late arrivals."""
    return flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum("distance").alias("total_distance"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.count_if(late("arr_delay")).alias("n_arr_delayed"),
    )


def approx_delay_quantiles_by_airline(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 departure delay per airline (Greenwald-Khanna).

    ``accuracy`` bounds the rank error at n / accuracy; every value returned is
    one of the airline's own delays.
    """
    q = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], accuracy)
    return flights.groupBy("airline").agg(F.count(F.lit(1)).alias("n_flights"), q.alias("_q")).select(
        "airline",
        "n_flights",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def flight_cancellations(lines: DataFrame) -> DataFrame:
    """Flights, cancellations and diversions per airline and month, from raw flight lines.

    Cancelled flights have gaps, which typed flights leave out, so this report splits the
    lines itself. Lines without a real month, or whose two marks are not 0 or 1, do not count.
    """
    f = F.split("line", ",", -1)
    fields = lines.where(~F.col("line").contains("YEAR")).select(F.inline(F.array(F.struct(
        F.size(f).alias("n"), field(f, 4).alias("airline"), field(f, 0).alias("year"), field(f, 1).alias("month"),
        field(f, 23).alias("diverted"), field(f, 24).alias("cancelled")))))

    def number(name: str) -> Column:
        return F.when(F.col(name).rlike(r"\A[0-9]+\z"), F.col(name).try_cast("int"))

    counted = fields.where((F.col("n") >= 25) & number("year").between(1, 9999) & number("month").between(1, 12)
                           & F.col("diverted").isin("0", "1") & F.col("cancelled").isin("0", "1"))
    first_day = F.make_date(number("year"), number("month"), F.lit(1)).alias("month")
    return counted.groupBy("airline", first_day).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == "1").alias("n_cancelled"),
        F.count_if(F.col("diverted") == "1").alias("n_diverted"),
        F.avg(((F.col("cancelled") == "0") & (F.col("diverted") == "0")).cast("int")).alias("completed_share"),
    )


def scheduled_flights(lines: DataFrame) -> DataFrame:
    """Valid flights with real days and clock times: their scheduled and actual minutes since 1970.

    Flights alike in all of these are one row with their number ``n``. A flight that is due
    at an earlier clock time than it leaves arrives the next day.
    """
    ingested = I.ingest_flights(lines)
    f = F.split("line", ",")
    valid = ingested.outcomes.where(F.col("outcome") == I.VALID).select(
        "origin", "dest", "dep_delay", "arr_delay", F.inline(F.array(F.struct(
            F.when(field(f, 0).rlike(r"\A[0-9]{4}\z"), calendar_date("flight_date")).alias("day"),
            normalize_midnight(field(f, 9)).alias("leaves"), normalize_midnight(field(f, 20)).alias("lands")))))
    clock = r"\A([01][0-9]|2[0-3])[0-5][0-9]\z"
    real = valid.where(F.col("day").isNotNull() & F.col("leaves").rlike(clock) & F.col("lands").rlike(clock))

    def minutes(name: str) -> Column:
        return F.unix_date("day") * 1440 + F.substring(name, 1, 2).cast("int") * 60 + F.substring(name, 3, 2).cast("int")

    lands = minutes("lands") + F.when(F.col("lands") < F.col("leaves"), 1440).otherwise(0)
    return real.groupBy("origin", "dest", minutes("leaves").alias("leaves"), lands.alias("lands"), "dep_delay", "arr_delay").agg(
        F.count(F.lit(1)).alias("n"))


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Planned changes of flights per airport, and how many of them delays break.

    ``flights`` comes from :func:`scheduled_flights`. A change takes ``shortest`` to
    ``longest`` minutes by schedule and does not lead back to where the first flight started.
    Departures are joined by spans of ``longest`` minutes, so each flight meets those of its
    next hours only.
    """
    span = F.floor((F.col("lands") + shortest) / longest), F.floor((F.col("lands") + longest) / longest)
    first = flights.select(F.col("dest").alias("airport"), F.col("origin").alias("start"), "lands", F.col("n").alias("n_first"),
                           (F.col("lands") + F.col("arr_delay")).alias("landed"), F.explode(F.sequence(*span)).alias("span"))
    second = flights.select(F.col("origin").alias("airport"), F.col("dest").alias("end"), "leaves", F.col("n").alias("n_second"),
                            (F.col("leaves") + F.col("dep_delay")).alias("left"), F.floor(F.col("leaves") / longest).alias("span"))
    wait = F.col("leaves") - F.col("lands")
    pairs = first.join(second, ["airport", "span"]).where(wait.between(shortest, longest) & (F.col("end") != F.col("start")))
    n = F.col("n_first") * F.col("n_second")
    return pairs.groupBy("airport").agg(
        F.sum(n).cast("bigint").alias("n_connections"),
        F.sum(F.when(F.col("landed") > F.col("left"), n).otherwise(0)).cast("bigint").alias("n_missed"),
    ).withColumn("missed_share", F.col("n_missed") / F.col("n_connections"))


# Entry points over a dataset folder of line tables.


def airline_name_lookup_at(spark: SparkSession, folder: str) -> DataFrame:
    return airline_name_lookup(inputs.flights(spark, folder))


def flight_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    return flight_totals(inputs.flights(spark, folder))


def flight_delay_rates_at(spark: SparkSession, folder: str) -> DataFrame:
    return flight_delay_rates(inputs.flights(spark, folder))


def flight_mean_delays_at(spark: SparkSession, folder: str) -> DataFrame:
    return flight_mean_delays(inputs.flights(spark, folder))


def airline_delay_rates_at(spark: SparkSession, folder: str) -> DataFrame:
    return airline_delay_rates(inputs.flights(spark, folder))


def airline_mean_delay_at(spark: SparkSession, folder: str) -> DataFrame:
    return airline_mean_delay(inputs.flights(spark, folder))


def airline_delay_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return airline_delay_report(inputs.flights(spark, folder))


def airline_delay_report_capped_at(spark: SparkSession, folder: str) -> DataFrame:
    return airline_delay_report_capped(L.read_line_table(spark, folder, L.FLIGHTS))


def airline_monthly_delays_at(spark: SparkSession, folder: str) -> DataFrame:
    return airline_monthly_delays(inputs.flights(spark, folder))


def origin_airport_delays_at(spark: SparkSession, folder: str) -> DataFrame:
    return origin_airport_delays(inputs.flights(spark, folder))


def route_delays_at(spark: SparkSession, folder: str) -> DataFrame:
    return route_delays(inputs.flights(spark, folder))


def approx_delay_quantiles_by_airline_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delay_quantiles_by_airline(inputs.flights(spark, folder))


def airline_report_text_at(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Render the flagship report as text lines and write them to ``output``, a fresh shared folder by default."""
    from linewise.sources import storage

    rendered = airline_report_lines(airline_delay_report(inputs.flights(spark, folder)))
    return storage.write_report(rendered, "airline_report_text", output)


def airport_route_rank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over routes weighted by flights flown.

    Flights are first counted per (origin, dest), so the iteration runs over
    distinct routes only.
    """
    from linewise.operators.graph import pagerank

    edges = flights.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    ranked = pagerank(edges, damping=damping)
    return ranked.select(
        F.col("node").alias("airport"),
        "rank",
        F.col("out_weight").alias("n_out"),
        F.col("in_weight").alias("n_in"),
    )


def airport_route_rank_at(spark: SparkSession, folder: str) -> DataFrame:
    return airport_route_rank(inputs.flights(spark, folder))


def delays_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Per hour of actual departure (0-23): flights, late departures, share late, mean delay.

    The hour is the first two digits of the ``hhmm`` departure time (``0000``
    for the rewritten ``2400``); flights whose time is not four digits are
    left out.
    """
    hhmm = F.col("dep_time")
    hour = F.when(hhmm.rlike(r"\A[0-9]{4}\z"), F.substring(hhmm, 1, 2).cast("int"))
    with_hour = flights.select(hour.alias("hour"), "dep_delay").where(F.col("hour").isNotNull())
    return with_hour.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(late("dep_delay")).alias("n_delayed"),
        _late_mean("dep_delay").alias("avg_delay"),
    ).select(
        "hour",
        "n_flights",
        "n_delayed",
        (F.col("n_delayed") * 100.0 / F.col("n_flights")).alias("pct_delayed"),
        "avg_delay",
    )


def delays_by_departure_hour_at(spark: SparkSession, folder: str) -> DataFrame:
    return delays_by_departure_hour(inputs.flights(spark, folder))


def flight_cancellations_at(spark: SparkSession, folder: str) -> DataFrame:
    return flight_cancellations(L.read_line_table(spark, folder, L.FLIGHTS))


def missed_connections_at(spark: SparkSession, folder: str) -> DataFrame:
    return missed_connections(scheduled_flights(L.read_line_table(spark, folder, L.FLIGHTS)))
