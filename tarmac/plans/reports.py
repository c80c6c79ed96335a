"""Reports over flight rows: profiles, data-quality counts and summaries.

Each report is one declarative DataFrame plan over the flight table. Grouped
reports aggregate partially before the shuffle, so a hot key (an airport with a
third of all flights) is combined map-side and never gathered into one task.
Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.columns import all_present, dep_hour, dep_minute, is_finite
from tarmac.operators.metrics import regression_metrics
from tarmac.operators.prepare import (
    DEP_HOUR_SQL,
    DEP_MIN_SQL,
    TRAINING_ROWS_SQL,
    USABLE_PREDICATE_SQL,
    training_rows,
    usable,
)
from tarmac.schema import DELAY_CAUSES, FLIGHT_COLUMN_NAMES, LABEL, REQUIRED

LATE_MINUTES = 15


def _late_share() -> Column:
    return F.avg(F.when(F.col(LABEL) >= LATE_MINUTES, 1.0).otherwise(0.0)).alias("late_share")


def _count(name: str = "flights") -> Column:
    return F.count(F.lit(1)).alias(name)


def _count_if(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, F.lit(1))).alias(name)


def origin_delay_profile(flights: DataFrame) -> DataFrame:
    """Per origin over training rows: flights, mean arrival/departure delay, taxi-out, late share."""
    return training_rows(flights).groupBy("Origin").agg(
        _count(),
        F.avg(LABEL).alias("mean_arr_delay"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg("TaxiOut").alias("mean_taxi_out"),
        _late_share(),
    )


def naive_forecast_metrics(flights: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The five metrics of forecasting ArrDelay as DepDelay, over training rows."""
    rows = training_rows(flights).withColumn("_naive", F.col("DepDelay").cast("double"))
    return regression_metrics(rows, prediction="_naive", by=by)


def baseline_metrics_by_origin(flights: DataFrame) -> DataFrame:
    """The naive departure-delay forecast's five metrics per origin."""
    return naive_forecast_metrics(flights, by=("Origin",))


def filter_loss_report(flights: DataFrame) -> DataFrame:
    """Per flight month: how many rows each filter removes and how many remain."""
    present = all_present(REQUIRED)
    return flights.groupBy("Year", "Month").agg(
        _count("rows"),
        _count_if(F.col("DepTime").isNull(), "no_dep_time"),
        _count_if(F.col("DepDelay").isNull(), "no_dep_delay"),
        _count_if(F.col("Origin").isNull(), "no_origin"),
        _count_if(F.col("TaxiOut").isNull(), "no_taxi_out"),
        _count_if(present, "usable"),
        _count_if(present & ~is_finite(LABEL), "no_label"),
        _count_if(present & is_finite(LABEL), "training"),
        _count_if(F.col("Cancelled") == F.lit(True), "cancelled"),
        _count_if(F.col("Diverted") == F.lit(True), "diverted"),
    )


def duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """Groups of rows identical in all 29 columns (nulls and NaN equal), with their size.

    Copies are combined before the one shuffle, so even a group holding a large
    share of the table is counted without gathering its rows.
    """
    copies = flights.groupBy(*FLIGHT_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2)


def clock_kind(dep_time: Column) -> Column:
    """Why an HHMM departure time is anomalous, or null when it is a valid clock time."""
    minutes = F.pmod(dep_time, F.lit(100))
    return (
        F.when(dep_time < 0, "negative")
        .when(dep_time == 0, "zero")
        .when(dep_time == 2400, "midnight")
        .when(dep_time >= 10000, "too_long")
        .when(dep_time > 2400, "past_midnight")
        .when(minutes > 59, "bad_minute")
    )


def clock_anomalies(flights: DataFrame) -> DataFrame:
    """Distinct departure times that break the HHMM clock, with their kind and row count."""
    times = flights.where(F.col("DepTime").isNotNull()).groupBy("DepTime").agg(_count("rows"))
    return times.select("DepTime", clock_kind(F.col("DepTime")).alias("kind"), "rows").where(
        F.col("kind").isNotNull()
    )


def dep_hour_minute(flights: DataFrame) -> DataFrame:
    """Every distinct DepTime with its derived hour and minute and how many rows carry it."""
    times = flights.where(F.col("DepTime").isNotNull()).groupBy("DepTime").agg(_count("rows"))
    return times.select(
        "DepTime",
        dep_hour("DepTime").alias("dep_hour"),
        dep_minute("DepTime").alias("dep_minute"),
        "rows",
    )


def distinct_origins(flights: DataFrame) -> DataFrame:
    """One row: the exact number of distinct origins among training rows, and their row count."""
    return training_rows(flights).agg(
        F.count_distinct("Origin").alias("origins"), _count("training_rows")
    )


def top_ranked(grouped: DataFrame, k: int, order: list[Column], tie_cols: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` then ``tie_cols``, with a 1-based ``rank``."""
    ordering = [*order, *[F.col(c).asc() for c in tie_cols]]
    top = grouped.orderBy(*ordering).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))


def top_delayed_origins(flights: DataFrame, k: int = 10, min_flights: int = 100) -> DataFrame:
    """The ``k`` origins with the worst mean arrival delay among those with enough training flights."""
    per_origin = (
        training_rows(flights)
        .groupBy("Origin")
        .agg(_count(), F.avg(LABEL).alias("mean_arr_delay"))
        .where(F.col("flights") >= min_flights)
    )
    ranked = top_ranked(per_origin, k, [F.col("mean_arr_delay").desc()], ["Origin"])
    return ranked.select(F.col("rank").cast("int"), "Origin", "flights", "mean_arr_delay")


def route_delay_top_pairs(flights: DataFrame, k: int = 20, min_flights: int = 50) -> DataFrame:
    """The ``k`` routes with the worst mean arrival delay among routes with enough training flights."""
    per_route = (
        training_rows(flights)
        .where(F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(_count(), F.avg(LABEL).alias("mean_arr_delay"))
        .where(F.col("flights") >= min_flights)
    )
    ranked = top_ranked(per_route, k, [F.col("mean_arr_delay").desc()], ["Origin", "Dest"])
    return ranked.select(F.col("rank").cast("int"), "Origin", "Dest", "flights", "mean_arr_delay")


def carrier_month_delay_rollup(flights: DataFrame) -> DataFrame:
    """Arrival delay by carrier, year and month with carrier-year, carrier and overall subtotals."""
    rolled = (
        training_rows(flights)
        .rollup("UniqueCarrier", "Year", "Month")
        .agg(
            F.grouping_id().alias("_gid"),
            _count(),
            F.avg(LABEL).alias("mean_arr_delay"),
            F.max(LABEL).alias("max_arr_delay"),
        )
    )
    # grouping_id sets one bit per rolled-up column; level counts the grouped ones.
    level = F.lit(3) - F.bit_count(F.col("_gid"))
    return rolled.select(
        level.cast("int").alias("level"),
        "UniqueCarrier",
        "Year",
        "Month",
        "flights",
        "mean_arr_delay",
        "max_arr_delay",
    )


def carrier_origin_cube(flights: DataFrame) -> DataFrame:
    """Flight counts and mean arrival delay over carrier and origin with every subtotal."""
    cubed = (
        training_rows(flights)
        .cube("UniqueCarrier", "Origin")
        .agg(
            F.grouping("UniqueCarrier").alias("_gc"),
            F.grouping("Origin").alias("_go"),
            _count(),
            F.avg(LABEL).alias("mean_arr_delay"),
        )
    )
    return cubed.select(
        (F.col("_gc") == 0).alias("carrier_grouped"),
        (F.col("_go") == 0).alias("origin_grouped"),
        "UniqueCarrier",
        "Origin",
        "flights",
        "mean_arr_delay",
    )


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Each carrier's attributed arrival delay split into its five causes."""
    rows = flights.where(all_present(DELAY_CAUSES))
    sums = rows.groupBy("UniqueCarrier").agg(
        _count(), *[F.sum(F.col(c).cast("bigint")).alias(f"_{c}") for c in DELAY_CAUSES]
    )
    total = sum((F.col(f"_{c}") for c in DELAY_CAUSES[1:]), F.col(f"_{DELAY_CAUSES[0]}"))
    share_names = ("carrier_share", "weather_share", "nas_share", "security_share", "late_aircraft_share")
    with_total = sums.withColumn("total_minutes", total)
    return with_total.select(
        "UniqueCarrier",
        "flights",
        "total_minutes",
        *[
            F.try_divide(F.col(f"_{c}").cast("double"), F.when(F.col("total_minutes") != 0, F.col("total_minutes"))).alias(n)
            for c, n in zip(DELAY_CAUSES, share_names)
        ],
    )


def cancellation_rates_by_origin_month(flights: DataFrame) -> DataFrame:
    """Cancellation and diversion counts and rate per origin and month, over all rows."""
    grouped = flights.groupBy("Origin", "Year", "Month").agg(
        _count(),
        _count_if(F.col("Cancelled") == F.lit(True), "cancelled"),
        _count_if(F.col("Diverted") == F.lit(True), "diverted"),
        _count_if(F.col("Cancelled").isNull(), "unknown_flag"),
    )
    return grouped.withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))


def delay_by_weekday_hour(flights: DataFrame) -> DataFrame:
    """Mean arrival delay and late share by day of week and derived departure hour."""
    rows = training_rows(flights).withColumn("DepHour", dep_hour("DepTime"))
    return rows.groupBy("DayOfWeek", "DepHour").agg(
        _count(), F.avg(LABEL).alias("mean_arr_delay"), _late_share()
    )


def hourly_delay_profile_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier and derived departure hour over training rows: flights, mean
    arrival and departure delay, and the late share (arrival delay of 15 or more)."""
    rows = training_rows(flights).withColumn("DepHour", dep_hour("DepTime"))
    return rows.groupBy("UniqueCarrier", "DepHour").agg(
        _count(), F.avg(LABEL).alias("mean_arr_delay"), F.avg("DepDelay").alias("mean_dep_delay"), _late_share()
    )


def origin_spelling_variants(flights: DataFrame) -> DataFrame:
    """Origins whose code is spelled in several ways, by case or by spaces around it, with their rows.

    Every spelling counts as an airport of its own in the models.
    """
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spelled = training_rows(flights).groupBy("Origin").agg(F.count(F.lit(1)).alias("rows"))
    spelled = spelled.withColumn("airport", F.translate(F.trim("Origin"), lower, upper))
    airports = spelled.groupBy("airport").agg(F.sum("rows").alias("airport_rows"), F.count("Origin").alias("spellings"))
    return spelled.join(airports.where("spellings > 1"), "airport").select("airport", "Origin", "rows", "airport_rows")


#: Tail numbers that name no aircraft.
NO_AIRCRAFT = ("", "0", "000000", "UNKNOW")


def inbound_aircraft_delay(flights: DataFrame) -> DataFrame:
    """Training flights with the time and delay of their aircraft's last landing before, on the same day.

    Landings after midnight do not count. Landings and departures of one aircraft and
    day pass by in order of time, so no flight is paired with all others.
    """
    day = ("TailNum", "Year", "Month", "DayofMonth")
    known = ~F.col("TailNum").isin(*NO_AIRCRAFT)
    arrived = F.when(F.col("ArrTime").rlike("^[0-9]+$"), F.col("ArrTime")).try_cast("int")
    landing = F.struct(arrived.alias("at"), F.col("ArrDelay").alias("delay"))
    landings = flights.where(known & is_finite("ArrDelay") & (arrived > F.col("DepTime"))).select(
        *day, landing.alias("landing"), arrived.alias("at")
    ).distinct()
    kept = F.struct("Origin", "DepTime", "DepDelay", "TaxiOut", "ArrDelay")
    departures = training_rows(flights).select(*day, kept.alias("flight"), F.col("DepTime").alias("at"))
    passed = Window.partitionBy(*day).orderBy("at", F.col("flight").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    events = departures.where(known).unionByName(landings, allowMissingColumns=True).withColumn("last", F.max("landing").over(passed))
    served = events.where(F.col("flight").isNotNull()).select(*day, "flight", "last")
    rest = departures.where(~F.coalesce(known, F.lit(False))).select(*day, "flight")
    return served.unionByName(rest, allowMissingColumns=True).select(
        "Year", "Month", "DayofMonth", "TailNum", "flight.*", F.col("last.at").alias("inbound_arr_time"), F.col("last.delay").alias("inbound_arr_delay")
    )


def taxi_out_by_origin_hour(flights: DataFrame) -> DataFrame:
    """Mean and maximum taxi-out by origin and derived departure hour."""
    rows = training_rows(flights).withColumn("DepHour", dep_hour("DepTime"))
    return rows.groupBy("Origin", "DepHour").agg(
        _count(), F.avg("TaxiOut").alias("mean_taxi_out"), F.max("TaxiOut").alias("max_taxi_out")
    )


def approx_delay_quantiles_by_origin(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th-percentile arrival delay per origin, rank error at most n/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a hot origin costs no more memory than a small one.
    """
    q = F.percentile_approx(LABEL, [0.5, 0.9], accuracy)
    per = training_rows(flights).groupBy("Origin").agg(_count(), q.alias("_q"))
    return per.select("Origin", "flights", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_tails_by_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct tail numbers per carrier and year (HyperLogLog++)."""
    return flights.groupBy("UniqueCarrier", "Year").agg(
        _count(), F.approx_count_distinct("TailNum", rsd).alias("tails")
    )


def approx_distinct_origins_by_month(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct origins active per year and month (HyperLogLog++)."""
    return flights.groupBy("Year", "Month").agg(
        _count(), F.approx_count_distinct("Origin", rsd).alias("origins")
    )


def unseen_origins_in_scoring(flights: DataFrame, scoring: DataFrame) -> DataFrame:
    """Origins of usable new flights that no training row has, with their row counts.

    Both sides are aggregated to one row per origin before the anti join.
    """
    known = training_rows(flights).select("Origin").distinct()
    counts = usable(scoring).groupBy("Origin").agg(_count("rows"))
    return counts.join(known, "Origin", "left_anti")


# --- reference SQL (DuckDB dialect) ------------------------------------------

ORIGIN_DELAY_PROFILE_SQL = f"""
SELECT Origin, COUNT(*) AS flights, AVG(ArrDelay) AS mean_arr_delay, AVG(DepDelay) AS mean_dep_delay,
       AVG(TaxiOut) AS mean_taxi_out, AVG(CASE WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM ({TRAINING_ROWS_SQL}) GROUP BY Origin
"""

_NAIVE_METRICS_SELECT = """
COUNT(*) AS rows,
AVG((y - p) * (y - p)) AS mse,
SQRT(AVG((y - p) * (y - p))) AS rmse,
CASE WHEN SUM((y - m) * (y - m)) > 0 THEN 1 - SUM((y - p) * (y - p)) / SUM((y - m) * (y - m)) END AS r2,
AVG(ABS(y - p)) AS mae,
AVG((p - m) * (p - m)) AS explained_variance
"""

BASELINE_METRICS_BY_ORIGIN_SQL = f"""
SELECT Origin, {_NAIVE_METRICS_SELECT}
FROM (SELECT Origin, ArrDelay AS y, CAST(DepDelay AS DOUBLE) AS p,
             AVG(ArrDelay) OVER (PARTITION BY Origin) AS m
      FROM ({TRAINING_ROWS_SQL}))
GROUP BY Origin
"""

REGRESSION_METRICS_BASELINE_SQL = f"""
SELECT {_NAIVE_METRICS_SELECT}
FROM (SELECT ArrDelay AS y, CAST(DepDelay AS DOUBLE) AS p, AVG(ArrDelay) OVER () AS m
      FROM ({TRAINING_ROWS_SQL}))
"""

FILTER_LOSS_REPORT_SQL = f"""
SELECT Year, Month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE DepTime IS NULL) AS no_dep_time,
       COUNT(*) FILTER (WHERE DepDelay IS NULL) AS no_dep_delay,
       COUNT(*) FILTER (WHERE Origin IS NULL) AS no_origin,
       COUNT(*) FILTER (WHERE TaxiOut IS NULL) AS no_taxi_out,
       COUNT(*) FILTER (WHERE {USABLE_PREDICATE_SQL}) AS usable,
       COUNT(*) FILTER (WHERE {USABLE_PREDICATE_SQL} AND NOT coalesce(isfinite(ArrDelay), false)) AS no_label,
       COUNT(*) FILTER (WHERE {USABLE_PREDICATE_SQL} AND coalesce(isfinite(ArrDelay), false)) AS training,
       COUNT(*) FILTER (WHERE Cancelled) AS cancelled,
       COUNT(*) FILTER (WHERE Diverted) AS diverted
FROM flight_records GROUP BY Year, Month
"""

DUPLICATE_FLIGHT_ROWS_SQL = """
SELECT *, COUNT(*) AS copies FROM flight_records GROUP BY ALL HAVING COUNT(*) >= 2
"""

CLOCK_ANOMALIES_SQL = """
SELECT DepTime, kind, rows FROM (
  SELECT DepTime, COUNT(*) AS rows,
         CASE WHEN DepTime < 0 THEN 'negative' WHEN DepTime = 0 THEN 'zero'
              WHEN DepTime = 2400 THEN 'midnight' WHEN DepTime >= 10000 THEN 'too_long'
              WHEN DepTime > 2400 THEN 'past_midnight' WHEN DepTime % 100 > 59 THEN 'bad_minute' END AS kind
  FROM flight_records WHERE DepTime IS NOT NULL GROUP BY DepTime)
WHERE kind IS NOT NULL
"""

DEP_HOUR_MINUTE_SQL = f"""
SELECT DepTime, {DEP_HOUR_SQL} AS dep_hour, {DEP_MIN_SQL} AS dep_minute, COUNT(*) AS rows
FROM flight_records WHERE DepTime IS NOT NULL GROUP BY DepTime
"""

DISTINCT_ORIGINS_SQL = f"""
SELECT COUNT(DISTINCT Origin) AS origins, COUNT(*) AS training_rows FROM ({TRAINING_ROWS_SQL})
"""

TOP_DELAYED_ORIGINS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_arr_delay DESC, Origin) AS INTEGER) AS rank,
       Origin, flights, mean_arr_delay
FROM (SELECT Origin, COUNT(*) AS flights, AVG(ArrDelay) AS mean_arr_delay
      FROM ({TRAINING_ROWS_SQL}) GROUP BY Origin HAVING COUNT(*) >= 100)
QUALIFY rank <= 10
"""

ROUTE_DELAY_TOP_PAIRS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_arr_delay DESC, Origin, Dest) AS INTEGER) AS rank,
       Origin, Dest, flights, mean_arr_delay
FROM (SELECT Origin, Dest, COUNT(*) AS flights, AVG(ArrDelay) AS mean_arr_delay
      FROM ({TRAINING_ROWS_SQL}) WHERE Dest IS NOT NULL GROUP BY Origin, Dest HAVING COUNT(*) >= 50)
QUALIFY rank <= 20
"""

CARRIER_MONTH_DELAY_ROLLUP_SQL = f"""
SELECT CAST(3 - GROUPING(UniqueCarrier) - GROUPING(Year) - GROUPING(Month) AS INTEGER) AS level,
       UniqueCarrier, Year, Month, COUNT(*) AS flights, AVG(ArrDelay) AS mean_arr_delay,
       MAX(ArrDelay) AS max_arr_delay
FROM ({TRAINING_ROWS_SQL}) GROUP BY ROLLUP (UniqueCarrier, Year, Month)
"""

CARRIER_ORIGIN_CUBE_SQL = f"""
SELECT GROUPING(UniqueCarrier) = 0 AS carrier_grouped, GROUPING(Origin) = 0 AS origin_grouped,
       UniqueCarrier, Origin, COUNT(*) AS flights, AVG(ArrDelay) AS mean_arr_delay
FROM ({TRAINING_ROWS_SQL}) GROUP BY CUBE (UniqueCarrier, Origin)
"""

DELAY_CAUSE_SHARES_SQL = """
SELECT UniqueCarrier, flights, total AS total_minutes,
       c / NULLIF(total, 0) AS carrier_share, w / NULLIF(total, 0) AS weather_share,
       n / NULLIF(total, 0) AS nas_share, s / NULLIF(total, 0) AS security_share,
       l / NULLIF(total, 0) AS late_aircraft_share
FROM (SELECT UniqueCarrier, COUNT(*) AS flights,
             CAST(SUM(CarrierDelay) AS DOUBLE) AS c, CAST(SUM(WeatherDelay) AS DOUBLE) AS w,
             CAST(SUM(NASDelay) AS DOUBLE) AS n, CAST(SUM(SecurityDelay) AS DOUBLE) AS s,
             CAST(SUM(LateAircraftDelay) AS DOUBLE) AS l,
             CAST(SUM(CarrierDelay) + SUM(WeatherDelay) + SUM(NASDelay) + SUM(SecurityDelay)
                  + SUM(LateAircraftDelay) AS BIGINT) AS total
      FROM flight_records
      WHERE CarrierDelay IS NOT NULL AND WeatherDelay IS NOT NULL AND NASDelay IS NOT NULL
        AND SecurityDelay IS NOT NULL AND LateAircraftDelay IS NOT NULL
      GROUP BY UniqueCarrier)
"""

CANCELLATION_RATES_BY_ORIGIN_MONTH_SQL = """
SELECT Origin, Year, Month, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE Cancelled) AS cancelled,
       COUNT(*) FILTER (WHERE Diverted) AS diverted,
       COUNT(*) FILTER (WHERE Cancelled IS NULL) AS unknown_flag,
       COUNT(*) FILTER (WHERE Cancelled) / COUNT(*) AS cancel_rate
FROM flight_records GROUP BY Origin, Year, Month
"""

DELAY_BY_WEEKDAY_HOUR_SQL = f"""
SELECT DayOfWeek, {DEP_HOUR_SQL} AS DepHour, COUNT(*) AS flights, AVG(ArrDelay) AS mean_arr_delay,
       AVG(CASE WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM ({TRAINING_ROWS_SQL}) GROUP BY ALL
"""

TAXI_OUT_BY_ORIGIN_HOUR_SQL = f"""
SELECT Origin, {DEP_HOUR_SQL} AS DepHour, COUNT(*) AS flights, AVG(TaxiOut) AS mean_taxi_out,
       MAX(TaxiOut) AS max_taxi_out
FROM ({TRAINING_ROWS_SQL}) GROUP BY ALL
"""

UNSEEN_ORIGINS_IN_SCORING_SQL = f"""
SELECT Origin, COUNT(*) AS rows FROM scoring_flights s
WHERE {USABLE_PREDICATE_SQL}
  AND NOT EXISTS (SELECT 1 FROM ({TRAINING_ROWS_SQL}) t WHERE t.Origin = s.Origin)
GROUP BY Origin
"""

HOURLY_DELAY_PROFILE_BY_CARRIER_SQL = f"""
SELECT UniqueCarrier, {DEP_HOUR_SQL} AS DepHour, COUNT(*) AS flights, AVG(ArrDelay) AS mean_arr_delay,
       AVG(DepDelay) AS mean_dep_delay, AVG(CASE WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM ({TRAINING_ROWS_SQL}) GROUP BY ALL
"""

ORIGIN_SPELLING_VARIANTS_SQL = f"""
SELECT airport, Origin, rows, airport_rows FROM (
  SELECT Origin, COUNT(*) AS rows, SUM(COUNT(*)) OVER (PARTITION BY airport) AS airport_rows,
         COUNT(*) OVER (PARTITION BY airport) AS spellings, airport
  FROM (SELECT *, translate(trim(Origin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS airport
        FROM ({TRAINING_ROWS_SQL}))
  GROUP BY airport, Origin)
WHERE spellings > 1
"""

INBOUND_AIRCRAFT_DELAY_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS id FROM ({TRAINING_ROWS_SQL})),
l AS (SELECT TailNum, Year, Month, DayofMonth, ArrDelay, TRY_CAST(ArrTime AS INTEGER) AS at FROM flight_records
      WHERE isfinite(ArrDelay) AND regexp_full_match(ArrTime, '[0-9]+') AND TRY_CAST(ArrTime AS INTEGER) > DepTime
        AND TailNum NOT IN ('', '0', '000000', 'UNKNOW')),
best AS (SELECT t.id, MAX({{'at': l.at, 'delay': l.ArrDelay}}) AS m
         FROM t JOIN l USING (TailNum, Year, Month, DayofMonth) WHERE l.at <= t.DepTime GROUP BY t.id)
SELECT Year, Month, DayofMonth, TailNum, Origin, DepTime, DepDelay, TaxiOut, ArrDelay,
       m.at AS inbound_arr_time, m.delay AS inbound_arr_delay
FROM t LEFT JOIN best USING (id)
"""
