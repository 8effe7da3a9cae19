"""Trip reports over metered taxi trips.

Trip times are local wall-clock values stored as ``timestamp_ntz``; period
bounds are written as ``timestamp_ntz`` literals so no session time zone is
applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import stored

# The month a trip file covers: [PERIOD_START, PERIOD_END) in local time.
PERIOD_START = "2023-01-01 00:00:00"
PERIOD_END = "2023-02-01 00:00:00"


def _ntz(text: str):
    return F.lit(text).cast("timestamp_ntz")


def trips_by_passengers(trips: DataFrame) -> DataFrame:
    """Trips per passenger count, most first; the null count is a group."""
    return (
        trips.groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("n_trips"))
        .orderBy(F.desc("n_trips"), F.asc_nulls_first("passenger_count"))
    )


TRIPS_BY_PASSENGERS_DUCKDB = """
SELECT passenger_count, count(*) AS n_trips
FROM taxi_trips
GROUP BY passenger_count
ORDER BY n_trips DESC, passenger_count NULLS FIRST
"""


def trips_with_passengers(
    trips: DataFrame, passengers: float = 1, n: int = 10, order_by: list[str] | None = None
) -> DataFrame:
    """Up to ``n`` trips carrying exactly ``passengers`` passengers, all columns.

    Any ``n`` matching trips by default (the scan stops early); ordered by
    ``order_by`` when given, as a top-n rather than a full sort.
    """
    matching = trips.where(F.col("passenger_count") == passengers)
    if order_by:
        matching = matching.orderBy(*order_by)
    return matching.limit(n)


def fare_by_passengers(trips: DataFrame, digits: int | None = None) -> DataFrame:
    """Mean fare and trip count per passenger count, null group kept; unrounded by default."""
    avg = F.avg("fare_amount")
    if digits is not None:
        avg = F.round(avg, digits)
    return trips.groupBy("passenger_count").agg(
        avg.alias("avg_fare"), F.count(F.lit(1)).alias("n_trips")
    )


FARE_BY_PASSENGERS_DUCKDB = """
SELECT passenger_count, avg(fare_amount) AS avg_fare, count(*) AS n_trips
FROM taxi_trips
GROUP BY passenger_count
"""


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and fares per calendar day of pickup, days outside the month included."""
    return (
        trips.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("fare_amount").alias("total_fare"),
        )
        .withColumn("avg_fare", F.col("total_fare") / F.col("n_trips"))
    )


DAILY_TRIP_COUNTS_DUCKDB = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       sum(fare_amount) AS total_fare, sum(fare_amount) / count(*) AS avg_fare
FROM taxi_trips
GROUP BY 1
"""


def trips_outside_period(
    trips: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Trip rows whose times cannot belong to the period, with the first reason that applies."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    reason = (
        F.when(pickup < _ntz(start), "before_period")
        .when(pickup >= _ntz(end), "after_period")
        .when(dropoff < pickup, "dropoff_before_pickup")
    )
    return trips.withColumn("reason", reason).where(F.col("reason").isNotNull())


TRIPS_OUTSIDE_PERIOD_DUCKDB = """
SELECT * FROM (
  SELECT *, CASE WHEN pickup_datetime < TIMESTAMP '2023-01-01 00:00:00' THEN 'before_period'
                 WHEN pickup_datetime >= TIMESTAMP '2023-02-01 00:00:00' THEN 'after_period'
                 WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
            END AS reason
  FROM taxi_trips
) WHERE reason IS NOT NULL
"""


def trips_by_pickup_zone(trips: DataFrame) -> DataFrame:
    """Trips, passengers and mean fare per pickup zone."""
    return trips.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0.0)).alias("n_passengers"),
        F.avg("fare_amount").alias("avg_fare"),
    )


TRIPS_BY_PICKUP_ZONE_DUCKDB = """
SELECT pu_location_id, count(*) AS n_trips,
       coalesce(sum(passenger_count), 0.0) AS n_passengers, avg(fare_amount) AS avg_fare
FROM taxi_trips
GROUP BY pu_location_id
"""


TRIP_COUNT_DUCKDB = "SELECT count(*) AS n_rows FROM taxi_trips"


def trips_by_pickup_hour(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per weekday (1 Monday to 7 Sunday) and hour of pickup, local wall-clock time."""
    pickup = F.col("pickup_datetime")
    return trips.groupBy(
        (F.weekday(pickup) + 1).alias("weekday"), F.hour(pickup).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.avg("fare_amount").alias("avg_fare"))


TRIPS_BY_PICKUP_HOUR_DUCKDB = """
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS n_trips, avg(fare_amount) AS avg_fare
FROM taxi_trips
GROUP BY 1, 2
"""


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Trip count and approximate fare percentiles (50, 90, 99) per passenger count.

    ``percentile_approx`` merges per-partition sketches, so a passenger count
    holding most trips is summarised on the map side.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        trips.groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
        .select(
            "passenger_count",
            "n_trips",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def fare_outliers(
    trips: DataFrame,
    factor: float = 20.0,
    accuracy: int = 10000,
) -> DataFrame:
    """Trips with a negative fare (refunds) or a fare over ``factor`` times their rate code's median.

    Returns every such trip, all columns, with ``median_fare`` of its rate
    code (null rate codes form their own group) and a ``reason``:
    ``negative_fare`` or ``extreme_fare``.  Medians come from positive fares
    via ``percentile_approx``, so a handful of wild fares cannot move them.

    The per-rate-code table holds one row per code while one code holds most
    trips, so the join should not shuffle trips by rate code: the medians are
    stored first, and Spark broadcasts them because it knows how small they are.
    """
    medians = (
        trips.where(F.col("fare_amount") > 0)
        .groupBy(F.col("ratecode_id").alias("median_ratecode_id"))
        .agg(F.percentile_approx("fare_amount", 0.5, accuracy).alias("median_fare"))
    )
    fare = F.col("fare_amount")
    reason = F.when(fare < 0, "negative_fare").when(
        fare > F.lit(factor) * F.col("median_fare"), "extreme_fare"
    )
    medians = stored(medians, "median-fares")
    joined = trips.join(medians, trips["ratecode_id"].eqNullSafe(medians["median_ratecode_id"]), "left")
    return (
        joined.drop("median_ratecode_id")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


# Everything that is added up to the total charged.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def trip_charge_audit(trips: DataFrame) -> DataFrame:
    """Trips whose total is not the sum of their charges, with that sum and the difference in whole cents.

    A missing charge counts as 0.  Differences up to half a cent are noise of
    the number format.
    """
    charges = sum((F.coalesce(c, F.lit(0.0)) for c in CHARGES[1:]), F.coalesce(CHARGES[0], F.lit(0.0)))
    difference = F.col("total_amount") - charges
    return trips.where(F.abs(difference) > 0.005).withColumns(
        {"charges_sum": F.round(charges, 2), "difference": F.round(difference, 2)}
    )


TRIP_CHARGE_AUDIT_DUCKDB = f"""
WITH t AS (SELECT *, {" + ".join(f"coalesce({c}, 0)" for c in CHARGES)} AS charges FROM taxi_trips)
SELECT * EXCLUDE (charges), round(charges, 2) AS charges_sum, round(total_amount - charges, 2) AS difference
FROM t WHERE abs(total_amount - charges) > 0.005
"""


# Trips equal in these could be one ride recorded more than once.
SAME_RIDE = ("vendor_id", "pu_location_id", "do_location_id", "total_amount")


def trip_duplicates(trips: DataFrame) -> DataFrame:
    """Rides that look billed more than once, with the amount charged too much.

    Trips of one vendor between the same zones with the same positive total
    belong together when they overlap in time, directly or through others, or
    start in the same second.  Trips that end before they start are left out.
    """
    in_order = Window.partitionBy(*SAME_RIDE).orderBy("pickup_datetime", "dropoff_datetime")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    pickup = F.col("pickup_datetime")
    follows = (pickup < F.max("dropoff_datetime").over(earlier)) | (pickup == F.lag(pickup).over(in_order))
    return (
        trips.where((F.col("total_amount") > 0) & (F.col("dropoff_datetime") >= pickup))
        .select(*SAME_RIDE, "pickup_datetime", "dropoff_datetime")
        .withColumn("new_ride", F.when(follows, 0).otherwise(1))
        .withColumn("ride", F.sum("new_ride").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*SAME_RIDE, "ride")
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("dropoff_datetime").alias("last_dropoff"),
            F.count(F.lit(1)).alias("n_trips"),
        )
        .where(F.col("n_trips") > 1)
        .withColumn("overcharged", F.round((F.col("n_trips") - 1) * F.col("total_amount"), 2))
        .drop("ride")
    )


TRIP_DUPLICATES_DUCKDB = """
WITH t AS (
  SELECT *, row_number() OVER (ORDER BY pickup_datetime, dropoff_datetime) AS i
  FROM taxi_trips WHERE total_amount > 0 AND dropoff_datetime >= pickup_datetime
), starts AS (
  SELECT *, NOT EXISTS (
    SELECT 1 FROM t e
    WHERE e.vendor_id = t.vendor_id AND e.pu_location_id = t.pu_location_id
      AND e.do_location_id = t.do_location_id AND e.total_amount = t.total_amount AND e.i < t.i
      AND (e.dropoff_datetime > t.pickup_datetime OR e.pickup_datetime = t.pickup_datetime)
  ) AS is_new
  FROM t
), rides AS (
  SELECT *, count(*) FILTER (is_new) OVER (
    PARTITION BY vendor_id, pu_location_id, do_location_id, total_amount ORDER BY i) AS ride
  FROM starts
)
SELECT vendor_id, pu_location_id, do_location_id, total_amount, min(pickup_datetime) AS first_pickup,
       max(dropoff_datetime) AS last_dropoff, count(*) AS n_trips,
       round((count(*) - 1) * total_amount, 2) AS overcharged
FROM rides GROUP BY vendor_id, pu_location_id, do_location_id, total_amount, ride HAVING count(*) > 1
"""


def _minute_from(column: str):
    """The first start of a minute at or after a local time."""
    return F.expr(
        f"{column} - make_dt_interval(0, 0, 0, extract(SECOND FROM {column}))"
        f" + make_dt_interval(0, 0, if(extract(SECOND FROM {column}) > 0, 1, 0), 0)"
    )


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Trips on the road per pickup zone at every minute at which their number changes.

    A trip is under way from its pickup up to, but excluding, its drop-off.
    Between two rows of a zone the number stays the same; ``is_peak`` marks its
    highest.  Trips become one step up and one step down, which are added up
    per minute before they are put in order, so a busy zone has no more rows to
    order than it has minutes.
    """
    begin, end = _minute_from("pickup_datetime"), _minute_from("dropoff_datetime")
    steps = (
        trips.select("pu_location_id", begin.alias("begin"), end.alias("end"))
        .where("begin < end")
        .select("pu_location_id", F.expr("stack(2, begin, 1L, end, -1L) AS (minute, step)"))
        .groupBy("pu_location_id", "minute")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    zone = Window.partitionBy("pu_location_id")
    running = steps.withColumn("n_trips", F.sum("step").over(zone.orderBy("minute")))
    return running.select(
        "pu_location_id", "minute", "n_trips", (F.col("n_trips") == F.max("n_trips").over(zone)).alias("is_peak")
    )


TRIPS_UNDER_WAY_DUCKDB = """
WITH spans AS (
    SELECT
        pu_location_id,
        date_trunc('minute', pickup_datetime + INTERVAL '59.999999' SECOND) AS first_minute,
        date_trunc('minute', dropoff_datetime + INTERVAL '59.999999' SECOND) AS end_minute
    FROM taxi_trips
),
steps AS (
    SELECT pu_location_id, first_minute AS minute, 1 AS step FROM spans WHERE first_minute < end_minute
    UNION ALL
    SELECT pu_location_id, end_minute, -1 FROM spans WHERE first_minute < end_minute
),
changes AS (
    SELECT pu_location_id, minute, sum(step) AS step FROM steps GROUP BY ALL HAVING sum(step) <> 0
),
running AS (
    SELECT pu_location_id, minute,
        (sum(step) OVER (PARTITION BY pu_location_id ORDER BY minute))::BIGINT AS n_trips
    FROM changes
)
SELECT *, n_trips = max(n_trips) OVER (PARTITION BY pu_location_id) AS is_peak FROM running
"""


def settle_trip_month(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The month's totals per vendor, pickup day and payment type, and the trips set aside.

    Repeated rows are one trip.  Trips outside the month, or ending before they
    begin, are set aside with their ``reason``.  Amounts are rounded to
    cents, half away from zero, so all sums are exact.
    """
    once = trips.distinct()
    reason = (
        F.when(F.col("pickup_datetime") < _ntz(PERIOD_START), "before_period")
        .when(F.col("pickup_datetime") >= _ntz(PERIOD_END), "after_period")
        .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), "dropoff_before_pickup")
    )
    judged = stored(once.withColumn("reason", reason), "judged-trips")

    def total(column: str, name: str, only=None):
        cents = F.round(F.col(column).cast("decimal(18,6)"), 2)
        cents = cents if only is None else F.when(only, cents).otherwise(0)
        return F.sum(cents).cast("decimal(18,2)").alias(name)

    refund = F.col("total_amount") < 0
    settled = (
        judged.where("reason is null")
        .groupBy("vendor_id", F.to_date("pickup_datetime").alias("pickup_date"), "payment_type")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(refund).alias("n_refunds"),
            total("fare_amount", "fares"),
            total("tip_amount", "tips"),
            total("tolls_amount", "tolls"),
            total("total_amount", "charged"),
            total("total_amount", "refunded", refund),
        )
    )
    return settled, judged.where("reason is not null")


SETTLE_TRIP_MONTH_DUCKDB = """
WITH once AS (SELECT DISTINCT * FROM taxi_trips),
cents AS (
    SELECT *,
        round(fare_amount::DECIMAL(18,6), 2) AS fare, round(tip_amount::DECIMAL(18,6), 2) AS tip,
        round(tolls_amount::DECIMAL(18,6), 2) AS toll, round(total_amount::DECIMAL(18,6), 2) AS total
    FROM once
    WHERE pickup_datetime >= '2023-01-01' AND pickup_datetime < '2023-02-01' AND dropoff_datetime >= pickup_datetime
)
SELECT vendor_id, pickup_datetime::DATE AS pickup_date, payment_type,
    count(*) AS n_trips, count(*) FILTER (total_amount < 0) AS n_refunds,
    sum(fare)::DECIMAL(18,2) AS fares, sum(tip)::DECIMAL(18,2) AS tips, sum(toll)::DECIMAL(18,2) AS tolls,
    sum(total)::DECIMAL(18,2) AS charged,
    coalesce(sum(total) FILTER (total_amount < 0), 0)::DECIMAL(18,2) AS refunded
FROM cents
GROUP BY ALL
"""
