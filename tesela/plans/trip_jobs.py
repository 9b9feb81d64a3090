"""Trip cleaning and the trip reports as Spark jobs.

Cleaning keeps raw trips whose pickup text is present and whose distance and
total are both positive, derives zone-free timestamps, the pickup hour and the
``year``/``month`` partition keys. Every report is a grouped aggregate over
the cleaned rows; the filters sit directly above the Parquet scan so they are
pushed down, and only the columns a report uses are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesela.functions.trips import (
    epoch_seconds_prefix,
    exact_sum,
    mean2,
    sum2,
    minutes_between,
    month_key,
    parse_trip_time,
    round2,
    year_key,
)
from tesela.operators.relational import share_of_total, share_within, top_k, top_n_per_group
from tesela.sources.tables import read_table, table_path
from tesela.sources.trips import RAW_NAMES, read_trips_positional

# Reasons a raw row is rejected, in the order they are checked.
REJECT_RULES = ["missing_pickup", "nonpositive_distance", "nonpositive_total"]


def keep_condition() -> Column:
    """The cleaning filter on raw columns: pickup present, distance and total > 0."""
    return (
        F.col("tpep_pickup_datetime").isNotNull()
        & (F.col("trip_distance") > 0)
        & (F.col("total_amount") > 0)
    )


def reject_reason() -> Column:
    """The first cleaning rule a raw row fails, or NULL when it is kept."""
    return (
        F.when(F.col("tpep_pickup_datetime").isNull(), F.lit("missing_pickup"))
        .when(F.coalesce(F.col("trip_distance") <= 0, F.lit(True)), F.lit("nonpositive_distance"))
        .when(F.coalesce(F.col("total_amount") <= 0, F.lit(True)), F.lit("nonpositive_total"))
    )


def derive_clean(raw: DataFrame, time_parser=epoch_seconds_prefix, extra: list[str] | None = None) -> DataFrame:
    """Project kept raw rows into the cleaned trip schema (no filtering)."""
    extra = extra or []
    pickup = time_parser(F.col("tpep_pickup_datetime"))
    timed = raw.select(
        F.col("vendorid").alias("vendor_id"),
        pickup.alias("pickup_ts"),
        time_parser(F.col("tpep_dropoff_datetime")).alias("dropoff_ts"),
        "passenger_count",
        "trip_distance",
        "payment_type",
        "total_amount",
        *extra,
    )
    return timed.select(
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        "passenger_count",
        "trip_distance",
        "payment_type",
        "total_amount",
        F.hour("pickup_ts").alias("pickup_hour"),
        year_key("pickup_ts").alias("year"),
        month_key("pickup_ts").alias("month"),
        *extra,
    )


def clean_trips(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cleaned trips by the ten-digit rule; unparseable pickups are kept with
    NULL times, as the original job kept them."""
    return derive_clean(raw.where(keep_condition()), epoch_seconds_prefix, extra)


def clean_trips_exact(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cleaned trips with times parsed by their real unit or ISO form.

    Rows whose pickup cannot be parsed are dropped.
    """
    cleaned = derive_clean(raw.where(keep_condition()), parse_trip_time, extra)
    return cleaned.where(F.col("pickup_ts").isNotNull())


# ---------------------------------------------------------------------------
# The five classic reports, each over a cleaned trip table


def summary_report(trips: DataFrame) -> DataFrame:
    """One row: trip count, mean distance, mean total and revenue."""
    return trips.agg(
        F.count(F.lit(1)).alias("trips"),
        mean2("trip_distance").alias("avg_distance"),
        mean2("total_amount").alias("avg_amount"),
        sum2("total_amount").alias("revenue"),
    )


def by_hour_report(trips: DataFrame) -> DataFrame:
    """Trips and mean total per pickup hour, busiest first, NULL hour last."""
    grouped = trips.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), mean2("total_amount").alias("avg_amount")
    )
    return grouped.orderBy(F.desc("trips"), F.asc_nulls_last("pickup_hour"))


def payment_share_report(trips: DataFrame) -> DataFrame:
    """Trips per payment code with its percent of all trips, most used first."""
    counts = trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return share_of_total(counts).orderBy(F.desc("trips"), F.asc_nulls_last("payment_type"))


def dearest_first() -> list[Column]:
    """Order of trips by unrounded total, ties by their other columns."""
    return [
        F.desc("total_amount"),
        F.asc_nulls_last("pickup_ts"),
        F.asc_nulls_last("dropoff_ts"),
        F.asc_nulls_last("passenger_count"),
        F.asc_nulls_last("trip_distance"),
    ]


def most_expensive_report(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dearest trips by unrounded total, shown rounded."""
    return top_k(trips, dearest_first(), k).select(
        "pickup_ts",
        "dropoff_ts",
        "passenger_count",
        round2("trip_distance").alias("distance_miles"),
        round2("total_amount").alias("total_usd"),
    )


def year_hourly_avg_report(trips: DataFrame, year: str = "2026") -> DataFrame:
    """Unrounded mean total per pickup hour for one year's partitions."""
    return (
        trips.where(F.col("year") == F.lit(year))
        .groupBy("pickup_hour")
        .agg(F.avg("total_amount").alias("avg_amount"))
    )


# ---------------------------------------------------------------------------
# Further reports


def monthly_summary_report(trips: DataFrame) -> DataFrame:
    """Trips, mean distance, mean total and revenue per pickup year and month."""
    return trips.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        mean2("trip_distance").alias("avg_distance"),
        mean2("total_amount").alias("avg_amount"),
        sum2("total_amount").alias("revenue"),
    )


def by_hour_per_month_report(trips: DataFrame) -> DataFrame:
    """Trips and mean total per pickup hour within each year and month."""
    return trips.groupBy("year", "month", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), mean2("total_amount").alias("avg_amount")
    )


def payment_share_by_month_report(trips: DataFrame) -> DataFrame:
    """Each payment code's share of its year and month's trips."""
    counts = trips.groupBy("year", "month", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return share_within(counts, ["year", "month"])


def top_k_per_month_report(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-total trips of each year and month, ranked.

    Ties on total fall to the earlier pickup, then the lower pickup zone, so
    ranks are reproducible.
    """
    ranked = top_n_per_group(
        trips,
        ["year", "month"],
        [F.desc("total_amount"), F.asc_nulls_last("pickup_ts"), F.asc_nulls_last("pulocationid")],
        k,
    )
    return ranked.select(
        "year", "month", F.col("rank").cast("int"), "pickup_ts", "pulocationid", "total_amount"
    )


def _zone_lookup(zones: DataFrame, prefix: str = "") -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"{prefix}location_id"),
        F.col("borough").alias(f"{prefix}borough"),
        F.col("zone").alias(f"{prefix}zone"),
    )


def by_pickup_zone_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup zone, with zone names.

    Aggregation happens first, so the lookup joins one row per zone; the
    hot zone is absorbed by partial aggregation.
    """
    per_zone = trips.groupBy(F.col("pulocationid").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        sum2("total_amount").alias("revenue"),
        mean2("trip_distance").alias("avg_distance"),
    )
    return per_zone.join(_zone_lookup(zones), "location_id", "left").select(
        "location_id", "borough", "zone", "trips", "revenue", "avg_distance"
    )


def top_routes_report(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup-to-drop-off zone pairs with zone names and mean total."""
    routes = trips.groupBy(
        F.col("pulocationid").alias("pu_location_id"), F.col("dolocationid").alias("do_location_id")
    ).agg(F.count(F.lit(1)).alias("trips"), mean2("total_amount").alias("avg_amount"))
    top = top_k(
        routes,
        [F.desc("trips"), F.asc_nulls_last("pu_location_id"), F.asc_nulls_last("do_location_id")],
        k,
    )
    pu = zones.select(F.col("location_id").alias("pu_location_id"), F.col("zone").alias("pu_zone"))
    do = zones.select(F.col("location_id").alias("do_location_id"), F.col("zone").alias("do_zone"))
    named = top.join(pu, "pu_location_id", "left").join(do, "do_location_id", "left")
    return named.select("pu_location_id", "do_location_id", "pu_zone", "do_zone", "trips", "avg_amount")


def borough_hourly_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean total per pickup borough and hour.

    Trips are first aggregated per (zone, hour) as sums and counts, so the
    zone lookup joins the small aggregate instead of every trip.
    """
    per_zone = trips.groupBy("pulocationid", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("total_amount").alias("s")
    )
    lookup = zones.select(F.col("location_id").alias("pulocationid"), "borough")
    named = per_zone.join(lookup, "pulocationid", "left")
    return named.groupBy("borough", "pickup_hour").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.round(F.sum("s") / F.sum("n"), 2).cast("double").alias("avg_amount"),
    )


def duration_by_hour_report(trips: DataFrame) -> DataFrame:
    """Mean trip minutes per pickup hour over trips lasting more than 0 and at most 180 minutes."""
    minutes = minutes_between("pickup_ts", "dropoff_ts")
    plausible = trips.where(
        F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull() & (minutes > 0) & (minutes <= 180)
    )
    return plausible.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), round2(F.avg(minutes)).alias("avg_minutes")
    )


def daily_revenue_report(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date."""
    return trips.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), sum2("total_amount").alias("revenue")
    )


def rolling_7day_revenue_report(trips: DataFrame) -> DataFrame:
    """Trailing seven-day trips and revenue for every date with trips.

    Daily totals are computed first; each day then contributes to itself and
    the six following dates, and a regrouping adds the contributions, so no
    single-partition window is needed.
    """
    daily = (
        trips.where(F.col("pickup_ts").isNotNull())
        .groupBy(F.to_date("pickup_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("total_amount").alias("s"))
    )
    offsets = daily.select("day", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("offset"), "n", "s")
    spread_days = offsets.select(F.date_add("day", F.col("offset")).alias("pickup_date"), "n", "s")
    rolled = spread_days.groupBy("pickup_date").agg(
        F.sum("n").cast("bigint").alias("trips_7d"), F.round(F.sum("s"), 2).cast("double").alias("revenue_7d")
    )
    days = daily.select(F.col("day").alias("pickup_date"))
    return rolled.join(days, "pickup_date", "left_semi")


def outside_span_report(trips: DataFrame, first: str = "2025-10", last: str = "2026-03") -> DataFrame:
    """Trips per year and month outside the reporting span, with first and last pickup."""
    ym = F.concat_ws("-", "year", "month")
    outside = trips.where(F.col("pickup_ts").isNotNull() & ((ym < F.lit(first)) | (ym > F.lit(last))))
    return outside.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
    )


def speed_outliers_report(trips: DataFrame, limit_mph: float = 100.0) -> DataFrame:
    """Trips whose average speed exceeds ``limit_mph``."""
    hours = F.timestamp_diff("MICROSECOND", "pickup_ts", "dropoff_ts").cast("double") / F.lit(3_600_000_000.0)
    timed = trips.where(
        F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull() & (F.col("dropoff_ts") > F.col("pickup_ts"))
    ).select("pickup_ts", "dropoff_ts", "trip_distance", "total_amount", (F.col("trip_distance") / hours).alias("mph"))
    return timed.where(F.col("mph") > F.lit(limit_mph))


def vendor_summary_report(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per meter vendor."""
    return trips.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        sum2("total_amount").alias("revenue"),
        mean2("trip_distance").alias("avg_distance"),
    )


def passenger_distribution_report(trips: DataFrame) -> DataFrame:
    """Trips and their percent of all trips per passenger count."""
    counts = trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return share_of_total(counts)


def tip_rate_by_hour_report(trips: DataFrame) -> DataFrame:
    """Mean tip as a percent of fare for card trips with a fare, per pickup hour."""
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    tip_pct = F.col("tip_amount") * F.lit(100.0) / F.col("fare_amount")
    return card.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), round2(F.avg(tip_pct)).alias("avg_tip_pct")
    )


def weekday_hour_report(trips: DataFrame) -> DataFrame:
    """Trip counts by ISO weekday (1 Monday) and pickup hour."""
    timed = trips.where(F.col("pickup_ts").isNotNull())
    iso_weekday = ((F.dayofweek("pickup_ts") + 5) % 7 + 1).cast("int")
    return timed.groupBy(iso_weekday.alias("weekday"), "pickup_hour").agg(F.count(F.lit(1)).alias("trips"))


def approx_percentiles_by_hour_report(trips: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the total per pickup hour."""
    pct = F.percentile_approx("total_amount", [0.5, 0.9], 10000)
    return trips.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"), pct.alias("p")).select(
        "pickup_hour", "trips", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90")
    )


def median_by_hour_report(trips: DataFrame) -> DataFrame:
    """Exact median total and distance per pickup hour.

    Equal values are counted before the shuffle and the middle is found from
    running counts over sorted values, which can spill to disk.
    """
    measures = F.explode(
        F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in ("total_amount", "trip_distance")])
    )
    counts = (
        trips.select("pickup_hour", measures.alias("m"))
        .groupBy("pickup_hour", "m.measure", "m.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = Window.partitionBy("pickup_hour", "measure", F.isnull("value"))
    ranked = counts.withColumn("upto", F.sum("n").over(known.orderBy("value"))).withColumn("of", F.sum("n").over(known))

    def median(measure: str) -> Column:
        def value_at(rank: Column) -> Column:
            found = (F.col("measure") == measure) & (F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank)
            return F.max(F.when(found, F.col("value")))

        return (value_at(F.floor((F.col("of") + 1) / 2)) + value_at(F.floor(F.col("of") / 2) + 1)) / 2

    return ranked.groupBy("pickup_hour").agg(
        F.sum(F.when(F.col("measure") == "total_amount", F.col("n"))).alias("trips"),
        median("total_amount").alias("median_amount"),
        median("trip_distance").alias("median_distance"),
    )


def fleet_in_use_report(trips: DataFrame) -> DataFrame:
    """Taxis under way at once, at most, and seconds driven in each clock hour.

    Counts trips of more than 0 and at most 180 minutes. Each is cut at the full
    hours and leaves one start and one end per hour; these are added up per
    second, so an hour never has more than 3601 rows to run through.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start, end = (F.timestamp_diff("SECOND", epoch, F.col(c)) for c in ("pickup_ts", "dropoff_ts"))
    spans = trips.select(start.alias("start"), end.alias("end")).where("end > start AND end - start <= 180 * 60")
    hours = F.sequence(F.expr("start - pmod(start, 3600)"), F.expr("end - 1 - pmod(end - 1, 3600)"), F.lit(3600).cast("long"))
    edges = F.array(
        F.struct(F.greatest("start", "hour").alias("second"), F.lit(1).alias("step")),
        F.struct(F.least("end", F.col("hour") + 3600).alias("second"), F.lit(-1).alias("step")),
    )
    steps = (
        spans.select("start", "end", F.explode(hours).alias("hour"))
        .select("hour", F.explode(edges).alias("edge"))
        .groupBy("hour", "edge.second")
        .agg(F.sum("edge.step").alias("step"))
    )
    running = F.sum("step").over(Window.partitionBy("hour").orderBy("second"))
    hour_start = F.timestamp_add("SECOND", F.col("hour"), epoch)
    return (
        steps.withColumn("under_way", running)
        .groupBy("hour")
        .agg(F.max("under_way").alias("peak_trips"), (-F.sum(F.col("step") * (F.col("second") - F.col("hour")))).alias("busy_seconds"))
        .select(hour_start.alias("hour_start"), "peak_trips", "busy_seconds")
    )


def shareable_rides_report(raw: DataFrame, wait: int = 300) -> DataFrame:
    """Trips per route, and how many pairs of them could have shared a taxi.

    A trip sent twice counts once. Trips of one or two passengers can share if
    they leave on the same route at most ``wait`` seconds apart, each with one
    other. Along a route, trips whose neighbours are that close form a chain, in
    which neighbours pair up until at most one is left. Trips are first counted
    per second, so a busy route has no more rows to run through than seconds.
    """
    route = ["pu_location_id", "do_location_id"]
    trips = clean_trips(dedup_raw(raw), extra=["pulocationid", "dolocationid"]).where("pickup_ts IS NOT NULL AND passenger_count IN (1, 2)")
    seconds = trips.groupBy(F.col("pulocationid").alias(route[0]), F.col("dolocationid").alias(route[1]), "pickup_ts").agg(F.count(F.lit(1)).alias("trips"))
    along = Window.partitionBy(*route).orderBy("pickup_ts")
    apart = F.timestamp_diff("SECOND", F.lag("pickup_ts").over(along), F.col("pickup_ts"))
    chains = seconds.withColumn("starts", (apart > wait).cast("int")).withColumn("chain", F.coalesce(F.sum("starts").over(along), F.lit(0)))
    sizes = chains.groupBy(*route, "chain").agg(F.sum("trips").alias("trips"))
    return sizes.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))


# ---------------------------------------------------------------------------
# Raw-row checks


def fare_component_check(raw: DataFrame) -> DataFrame:
    """Raw trips whose total differs from the sum of its fare components."""
    parts = [
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
    ]
    component_sum = round2(sum((F.coalesce(F.col(p), F.lit(0.0)) for p in parts[1:]), F.coalesce(F.col(parts[0]), F.lit(0.0))))
    checked = raw.where(F.col("total_amount").isNotNull()).select(
        "vendorid", "tpep_pickup_datetime", "total_amount", component_sum.alias("component_sum")
    )
    with_diff = checked.withColumn("diff", round2(F.col("total_amount") - F.col("component_sum")))
    return with_diff.where(F.col("diff") != 0)


def dedup_raw(raw: DataFrame) -> DataFrame:
    """One copy of each distinct raw row (all 18 columns, NULL equal to NULL)."""
    return raw.select(*RAW_NAMES).distinct()


def quality_report(raw: DataFrame) -> DataFrame:
    """Rows failing each cleaning rule, repeated rows and rows kept.

    Each rule is counted independently in a single pass over the raw rows;
    the repeat count comes from one grouping on all columns.
    """
    head = F.substring("tpep_pickup_datetime", 1, 10)
    counts = raw.agg(
        F.count_if(F.col("tpep_pickup_datetime").isNull()).alias("missing_pickup"),
        F.count_if(
            F.col("tpep_pickup_datetime").isNotNull() & ~F.regexp_like(head, F.lit(r"^[0-9]+$"))
        ).alias("unparseable_pickup"),
        F.count_if(F.coalesce(F.col("trip_distance") <= 0, F.lit(True))).alias("nonpositive_distance"),
        F.count_if(F.coalesce(F.col("total_amount") <= 0, F.lit(True))).alias("nonpositive_total"),
        F.count_if(keep_condition()).alias("kept"),
        F.count(F.lit(1)).alias("_rows"),
    )
    n_distinct = raw.select(*RAW_NAMES).distinct().select(F.count(F.lit(1))).scalar()
    with_repeats = counts.withColumn("repeated_row", F.col("_rows") - n_distinct)
    rules = ["missing_pickup", "unparseable_pickup", "nonpositive_distance", "nonpositive_total", "repeated_row", "kept"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in rules])
    )
    report = with_repeats.select(stacked.alias("r")).select("r.rule", "r.rows")
    nothing_kept = (F.col("rule") == "kept") & (F.col("rows") == 0)
    return report.select(
        "rule",
        F.when(nothing_kept, F.raise_error(F.lit("cleaning kept no trip rows"))).otherwise(F.col("rows")).alias("rows"),
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows cleaning rejects, with the first rule each one fails."""
    return raw.select(*RAW_NAMES, reject_reason().alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Entry points over a data folder holding ``trip_records.parquet``


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records bound to the declared schema by position."""
    return read_trips_positional(spark, table_path(data_dir, "trip_records"))


def cleaned_trips(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Cleaned trips of ``data_dir``, with any ``extra`` raw columns kept."""
    return clean_trips(raw_trips(spark, data_dir), extra)


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of ``data_dir``."""
    return read_table(spark, data_dir, "taxi_zones")


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trip rows (ten-digit time rule)."""
    return cleaned_trips(spark, data_dir)


def trips_clean_exact_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trip rows with exact time parsing; unparseable pickups dropped."""
    return clean_trips_exact(raw_trips(spark, data_dir))


def trips_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of cleaned trips."""
    return summary_report(cleaned_trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total per pickup hour, busiest first."""
    return by_hour_report(cleaned_trips(spark, data_dir))


def trips_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and percent per payment code, most used first."""
    return payment_share_report(cleaned_trips(spark, data_dir))


def trips_most_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten dearest cleaned trips."""
    return most_expensive_report(cleaned_trips(spark, data_dir))


def trips_year_hourly_avg(spark: SparkSession, data_dir: str, year: str = "2026") -> DataFrame:
    """Unrounded mean total per pickup hour for one year."""
    return year_hourly_avg_report(cleaned_trips(spark, data_dir), year)


def trips_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip summary per year and month."""
    return monthly_summary_report(cleaned_trips(spark, data_dir))


def trips_by_hour_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips and mean total within each year and month."""
    return by_hour_per_month_report(cleaned_trips(spark, data_dir))


def trips_payment_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment shares within each year and month."""
    return payment_share_by_month_report(cleaned_trips(spark, data_dir))


def trips_top_k_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dearest trips of each year and month."""
    return top_k_per_month_report(cleaned_trips(spark, data_dir, extra=["pulocationid"]))


def trips_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup zone, with names."""
    trips = cleaned_trips(spark, data_dir, extra=["pulocationid"])
    return by_pickup_zone_report(trips, taxi_zones(spark, data_dir))


def trips_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest zone-to-zone routes."""
    trips = cleaned_trips(spark, data_dir, extra=["pulocationid", "dolocationid"])
    return top_routes_report(trips, taxi_zones(spark, data_dir))


def trips_borough_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total per pickup borough and hour."""
    trips = cleaned_trips(spark, data_dir, extra=["pulocationid"])
    return borough_hourly_report(trips, taxi_zones(spark, data_dir))


def trips_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plausible trip duration per pickup hour."""
    return duration_by_hour_report(cleaned_trips(spark, data_dir))


def trips_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date."""
    return daily_revenue_report(cleaned_trips(spark, data_dir))


def trips_rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day trips and revenue per date."""
    return rolling_7day_revenue_report(cleaned_trips(spark, data_dir))


def trips_outside_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up outside October 2025 to March 2026."""
    return outside_span_report(cleaned_trips(spark, data_dir))


def trips_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips averaging more than 100 miles per hour."""
    return speed_outliers_report(cleaned_trips(spark, data_dir))


def trips_vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per vendor."""
    return vendor_summary_report(cleaned_trips(spark, data_dir))


def trips_passenger_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips per passenger count."""
    return passenger_distribution_report(cleaned_trips(spark, data_dir))


def trips_tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean card tip percent per pickup hour."""
    trips = cleaned_trips(spark, data_dir, extra=["fare_amount", "tip_amount"])
    return tip_rate_by_hour_report(trips)


def trips_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and pickup hour."""
    return weekday_hour_report(cleaned_trips(spark, data_dir))


def trips_approx_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile total per hour."""
    return approx_percentiles_by_hour_report(cleaned_trips(spark, data_dir))


def trips_fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak number of trips under way and busy seconds per clock hour."""
    return fleet_in_use_report(cleaned_trips(spark, data_dir))


def trips_median_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median total and distance per hour."""
    return median_by_hour_report(cleaned_trips(spark, data_dir))


def trips_fare_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose total differs from the sum of its components."""
    return fare_component_check(raw_trips(spark, data_dir))


def trips_shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route and pairs of them that could have shared a taxi."""
    return shareable_rides_report(raw_trips(spark, data_dir))


def trips_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with exact repeats removed."""
    return dedup_raw(raw_trips(spark, data_dir))


def trips_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing each cleaning rule, repeated rows and rows kept."""
    return quality_report(raw_trips(spark, data_dir))


def trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows cleaning rejects, with the first rule each fails."""
    return quarantine_rows(raw_trips(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the jobs above return, over views named after the
# input tables. The test-suite runs it to check the Spark jobs.

# Ten-digit rule in DuckDB: the first ten characters as epoch seconds.
_TEN_DIGIT = (
    "CASE WHEN regexp_full_match(substr({x}, 1, 10), '[0-9]+') "
    "THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(substr({x}, 1, 10) AS BIGINT)) END"
)
# Spark rounds the decimal text of a double half away from zero; DuckDB
# rounds the binary value. Rounding the decimal text makes DuckDB agree.
ROUND2_SQL = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"
# Sums of two-decimal amounts, computed exactly.
EXACT_SUM_SQL = "CAST(sum(CAST({x} AS DECIMAL(18, 2))) AS DOUBLE)"
EXACT_AVG_SQL = "(CAST(sum(CAST({x} AS DECIMAL(18, 2))) AS DOUBLE) / count({x}))"

CLEANED_TRIPS_CTE = f"""
c AS (
  SELECT vendorid AS vendor_id,
         {_TEN_DIGIT.format(x='tpep_pickup_datetime')} AS pickup_ts,
         {_TEN_DIGIT.format(x='tpep_dropoff_datetime')} AS dropoff_ts,
         passenger_count, trip_distance, payment_type, total_amount,
         pulocationid, dolocationid, fare_amount, tip_amount
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND total_amount > 0
), t AS (
  SELECT *, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
         strftime(pickup_ts, '%Y') AS year, strftime(pickup_ts, '%m') AS month
  FROM c
)"""

TRIPS_FLEET_IN_USE_SQL = f"""
WITH {CLEANED_TRIPS_CTE},
s AS (
  SELECT CAST(epoch(pickup_ts) AS BIGINT) AS b, CAST(epoch(dropoff_ts) AS BIGINT) AS e FROM t
  WHERE dropoff_ts > pickup_ts AND epoch(dropoff_ts) - epoch(pickup_ts) <= 10800
), h AS (
  SELECT hour, greatest(b, hour) AS b, least(e, hour + 3600) AS e
  FROM (SELECT b, e, unnest(range(b // 3600 * 3600, e, 3600)) AS hour FROM s)
), steps AS (
  SELECT hour, moment, sum(step) AS step
  FROM (SELECT hour, b AS moment, 1 AS step FROM h UNION ALL SELECT hour, e, -1 FROM h) GROUP BY hour, moment
), peaks AS (
  SELECT hour, max(n) AS peak FROM (SELECT hour, sum(step) OVER (PARTITION BY hour ORDER BY moment) AS n FROM steps) GROUP BY hour
)
SELECT make_timestamp(hour * 1000000) AS hour_start, CAST(any_value(peak) AS BIGINT) AS peak_trips,
       CAST(sum(e - b) AS BIGINT) AS busy_seconds
FROM h JOIN peaks USING (hour) GROUP BY hour
"""

TRIPS_CLEAN_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, payment_type, total_amount,
       pickup_hour, year, month
FROM t
"""

_EXACT_TIME = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{10}}') "
    "THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({x} AS BIGINT)) "
    "WHEN regexp_full_match({x}, '[0-9]{{13}}') "
    "THEN TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CAST({x} AS BIGINT)) "
    "WHEN regexp_full_match({x}, '[0-9]{{16}}') "
    "THEN TIMESTAMP '1970-01-01 00:00:00' + to_microseconds(CAST({x} AS BIGINT)) "
    "WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(replace({x}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)

TRIPS_CLEAN_EXACT_TIME_SQL = f"""
WITH c AS (
  SELECT vendorid AS vendor_id,
         {_EXACT_TIME.format(x='tpep_pickup_datetime')} AS pickup_ts,
         {_EXACT_TIME.format(x='tpep_dropoff_datetime')} AS dropoff_ts,
         passenger_count, trip_distance, payment_type, total_amount
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND total_amount > 0
)
SELECT *, CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
       strftime(pickup_ts, '%Y') AS year, strftime(pickup_ts, '%m') AS month
FROM c WHERE pickup_ts IS NOT NULL
"""

TRIPS_SUMMARY_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='trip_distance'))} AS avg_distance,
       {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='total_amount'))} AS avg_amount,
       {ROUND2_SQL.format(x=EXACT_SUM_SQL.format(x='total_amount'))} AS revenue
FROM t
"""

TRIPS_BY_HOUR_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='total_amount'))} AS avg_amount
FROM t GROUP BY pickup_hour ORDER BY trips DESC, pickup_hour NULLS LAST
"""

TRIPS_PAYMENT_SHARE_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, g AS (SELECT payment_type, count(*) AS trips FROM t GROUP BY payment_type)
SELECT payment_type, CAST(trips AS BIGINT) AS trips,
       {ROUND2_SQL.format(x='trips * 100.0 / (SELECT count(*) FROM t)')} AS pct
FROM g ORDER BY trips DESC, payment_type NULLS LAST
"""

TRIPS_MOST_EXPENSIVE_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT pickup_ts, dropoff_ts, passenger_count, {ROUND2_SQL.format(x='trip_distance')} AS distance_miles,
       {ROUND2_SQL.format(x='total_amount')} AS total_usd
FROM t
ORDER BY total_amount DESC, pickup_ts NULLS LAST, dropoff_ts NULLS LAST, passenger_count NULLS LAST,
         trip_distance NULLS LAST
LIMIT 10
"""

TRIPS_YEAR_HOURLY_AVG_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT pickup_hour, {EXACT_AVG_SQL.format(x='total_amount')} AS avg_amount
FROM t WHERE year = '2026' GROUP BY pickup_hour
"""

TRIPS_MONTHLY_SUMMARY_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT year, month, CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='trip_distance'))} AS avg_distance,
       {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='total_amount'))} AS avg_amount,
       {ROUND2_SQL.format(x=EXACT_SUM_SQL.format(x='total_amount'))} AS revenue
FROM t GROUP BY year, month
"""

TRIPS_BY_HOUR_PER_MONTH_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT year, month, pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='total_amount'))} AS avg_amount
FROM t GROUP BY year, month, pickup_hour
"""

TRIPS_PAYMENT_SHARE_BY_MONTH_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, g AS (SELECT year, month, payment_type, count(*) AS trips FROM t GROUP BY ALL)
SELECT year, month, payment_type, CAST(trips AS BIGINT) AS trips,
       {ROUND2_SQL.format(x='trips * 100.0 / sum(trips) OVER (PARTITION BY year, month)')} AS pct
FROM g
"""

TRIPS_TOP_K_PER_MONTH_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, r AS (
  SELECT year, month, row_number() OVER (PARTITION BY year, month
                                         ORDER BY total_amount DESC, pickup_ts NULLS LAST,
                                                  pulocationid NULLS LAST) AS rank,
         pickup_ts, pulocationid, total_amount
  FROM t
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, pickup_ts, pulocationid, total_amount FROM r WHERE rank <= 3
"""

TRIPS_BY_PICKUP_ZONE_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, g AS (
  SELECT pulocationid AS location_id, count(*) AS trips,
         {ROUND2_SQL.format(x=EXACT_SUM_SQL.format(x='total_amount'))} AS revenue,
         {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='trip_distance'))} AS avg_distance
  FROM t GROUP BY pulocationid
)
SELECT g.location_id, z.borough, z.zone, CAST(g.trips AS BIGINT) AS trips, g.revenue, g.avg_distance
FROM g LEFT JOIN taxi_zones z ON z.location_id = g.location_id
"""

TRIPS_TOP_ROUTES_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, g AS (
  SELECT pulocationid AS pu_location_id, dolocationid AS do_location_id, count(*) AS trips,
         {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='total_amount'))} AS avg_amount
  FROM t GROUP BY 1, 2
  ORDER BY trips DESC, pu_location_id NULLS LAST, do_location_id NULLS LAST LIMIT 20
)
SELECT g.pu_location_id, g.do_location_id, p.zone AS pu_zone, d.zone AS do_zone,
       CAST(g.trips AS BIGINT) AS trips, g.avg_amount
FROM g LEFT JOIN taxi_zones p ON p.location_id = g.pu_location_id
       LEFT JOIN taxi_zones d ON d.location_id = g.do_location_id
"""

TRIPS_BOROUGH_HOURLY_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT z.borough, t.pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='t.total_amount'))} AS avg_amount
FROM t LEFT JOIN taxi_zones z ON z.location_id = t.pulocationid
GROUP BY z.borough, t.pickup_hour
"""

TRIPS_DURATION_BY_HOUR_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, d AS (
  SELECT pickup_hour, epoch_us(dropoff_ts - pickup_ts) / 60000000.0 AS minutes FROM t
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
)
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips, {ROUND2_SQL.format(x='avg(minutes)')} AS avg_minutes
FROM d WHERE minutes > 0 AND minutes <= 180 GROUP BY pickup_hour
"""

TRIPS_DAILY_REVENUE_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x=EXACT_SUM_SQL.format(x='total_amount'))} AS revenue
FROM t GROUP BY 1
"""

TRIPS_ROLLING_7DAY_REVENUE_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, d AS (
  SELECT CAST(pickup_ts AS DATE) AS day, count(*) AS n, sum(CAST(total_amount AS DECIMAL(18, 2))) AS s
  FROM t WHERE pickup_ts IS NOT NULL GROUP BY 1
)
SELECT a.day AS pickup_date, CAST(sum(b.n) AS BIGINT) AS trips_7d,
       {ROUND2_SQL.format(x='CAST(sum(b.s) AS DOUBLE)')} AS revenue_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day
"""

TRIPS_OUTSIDE_SPAN_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT year, month, CAST(count(*) AS BIGINT) AS trips, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM t WHERE pickup_ts IS NOT NULL AND (year || '-' || month < '2025-10' OR year || '-' || month > '2026-03')
GROUP BY year, month
"""

TRIPS_SPEED_OUTLIERS_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, s AS (
  SELECT pickup_ts, dropoff_ts, trip_distance, total_amount,
         trip_distance / (epoch_us(dropoff_ts - pickup_ts) / 3600000000.0) AS mph
  FROM t WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND dropoff_ts > pickup_ts
)
SELECT * FROM s WHERE mph > 100
"""

TRIPS_VENDOR_SUMMARY_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT vendor_id, CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x=EXACT_SUM_SQL.format(x='total_amount'))} AS revenue,
       {ROUND2_SQL.format(x=EXACT_AVG_SQL.format(x='trip_distance'))} AS avg_distance
FROM t GROUP BY vendor_id
"""

TRIPS_PASSENGER_DISTRIBUTION_SQL = f"""
WITH {CLEANED_TRIPS_CTE}, g AS (SELECT passenger_count, count(*) AS trips FROM t GROUP BY passenger_count)
SELECT passenger_count, CAST(trips AS BIGINT) AS trips,
       {ROUND2_SQL.format(x='trips * 100.0 / (SELECT count(*) FROM t)')} AS pct
FROM g
"""

TRIPS_TIP_RATE_BY_HOUR_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       {ROUND2_SQL.format(x='avg(tip_amount * 100.0 / fare_amount)')} AS avg_tip_pct
FROM t WHERE payment_type = 1 AND fare_amount > 0 GROUP BY pickup_hour
"""

TRIPS_WEEKDAY_HOUR_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT CAST(isodow(pickup_ts) AS INTEGER) AS weekday, pickup_hour, CAST(count(*) AS BIGINT) AS trips
FROM t WHERE pickup_ts IS NOT NULL GROUP BY 1, 2
"""

TRIPS_MEDIAN_BY_HOUR_SQL = f"""
WITH {CLEANED_TRIPS_CTE}
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips, median(total_amount) AS median_amount,
       median(trip_distance) AS median_distance
FROM t GROUP BY pickup_hour
"""

TRIPS_FARE_COMPONENT_CHECK_SQL = f"""
WITH s AS (
  SELECT vendorid, tpep_pickup_datetime, total_amount,
         {ROUND2_SQL.format(x='(coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0))')} AS component_sum
  FROM trip_records WHERE total_amount IS NOT NULL
), d AS (SELECT *, {ROUND2_SQL.format(x='total_amount - component_sum')} AS diff FROM s)
SELECT * FROM d WHERE diff <> 0
"""

TRIPS_SHAREABLE_RIDES_SQL = f"""
WITH {CLEANED_TRIPS_CTE.replace('FROM trip_records', 'FROM (SELECT DISTINCT * FROM trip_records)')},
u AS (SELECT pulocationid AS pu_location_id, dolocationid AS do_location_id, epoch(pickup_ts) AS moment, row_number() OVER () AS id
      FROM t WHERE pickup_ts IS NOT NULL AND passenger_count IN (1, 2)),
g AS (SELECT *, moment - lag(moment) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY moment, id) > 300 AS apart FROM u),
k AS (SELECT *, sum(CASE WHEN apart THEN 1 ELSE 0 END) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY moment, id) AS chain FROM g),
n AS (SELECT pu_location_id, do_location_id, chain, count(*) AS trips FROM k GROUP BY ALL)
SELECT pu_location_id, do_location_id, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS shared_pairs
FROM n GROUP BY ALL
"""

TRIPS_DEDUP_SQL = "SELECT DISTINCT * FROM trip_records"

TRIPS_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS missing_pickup,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                     AND NOT regexp_full_match(substr(tpep_pickup_datetime, 1, 10), '[0-9]+')) AS unparseable_pickup,
    count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance <= 0) AS nonpositive_distance,
    count(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0) AS nonpositive_total,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records)) AS repeated_row,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND total_amount > 0) AS kept
  FROM trip_records
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM r
UNPIVOT (rows FOR rule IN (missing_pickup, unparseable_pickup, nonpositive_distance, nonpositive_total,
                           repeated_row, kept))
"""

TRIPS_QUARANTINE_SQL = """
SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
               WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'nonpositive_distance'
               ELSE 'nonpositive_total' END AS reason
FROM trip_records
WHERE tpep_pickup_datetime IS NULL OR coalesce(trip_distance <= 0, TRUE) OR coalesce(total_amount <= 0, TRUE)
"""
