"""Analytics over accepted stream readings of the captured queue.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import geo, numbers
from tidemark.operators import nearby
from tidemark.operators import readings as rd
from tidemark.operators.components import connected_components
from tidemark.operators import stream_dialect as sd
from tidemark.session import shared_root, table_path, work_dir
from tidemark.sources.queue import read_queue_table
from tidemark.streaming import views
from tidemark.plans.sql_common import GPS_FIXES, PM25_VALUES, STREAM_BASE, with_ctes

LINK_KM = 0.5
# A busy device's readings are put in order in slices of this length.
SLICE_MINUTES = 10
# One task expands at most so many hours of a gap at once.
HOURS_PER_PIECE = 10_000


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_queue_table(spark, table_path(tables_dir, "queue_records"))


def distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.readings(_payloads(spark, tables_dir))


def device_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_readings(spark, tables_dir).filter(F.col("device_id").isNotNull())


def sensor_readings_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct accepted reading and numeric ``s_*`` channel."""
    rows = rd.sensor_rows(distinct_readings(spark, tables_dir))
    return rows.select("device_id", "event_time", "origin", "token_pos", "channel", "value")


def hourly_device_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC hour: readings and mean PM2.5, temperature, humidity."""
    reads = device_readings(spark, tables_dir)
    return reads.groupBy("device_id", "hour").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(rd.num("s_d0")).alias("mean_s_d0"),
        F.avg(rd.num("s_t0")).alias("mean_s_t0"),
        F.avg(rd.num("s_h0")).alias("mean_s_h0"),
    )


def daily_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and sensor channel: count, min, max and mean of finite values."""
    rows = rd.sensor_rows(distinct_readings(spark, tables_dir)).filter(numbers.is_finite(F.col("value")))
    return rows.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def geo_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings and devices per 0.1-degree cell of converted position."""
    reads = distinct_readings(spark, tables_dir).filter(
        numbers.is_finite(F.col("lat")) & numbers.is_finite(F.col("lon"))
    )
    cells = reads.select(
        (F.floor(F.col("lat") * 10) / 10).alias("cell_lat"),
        (F.floor(F.col("lon") * 10) / 10).alias("cell_lon"),
        "device_id",
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("device_id").alias("n_devices")
    )


def _fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_readings(spark, tables_dir).filter(
        (rd.num("gps_fix") == 1) & numbers.is_finite(F.col("lat")) & numbers.is_finite(F.col("lon"))
    )


def device_track_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: fixes and great-circle distance along time-ordered fixes."""
    return track_distances(_fixes(spark, tables_dir))


def track_distances(fixes: DataFrame) -> DataFrame:
    """Sum of steps between consecutive fixes of a device within each UTC day.

    Steps are summed within short slices of time, so no task orders more of a busy
    device than that.  The steps between slices are those from each slice's last fix to the
    first fix of the next slice that has any; they come from those two fixes per slice alone.
    """
    order = ("event_time", *rd.ORDER)
    fixes = fixes.withColumn("_slice", time_slice())
    w = Window.partitionBy("device_id", "day", "_slice").orderBy(*order)
    steps = fixes.select(
        "device_id", "day", "_slice", "lat", "lon", *order,
        geo.haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("_step"),
    )
    at = F.struct(*order, "lat", "lon")
    slices = steps.groupBy("device_id", "day", "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_step").alias("_inner"), F.min(at).alias("_a"), F.max(at).alias("_b")
    )
    before = F.lag("_b").over(Window.partitionBy("device_id", "day").orderBy("_slice"))
    hop = geo.haversine_km(before["lat"], before["lon"], F.col("_a.lat"), F.col("_a.lon"))
    return slices.withColumn("_hop", hop).groupBy("device_id", "day").agg(
        F.sum("_n").alias("n_fixes"),
        (F.coalesce(F.sum("_inner"), F.lit(0.0)) + F.coalesce(F.sum("_hop"), F.lit(0.0))).alias("km"),
    )


def gps_fix_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: share of readings with a GPS fix and mean satellite count."""
    reads = device_readings(spark, tables_dir)
    has_fix_key = F.array_contains(F.map_keys("fields"), "gps_fix")
    agg = reads.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(rd.num("gps_fix") == 1).alias("n_fix"),
        F.count_if(~has_fix_key).alias("n_no_fix_field"),
        F.avg(rd.num("gps_num")).alias("mean_sats"),
    )
    return agg.select("device_id", "n", "n_fix", "n_no_fix_field", (F.col("n_fix") / F.col("n")).alias("fix_share"),
                      "mean_sats")


def app_version_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices and readings per application and application version (raw text)."""
    reads = distinct_readings(spark, tables_dir)
    f = F.col("fields")
    return (
        reads.select(sd.field(f, "app")["value"].alias("app"), sd.field(f, "ver_app")["value"].alias("ver_app"),
                     "device_id")
        .groupBy("app", "ver_app")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count_distinct("device_id").alias("n_devices"))
    )


def field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field key over all queue messages: how often it appears, and as what."""
    rows = sd.field_rows(sd.parse_messages(_payloads(spark, tables_dir)))
    is_num = ~F.col("is_filler") & F.col("num").isNotNull()
    typed = rows.select("key", "is_filler", sd.entry_number(F.struct("key", "value", "is_filler")).alias("num"))
    return typed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(is_num).alias("n_number"),
        F.count_if(~F.col("is_filler") & F.col("num").isNull()).alias("n_text"),
        F.count_if(F.col("is_filler")).alias("n_filler"),
    )


def device_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: distinct readings, first and last event, active days, latest app."""
    reads = device_readings(spark, tables_dir)
    latest = F.max(F.struct("event_time", "queued_at", *rd.ORDER, sd.field(F.col("fields"), "app")["value"].alias("app")))
    agg = reads.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("day").alias("n_days"),
        latest.alias("_l"),
    )
    return agg.select("device_id", F.col("_l.app").alias("app"), "n_readings", "first_event", "last_event", "n_days")


def top_devices_by_messages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most distinct readings (a distributed top-k)."""
    counts = device_readings(spark, tables_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("n_readings"))
    top = counts.orderBy(F.desc("n_readings"), F.asc("device_id")).limit(k)
    w = Window.orderBy(F.desc("n_readings"), F.asc("device_id"))
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "n_readings")


def latest_reading_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's most recent accepted reading by event time."""
    recs = rd.accepted_records(_payloads(spark, tables_dir)).filter(F.col("device_id").isNotNull())
    return latest_per_device(recs)


def latest_per_device(recs: DataFrame) -> DataFrame:
    """Per device the record with the greatest (event_time, queued_at, partition, offset, token_pos)."""
    latest = F.max(
        F.struct("event_time", "queued_at", *rd.ORDER, "location", rd.num("s_d0").alias("s_d0"), "origin")
    )
    return recs.groupBy("device_id").agg(latest.alias("_l")).select(
        "device_id",
        F.col("_l.event_time").alias("event_time"),
        F.col("_l.location").alias("location"),
        F.col("_l.s_d0").alias("s_d0"),
        F.col("_l.origin").alias("origin"),
    )


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: how late readings reach the queue relative to their event time."""
    recs = rd.accepted_records(_payloads(spark, tables_dir)).filter(F.col("device_id").isNotNull())
    lags = recs.select(
        "device_id",
        ((F.unix_micros("queued_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)).alias("lag_s"),
    )
    # The exact median reads the lags three times; keep the two narrow columns
    # in the shared checkpoint folder instead of parsing the queue each time.
    shared_root(spark)
    lags = lags.checkpoint()
    agg = lags.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lag_s") > 60).alias("n_late"),
        F.count_if(F.col("lag_s") > 86400).alias("n_very_late"),
        F.max("lag_s").alias("max_lag_s"),
    )
    med = rd.lower_median(lags, "device_id", "lag_s").withColumnRenamed("median", "median_lag_s")
    return agg.join(med, "device_id", "left")


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message texts stored more than once in the queue, with first and last copy."""
    msgs = sd.split_messages(_payloads(spark, tables_dir)).filter(F.col("message") != "")
    key = F.struct(*[F.col(c) for c in rd.ORDER], F.col("origin"))
    groups = msgs.groupBy("message").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min(key).alias("_first"), F.max(key).alias("_last")
    ).filter(F.col("n_copies") >= 2)
    parsed = sd.parse_single_messages(groups)
    device = F.when(~F.col("bad_pair"), sd.field(sd.fields_map(F.col("entries")), "device_id")["value"])
    return parsed.select(
        "message",
        device.alias("device_id"),
        "n_copies",
        F.col("_first.origin").alias("first_origin"),
        F.col("_last.origin").alias("last_origin"),
    )


OFFSETS_PER_BLOCK = 1_000_000


def queue_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges in each queue partition.

    Offsets are ordered in bounded blocks, each of which shows the gaps within it.  The gaps
    between blocks lie between the last offset of one and the first of the next.
    """
    recs = spark.read.parquet(table_path(tables_dir, "queue_records")).select("topic", "partition", "offset").filter("offset IS NOT NULL")
    tp = ["topic", "partition"]
    blocked = recs.withColumn("_block", F.floor(F.col("offset") / OFFSETS_PER_BLOCK))
    inner = blocked.select(*tp, F.lag("offset").over(Window.partitionBy(*tp, "_block").orderBy("offset")).alias("_before"), "offset")
    edges = blocked.groupBy(*tp, "_block").agg(F.min("offset").alias("offset"), F.max("offset").alias("_last"))
    outer = edges.select(*tp, F.lag("_last").over(Window.partitionBy(*tp).orderBy("_block")).alias("_before"), "offset")
    return inner.unionByName(outer).filter(F.col("offset") - F.col("_before") > 1).select(
        *tp, (F.col("_before") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("_before") - 1).alias("n_missing"),
    )


def device_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per device, split by gaps longer than ``gap_minutes``.

    Sessions are first built within each (device, day), then partial sessions
    are chained across day boundaries; the second step sees one row per partial
    session, so a busy device is never sorted in one task.
    """
    return sessions_of(device_readings(spark, tables_dir).select("device_id", "event_time", "day"), gap_minutes)


def sessions_of(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of ``device_id, event_time`` rows, split by gaps over ``gap_minutes``.

    Time is cut into pieces as long as the gap.  Readings of one piece always share a
    session, so they are first reduced to their number and ends, and only these
    summaries are put in order: as many per device as there are pieces, however many readings it sends.
    """
    pieces = events.groupBy("device_id", views.time_piece(gap_minutes).alias("_piece")).agg(
        F.min("event_time").alias("_s"), F.max("event_time").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    return chained_sessions(pieces, gap_minutes)


def chained_sessions(pieces: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions from each device's pieces of time: ``_piece``, first and last reading ``_s`` and ``_e``, number ``_n``."""
    gap = gap_minutes * 60_000_000
    w = Window.partitionBy("device_id").orderBy("_piece")
    starts = F.coalesce(F.unix_micros("_s") - F.unix_micros(F.lag("_e").over(w)) > gap, F.lit(True))
    return pieces.withColumn("_new", starts.cast("int")).withColumn("_session", F.sum("_new").over(w)).groupBy("device_id", "_session").agg(
        F.min("_s").alias("session_start"), F.max("_e").alias("session_end"), F.sum("_n").alias("n_readings")
    ).drop("_session")


def approx_distinct_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct devices by HyperLogLog++ (1% standard error) and exact readings."""
    reads = distinct_readings(spark, tables_dir)
    return reads.groupBy("day").agg(
        F.approx_count_distinct("device_id", rsd=0.01).alias("n_devices_est"), F.count(F.lit(1)).alias("n_readings")
    )


def approx_pm25_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: PM2.5 median, 90th and 99th percentile from a quantile sketch."""
    rows = rd.sensor_rows(distinct_readings(spark, tables_dir)).filter(
        (F.col("channel") == "s_d0") & numbers.is_finite(F.col("value"))
    )
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.9, 0.99], 10_000).alias("_q")
    )
    return agg.select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def stuck_sensor_runs(spark: SparkSession, tables_dir: str, min_length: int = 5) -> DataFrame:
    """Runs of at least ``min_length`` consecutive equal values per device channel."""
    rows = rd.sensor_rows(device_readings(spark, tables_dir)).filter(~F.col("channel").isin("s_1", "s_2", "s_3"))
    return maximal_runs(rows, min_length)


def time_slice() -> Column:
    """A number for the ``SLICE_MINUTES`` minutes that hold a reading."""
    return F.floor(F.unix_micros("event_time") / (SLICE_MINUTES * 60_000_000))


def maximal_runs(rows: DataFrame, min_length: int) -> DataFrame:
    """Runs of equal values per (device, channel), in time order.

    Runs are found within short slices of time, so no task sorts more of a
    busy device than that.  Only a run holding its slice's first or last reading can go on in
    the neighbouring slice; those boundary runs (at most two per slice) are chained in
    order, and the interior runs are already complete.
    """
    order = ("event_time", *rd.ORDER)
    rows = rows.withColumn("_slice", time_slice())
    w = Window.partitionBy("device_id", "channel", "_slice").orderBy(*order)
    changed = F.coalesce(F.lag("value").over(w) != F.col("value"), F.lit(True)).cast("int")
    marked = rows.withColumn("_chg", changed).withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    key = F.struct(*order)
    parts = marked.groupBy("device_id", "channel", "_slice", "_run").agg(
        F.min(key).alias("_s"), F.max(key).alias("_e"), F.count(F.lit(1)).alias("_n"), F.first("value").alias("value")
    )
    per_slice = Window.partitionBy("device_id", "channel", "_slice")
    parts = parts.withColumn("_first", F.col("_run") == 1).withColumn(
        "_last", F.col("_run") == F.max("_run").over(per_slice)
    )
    boundary = parts.filter(F.col("_first") | F.col("_last"))
    wb = Window.partitionBy("device_id", "channel").orderBy("_s")
    joins = ~F.col("_first") | ~F.coalesce(F.lag("_last").over(wb), F.lit(False)) | (
        F.lag("value").over(wb) != F.col("value")
    )
    chained = boundary.withColumn("_new", joins.cast("int")).withColumn(
        "_g", F.sum("_new").over(wb.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = chained.groupBy("device_id", "channel", "_g").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"), F.first("value").alias("value")
    )
    interior = parts.filter(~F.col("_first") & ~F.col("_last")).select("device_id", "channel", "_s", "_e", "_n", "value")
    runs = merged.drop("_g").unionByName(interior).filter(F.col("_n") >= min_length)
    return runs.select(
        "device_id", "channel", F.col("_s.event_time").alias("run_start"), F.col("_e.event_time").alias("run_end"),
        F.col("_n").cast("bigint").alias("length"), "value",
    )


def _pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.sensor_rows(device_readings(spark, tables_dir)).filter(
        (F.col("channel") == "s_d0") & numbers.is_finite(F.col("value"))
    )


def pm25_outliers_per_device(spark: SparkSession, tables_dir: str, min_n: int = 30) -> DataFrame:
    """PM2.5 readings more than three population standard deviations from their device mean."""
    vals = _pm25(spark, tables_dir)
    stats = vals.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std")
    ).filter((F.col("_n") >= min_n) & (F.col("_std") > 0))
    scored = vals.join(stats, "device_id").withColumn("z", (F.col("value") - F.col("_mean")) / F.col("_std"))
    return scored.filter(F.abs(F.col("value") - F.col("_mean")) > 3 * F.col("_std")).select(
        "device_id", "origin", "token_pos", "event_time", "value", "z"
    )


def pm25_weather_regression(spark: SparkSession, tables_dir: str, min_n: int = 3) -> DataFrame:
    """Per app, least squares of PM2.5 on temperature and humidity, from sufficient statistics."""
    reads = distinct_readings(spark, tables_dir)
    f = F.col("fields")
    rows = reads.select(
        sd.field(f, "app")["value"].alias("app"), rd.num("s_d0").alias("y"), rd.num("s_t0").alias("x1"),
        rd.num("s_h0").alias("x2"),
    ).filter(
        F.col("app").isNotNull() & numbers.is_finite(F.col("y")) & numbers.is_finite(F.col("x1"))
        & numbers.is_finite(F.col("x2"))
    )
    s = rows.groupBy("app").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        F.covar_pop("x1", "x1").alias("c11"), F.covar_pop("x2", "x2").alias("c22"),
        F.covar_pop("x1", "x2").alias("c12"), F.covar_pop("x1", "y").alias("c1y"),
        F.covar_pop("x2", "y").alias("c2y"), F.covar_pop("y", "y").alias("cyy"),
    ).filter(F.col("n") >= min_n)
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    b1 = (F.col("c22") * F.col("c1y") - F.col("c12") * F.col("c2y")) / det
    b2 = (F.col("c11") * F.col("c2y") - F.col("c12") * F.col("c1y")) / det
    fit = s.select("*", F.when(det != 0, b1).alias("coef_t0"), F.when(det != 0, b2).alias("coef_h0"))
    ssr = F.col("cyy") - F.col("coef_t0") * F.col("c1y") - F.col("coef_h0") * F.col("c2y")
    return fit.select(
        "app",
        "n",
        (F.col("my") - F.col("coef_t0") * F.col("m1") - F.col("coef_h0") * F.col("m2")).alias("intercept"),
        "coef_t0",
        "coef_h0",
        F.when(F.col("cyy") > 0, 1 - ssr / F.col("cyy")).alias("r2"),
    )


def hourly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly PM2.5 per device from first to last hour, empty hours interpolated in time."""
    means = hourly_device_means(spark, tables_dir).filter(F.col("mean_s_d0").isNotNull())
    return fill_hours(means.select("device_id", "hour", F.col("mean_s_d0").alias("v")))


def fill_hours(means: DataFrame) -> DataFrame:
    """Each known hour (``device_id``, ``hour``, ``v``) followed by the empty hours up to the next one.

    A gap may span centuries when a device's clock is wrong, so it is expanded in
    pieces of at most ``HOURS_PER_PIECE``.
    """
    w = Window.partitionBy("device_id").orderBy("hour")
    known = means.select("device_id", "v", F.unix_seconds("hour").alias("_t"), F.unix_seconds(F.lead("hour").over(w)).alias("_u"), F.lead("v").over(w).alias("_w"))
    known = known.withColumn("_n", F.coalesce(((F.col("_u") - F.col("_t")) / 3600).cast("bigint"), F.lit(1).cast("bigint")))
    pieces = known.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(HOURS_PER_PIECE).cast("bigint"))))
    hours = pieces.withColumn("_k", F.explode(F.sequence("_from", F.least(F.col("_from") + HOURS_PER_PIECE, F.col("_n")) - 1)))
    return hours.select(
        "device_id", F.timestamp_seconds(F.col("_t") + F.col("_k") * 3600).alias("hour"),
        F.when(F.col("_k") == 0, F.col("v")).otherwise(F.col("v") + (F.col("_w") - F.col("v")) * F.col("_k") / F.col("_n")).alias("s_d0"),
        (F.col("_k") > 0).alias("filled"),
    )


def device_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean converted position per device over its readings with a GPS fix."""
    return _fixes(spark, tables_dir).groupBy("device_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def proximity_edges(points: DataFrame, radius_km: float = LINK_KM) -> DataFrame:
    """Pairs ``(a, b)`` of points (``device_id``, ``lat``, ``lon``) within ``radius_km``, all around the globe.

    Points are matched only with those of cells near them.  Points that share a *tight* cell (so small that all of
    them are within the radius of each other) are linked to that cell's least id instead of to each
    other, and such pairs are not emitted again by the match.  Latitudes beyond the poles have no links.
    """
    reach = math.degrees(radius_km / geo.EARTH_RADIUS_KM)
    size, tight = max(1, math.floor(1 / reach)), math.ceil(math.sqrt(2) / reach)
    lat, lon = F.col("lat"), F.col("lon")
    ty, tx = nearby.cell(lat, lon, tight)
    pts = points.where(F.abs(lat) <= 90).select("device_id", "lat", "lon", ty.alias("_ty"), tx.alias("_tx"))
    lead = pts.groupBy("_ty", "_tx").agg(F.min("device_id").alias("_lead"))
    star = pts.join(lead, ["_ty", "_tx"]).filter(F.col("device_id") != F.col("_lead")).select(
        F.col("device_id").alias("a"), F.col("_lead").alias("b")
    )
    probe = nearby.near_cells(pts, radius_km, size).withColumnRenamed("device_id", "a")
    build = pts.select(F.col("device_id").alias("b"), lat.alias("_lat"), lon.alias("_lon"), F.struct("_ty", "_tx").alias("_tight"), *nearby.cell(lat, lon, size))
    near = probe.join(build, ["cell_y", "cell_x"]).filter((F.col("a") < F.col("b")) & (F.struct("_ty", "_tx") != F.col("_tight")))
    near = near.filter(geo.haversine_km(lat, lon, F.col("_lat"), F.col("_lon")) <= radius_km)
    return near.select("a", "b").unionByName(star)


def colocated_device_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose mean positions chain within 0.5 km, grouped by connected component."""
    shared_root(spark)
    pos = device_positions(spark, tables_dir).filter(numbers.is_finite(F.col("lat")) & numbers.is_finite(F.col("lon")))
    pos = pos.checkpoint()
    linked = connected_components(proximity_edges(pos)).withColumnRenamed("node", "device_id")
    labels = pos.join(linked, "device_id", "left").select("device_id", F.coalesce("component", "device_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("device_id", "group_id", "group_size")


def device_spatial_clusters(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Device positions grouped into ``k`` regions by k-means (Spark ML, k-means|| start).

    Returns each device with its cluster id, position and cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    shared_root(spark)
    pos = device_positions(spark, tables_dir).filter(numbers.is_finite(F.col("lat")) & numbers.is_finite(F.col("lon")))
    # Fitting and assigning both read the positions; the queue is parsed once for them.
    pos = pos.checkpoint()
    feats = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pos)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster INT, center_lat DOUBLE, center_lon DOUBLE",
    )
    out = model.transform(feats).select("device_id", "cluster", "lat", "lon")
    return out.join(F.broadcast(centres), "cluster").select(
        "device_id", "cluster", "lat", "lon", "center_lat", "center_lon"
    )


def pm25_anomaly_model(spark: SparkSession, tables_dir: str, train_share: float = 0.8, threshold: float = 3.5,
                       min_train: int = 30) -> DataFrame:
    """Per-device PM2.5 baseline learnt from history, scoring later readings.

    The history is every reading before the ``train_share`` quantile of event
    time.  Each device's baseline is its median and median absolute deviation
    (from quantile sketches, so a busy device is summarised without sorting
    its readings); later readings get the robust z-score
    0.6745 * (value - median) / MAD and are anomalies beyond ``threshold``.  If the history
    never deviates, any other value is one.  Readings of devices with fewer than ``min_train`` earlier
    ones have no baseline to judge them by: they are listed without a score.
    """
    # Four passes follow; they read the values back instead of parsing the queue each time.
    staged = work_dir(spark, "pm25-values")
    _pm25(spark, tables_dir).select("device_id", "origin", "token_pos", "event_time", "value").write.parquet(staged)
    vals = spark.read.parquet(staged)
    cutoff = vals.agg(F.percentile_approx(F.unix_micros("event_time"), train_share, 10_000)).first()[0]
    if cutoff is None:
        cutoff = 0
    tagged = vals.withColumn("_c", F.lit(cutoff))
    train = tagged.filter(F.unix_micros("event_time") < F.col("_c"))
    med = train.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_train"), F.percentile_approx("value", 0.5, 10_000).alias("baseline_median")
    ).filter(F.col("n_train") >= min_train)
    mad = train.join(med, "device_id").groupBy("device_id").agg(
        F.percentile_approx(F.abs(F.col("value") - F.col("baseline_median")), 0.5, 10_000).alias("baseline_mad")
    )
    base = med.join(mad, "device_id")
    scored = tagged.filter(F.unix_micros("event_time") >= F.col("_c")).join(base, "device_id", "left")
    z = F.when(F.col("baseline_mad") > 0, F.lit(0.6745) * (F.col("value") - F.col("baseline_median")) / F.col("baseline_mad"))
    return scored.select(
        "device_id", "origin", "token_pos", "event_time", "value", "baseline_median", "baseline_mad",
        z.alias("robust_z"),
        F.coalesce(F.when(F.col("baseline_mad") == 0, F.col("value") != F.col("baseline_median")).otherwise(F.abs(z) > threshold), F.lit(False))
        .alias("is_anomaly"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


# Reference SQL: hourly_device_means.
HOURLY_DEVICE_MEANS_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT device_id, date_trunc('hour', wall) AS hour, count(*) AS n_readings,
             avg(s_d0) AS mean_s_d0, avg(s_t0) AS mean_s_t0, avg(s_h0) AS mean_s_h0
           FROM reads WHERE device_id IS NOT NULL GROUP BY 1, 2""",
    )
)

# Reference SQL: gps_fix_quality.
GPS_FIX_QUALITY_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT device_id, count(*) AS n, count(*) FILTER (WHERE gps_fix = 1) AS n_fix,
             count(*) FILTER (WHERE NOT coalesce(has_fix, false)) AS n_no_fix_field,
             (count(*) FILTER (WHERE gps_fix = 1)) / count(*) AS fix_share, avg(gps_num) AS mean_sats
           FROM reads WHERE device_id IS NOT NULL GROUP BY device_id""",
    )
)

# Reference SQL: app_version_inventory.
APP_VERSION_INVENTORY_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT app, ver_app, count(*) AS n_readings, count(DISTINCT device_id) AS n_devices
           FROM reads GROUP BY app, ver_app""",
    )
)

# Reference SQL: device_activity_summary.
DEVICE_ACTIVITY_SUMMARY_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT device_id, arg_max(app, (wall, queued_at, part, off, token_pos)) AS app, count(*) AS n_readings,
             min(wall) AS first_event, max(wall) AS last_event, count(DISTINCT CAST(wall AS DATE)) AS n_days
           FROM reads WHERE device_id IS NOT NULL GROUP BY device_id""",
    )
)

# Reference SQL: top_devices_by_messages.
TOP_DEVICES_BY_MESSAGES_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT CAST(row_number() OVER (ORDER BY n_readings DESC, device_id) AS INTEGER) AS rank, device_id, n_readings
           FROM (SELECT device_id, count(*) AS n_readings FROM reads WHERE device_id IS NOT NULL GROUP BY device_id)
           ORDER BY n_readings DESC, device_id LIMIT 10""",
    )
)

# Reference SQL: latest_reading_per_device.
LATEST_READING_PER_DEVICE_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT device_id, max(wall) AS event_time,
             arg_max(location, (wall, queued_at, part, off, token_pos)) AS location,
             arg_max(s_d0, (wall, queued_at, part, off, token_pos)) AS s_d0,
             arg_max(origin, (wall, queued_at, part, off, token_pos)) AS origin
           FROM acc WHERE device_id IS NOT NULL GROUP BY device_id""",
    )
)

# Reference SQL: late_arrival_report.
LATE_ARRIVAL_REPORT_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT device_id, count(*) AS n, count(*) FILTER (WHERE lag_s > 60) AS n_late,
             count(*) FILTER (WHERE lag_s > 86400) AS n_very_late, max(lag_s) AS max_lag_s,
             quantile_disc(lag_s, 0.5) AS median_lag_s
           FROM (SELECT device_id,
                   (epoch_us(queued_at) - epoch_us(CAST(wall AS TIMESTAMPTZ))) / 1e6 AS lag_s FROM acc
                 WHERE device_id IS NOT NULL)
           GROUP BY device_id""",
    )
)

# Reference SQL: sensor_readings_long.
SENSOR_READINGS_LONG_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT r.device_id, r.wall AS event_time, r.origin, r.token_pos, f.key AS channel, f.num AS value
           FROM reads r JOIN fld f ON r.origin = f.origin AND r.token_pos = f.token_pos
           WHERE f.key LIKE 's\\_%' ESCAPE '\\' AND f.num IS NOT NULL""",
    )
)

# Reference SQL: daily_channel_stats.
DAILY_CHANNEL_STATS_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT CAST(r.wall AS DATE) AS day, f.key AS channel, count(*) AS n, min(f.num) AS min_value,
             max(f.num) AS max_value, avg(f.num) AS mean_value
           FROM reads r JOIN fld f ON r.origin = f.origin AND r.token_pos = f.token_pos
           WHERE f.key LIKE 's\\_%' ESCAPE '\\' AND isfinite(f.num) GROUP BY 1, 2""",
    )
)

# Reference SQL: geo_grid_counts.
GEO_GRID_COUNTS_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT floor(lat * 10) / 10 AS cell_lat, floor(lon * 10) / 10 AS cell_lon, count(*) AS n_readings,
             count(DISTINCT device_id) AS n_devices
           FROM reads WHERE isfinite(lat) AND isfinite(lon) GROUP BY 1, 2""",
    )
)

# Reference SQL: field_catalog.
FIELD_CATALOG_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT key, count(*) AS n_messages, count(*) FILTER (WHERE NOT is_filler AND num IS NOT NULL) AS n_number,
             count(*) FILTER (WHERE NOT is_filler AND num IS NULL) AS n_text,
             count(*) FILTER (WHERE is_filler) AS n_filler
           FROM fld GROUP BY key""",
    )
)

# Reference SQL: duplicate_message_report.
DUPLICATE_MESSAGE_REPORT_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT g.message, d.device_id, g.n_copies, g.first_origin, g.last_origin
           FROM (SELECT message, count(*) AS n_copies, arg_min(origin, (part, off, token_pos)) AS first_origin,
                   arg_max(origin, (part, off, token_pos)) AS last_origin, arg_min(origin, (part, off, token_pos)) AS o,
                   arg_min(token_pos, (part, off, token_pos)) AS tp
                 FROM msg WHERE message <> '' GROUP BY message HAVING count(*) >= 2) g
           LEFT JOIN (SELECT origin, token_pos, value AS device_id FROM fld WHERE key = 'device_id') d
             ON d.origin = g.o AND d.token_pos = g.tp""",
    )
)

# Reference SQL: queue_offset_gaps.
QUEUE_OFFSET_GAPS_SQL = (
    """
        SELECT topic, "partition", nxt_prev + 1 AS first_missing, nxt - 1 AS last_missing, nxt - nxt_prev - 1 AS n_missing
        FROM (SELECT topic, "partition", "offset" AS nxt,
                lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt_prev
              FROM (SELECT DISTINCT topic, "partition", "offset" FROM queue_records))
        WHERE nxt - nxt_prev > 1
    """
)

# Reference SQL: device_track_distances.
DEVICE_TRACK_DISTANCES_SQL = (
    with_ctes(
        STREAM_BASE + "," + GPS_FIXES,
        """SELECT device_id, day, count(*) AS n_fixes, coalesce(sum(step), 0.0) AS km
           FROM (SELECT device_id, day,
                   CASE WHEN lag(lat) OVER w IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(
                     pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
                     + cos(radians(lag(lat) OVER w)) * cos(radians(lat))
                       * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2)))) END AS step
                 FROM fixes WINDOW w AS (PARTITION BY device_id, day ORDER BY wall, part, off, token_pos))
           GROUP BY device_id, day""",
    )
)

# Reference SQL: stuck_sensor_runs.
STUCK_SENSOR_RUNS_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT device_id, channel, min(wall) AS run_start, max(wall) AS run_end, count(*) AS length,
             any_value(value) AS value
           FROM (SELECT *, row_number() OVER (PARTITION BY device_id, channel ORDER BY wall, part, off, token_pos)
                   - row_number() OVER (PARTITION BY device_id, channel, value ORDER BY wall, part, off, token_pos) AS grp
                 FROM (SELECT r.device_id, f.key AS channel, f.num AS value, r.wall, r.part, r.off, r.token_pos
                       FROM reads r JOIN fld f ON r.origin = f.origin AND r.token_pos = f.token_pos
                       WHERE r.device_id IS NOT NULL AND f.key LIKE 's\\_%' ESCAPE '\\' AND f.num IS NOT NULL
                         AND f.key NOT IN ('s_1', 's_2', 's_3')))
           GROUP BY device_id, channel, value, grp HAVING count(*) >= 5""",
    )
)

# Reference SQL: pm25_outliers_per_device.
PM25_OUTLIERS_PER_DEVICE_SQL = (
    with_ctes(
        STREAM_BASE + "," + PM25_VALUES,
        """SELECT p.device_id, p.origin, p.token_pos, p.wall AS event_time, p.value, (p.value - s.m) / s.sd AS z
           FROM pm p JOIN (SELECT device_id, avg(value) AS m, stddev_pop(value) AS sd, count(*) AS n
                           FROM pm GROUP BY device_id) s ON p.device_id = s.device_id
           WHERE s.n >= 30 AND s.sd > 0 AND abs(p.value - s.m) > 3 * s.sd""",
    )
)

# Reference SQL: hourly_gap_fill.
HOURLY_GAP_FILL_SQL = (
    with_ctes(
        STREAM_BASE + """, means AS (
             SELECT device_id, date_trunc('hour', wall) AS hour, avg(s_d0) AS v FROM reads
             WHERE device_id IS NOT NULL GROUP BY 1, 2 HAVING avg(s_d0) IS NOT NULL
           ), grid AS (
             SELECT device_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
             FROM means GROUP BY device_id
           ), full_ AS (
             SELECT g.device_id, g.hour, m.v, epoch(g.hour) AS t,
               last_value(CASE WHEN m.v IS NOT NULL THEN epoch(g.hour) END IGNORE NULLS) OVER wb AS pt,
               last_value(m.v IGNORE NULLS) OVER wb AS pv,
               first_value(CASE WHEN m.v IS NOT NULL THEN epoch(g.hour) END IGNORE NULLS) OVER wa AS qt,
               first_value(m.v IGNORE NULLS) OVER wa AS qv
             FROM grid g LEFT JOIN means m ON g.device_id = m.device_id AND g.hour = m.hour
             WINDOW wb AS (PARTITION BY g.device_id ORDER BY g.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    wa AS (PARTITION BY g.device_id ORDER BY g.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
           )""",
        """SELECT device_id, hour, coalesce(v, pv + (qv - pv) * (t - pt) / (qt - pt)) AS s_d0, v IS NULL AS filled
           FROM full_""",
    )
)

# Reference SQL: pm25_weather_regression.
PM25_WEATHER_REGRESSION_SQL = (
    with_ctes(
        STREAM_BASE,
        """SELECT app, n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_t0, b2 AS coef_h0,
             CASE WHEN cyy > 0 THEN 1 - (cyy - b1 * c1y - b2 * c2y) / cyy END AS r2
           FROM (SELECT *, CASE WHEN c11 * c22 - c12 * c12 <> 0 THEN (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) END AS b1,
                   CASE WHEN c11 * c22 - c12 * c12 <> 0 THEN (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) END AS b2
                 FROM (SELECT app, count(*) AS n, avg(s_t0) AS m1, avg(s_h0) AS m2, avg(s_d0) AS my,
                         covar_pop(s_t0, s_t0) AS c11, covar_pop(s_h0, s_h0) AS c22, covar_pop(s_t0, s_h0) AS c12,
                         covar_pop(s_t0, s_d0) AS c1y, covar_pop(s_h0, s_d0) AS c2y, covar_pop(s_d0, s_d0) AS cyy
                       FROM reads WHERE app IS NOT NULL AND isfinite(s_d0) AND isfinite(s_t0) AND isfinite(s_h0)
                       GROUP BY app HAVING count(*) >= 3))""",
    )
)
