"""Jobs over the access-log topic landed as Kafka records.

Every job takes ``(spark, tables_dir)`` where the folder holds
``log_messages.parquet`` (landed records) and ``topic_partitions.parquet``
(the topic's partition list).  The shared steps are:

1. read the ``access-log`` records with the declared record schema;
2. decode every payload and collapse repeated landings (``LogTopic``);
3. for window jobs, compute the per-partition watermark before every row
   (arrival order ``(arrival, partition, offset)``) and the final watermark.

Defaults follow the log job: 2-hour windows, a 10-minute disorder bound and
no allowed lateness.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.functions.payload import payload_fields
from eventlens.operators import records as rec
from eventlens.operators import windows as win
from eventlens.operators.eventtime import (
    PartitionWatermark,
    assign_tumbling_window,
    closed_flag,
    late_flag,
    partition_watermark,
    window_closing_rows,
    window_end,
)
from eventlens.operators.sessions import client_sessions, concurrent_sessions, successes_after_failures
from eventlens.plans.materialize import reuse, write_parquet
from eventlens.plans.partitioning import spread
from eventlens.session import run_dir, use_utc
from eventlens.sources.kafka import RECORD_KEY, distinct_records, read_landed, topic_partitions
from eventlens.sources.tables import table_path

LOG_TOPIC = "access-log"
WINDOW_MS = 7_200_000
DELAY_MS = 600_000
SESSION_GAP_MS = 1_800_000
DAY_MS = 86_400_000

# Observations of the last run of jobs that report a count besides their rows.
REPORTS: dict[str, Observation] = {}


@dataclass
class LogTopic:
    """The decoded access-log topic of one tables folder."""

    spark: SparkSession
    tables_dir: str
    materialize: bool = True

    def __post_init__(self) -> None:
        use_utc(self.spark)

    @cached_property
    def records(self) -> DataFrame:
        return read_landed(self.spark, table_path(self.tables_dir, "log_messages"), LOG_TOPIC)

    @cached_property
    def classified(self) -> DataFrame:
        df = rec.classify_log_records(spread(self.records))
        return reuse(df) if self.materialize else df

    @cached_property
    def valid(self) -> DataFrame:
        return rec.valid_log_rows(self.classified)

    @cached_property
    def rejected(self) -> DataFrame:
        return rec.rejected_log_rows(self.classified)

    @cached_property
    def listed_partitions(self) -> DataFrame:
        return topic_partitions(self.spark, table_path(self.tables_dir, "topic_partitions"), LOG_TOPIC)

    def watermarked(self, delay_ms: int = DELAY_MS, rows: DataFrame | None = None) -> PartitionWatermark:
        """Valid rows with ``watermark_ms`` before each row, and the final watermark."""
        return partition_watermark(
            self.valid if rows is None else rows,
            self.listed_partitions,
            delay_ms=delay_ms,
            splits_from=self.records.select(F.col("timestamp").alias("arrival")),
        )

    def flagged(
        self,
        *,
        delay_ms: int = DELAY_MS,
        size_ms: int = WINDOW_MS,
        allowed_lateness_ms: int = 0,
        rows: DataFrame | None = None,
    ) -> tuple[DataFrame, int | None]:
        """Rows with window, watermark, ``is_late`` and ``window_closed`` columns."""
        wm = self.watermarked(delay_ms, rows)
        df = assign_tumbling_window(wm.rows, "occur_ms", size_ms)
        df = df.withColumn("is_late", late_flag("window_start_ms", "watermark_ms", size_ms, allowed_lateness_ms))
        df = df.withColumn(
            "window_closed", closed_flag("window_start_ms", wm.final_watermark_ms, size_ms, allowed_lateness_ms)
        )
        return df, wm.final_watermark_ms


def closed_window_activity(flagged: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Window activity over on-time rows of closed windows."""
    on_time = flagged.where(~F.col("is_late") & F.col("window_closed"))
    return win.window_activity(on_time, size_ms)


# --- decode and quarantine -------------------------------------------------------------------


def json_log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log rows, one per distinct valid record."""
    return LogTopic(spark, tables_dir).valid


def json_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that cannot become a log row, with its reason, written to a quarantine table."""
    topic = LogTopic(spark, tables_dir)
    return write_parquet(topic.rejected, f"{run_dir(spark, 'json_log_quarantine')}/quarantine")


def log_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per partition and reason."""
    return rec.reject_summary(LogTopic(spark, tables_dir, materialize=False).rejected)


def event_time_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row's event time taken from its payload, as a timestamp."""
    valid = LogTopic(spark, tables_dir, materialize=False).valid
    return rec.with_event_time(valid).select("partition", "offset", "occur_ms", "event_ts")


def tumbling_window_assign(
    spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_MS, offset_ms: int = 0
) -> DataFrame:
    """Each valid row with its epoch-aligned tumbling window."""
    valid = LogTopic(spark, tables_dir, materialize=False).valid
    return assign_tumbling_window(valid, "occur_ms", size_ms, offset_ms).select(
        "partition", "offset", "occur_ms", "window_start_ms", "window_end_ms"
    )


def keyed_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per joined key ``ip#name``."""
    return win.key_count(LogTopic(spark, tables_dir, materialize=False).valid)


def log_window_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ips per event name and 2-hour window, all valid rows."""
    valid = LogTopic(spark, tables_dir, materialize=False).valid
    return win.window_distinct_ips(assign_tumbling_window(valid, "occur_ms", WINDOW_MS))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of arrival delay per partition, to choose a disorder bound."""
    return rec.arrival_delay_quantiles(LogTopic(spark, tables_dir, materialize=False).valid)


# --- partitions and landing -------------------------------------------------------------------


def partition_low_watermark(spark: SparkSession, tables_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Each listed partition's event-time progress and whether it holds the watermark back."""
    topic = LogTopic(spark, tables_dir, materialize=False)
    per = topic.valid.groupBy("partition").agg(F.count(F.lit(1)).alias("valid_rows"), F.max("occur_ms").alias("max_occur_ms"))
    listed = topic.listed_partitions
    joined = listed.join(per, "partition", "left").select(
        "partition",
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        "max_occur_ms",
        F.try_subtract(F.col("max_occur_ms"), F.lit(delay_ms).cast("long")).alias("watermark_ms"),
    )
    # The listed partitions form a small fixed table, so one window over it is cheap.
    everything = Window.partitionBy()
    least = F.min("watermark_ms").over(everything)
    missing = F.count_if(F.col("watermark_ms").isNull()).over(everything)
    return joined.select(
        "partition",
        "valid_rows",
        "max_occur_ms",
        "watermark_ms",
        F.when(missing > 0, F.col("watermark_ms").isNull()).otherwise(F.col("watermark_ms") == least).alias("is_slowest"),
    )


def partition_offset_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed partition of each topic: distinct records, offset range and last arrival."""
    logs = read_landed(spark, table_path(tables_dir, "log_messages"))
    notes = read_landed(spark, table_path(tables_dir, "text_messages"))
    parts = spark.read.parquet(table_path(tables_dir, "topic_partitions"))
    return rec.offset_progress(logs.unionByName(notes), parts)


def merge_new_records(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """Add the records whose key is not yet in the clean table at ``table``.

    Landed records never change, so merging is an insert of unseen keys; the
    incoming copies are collapsed first.  Running it again adds nothing.
    """
    incoming = distinct_records(records)
    try:
        existing = spark.read.parquet(table).select(*RECORD_KEY)
        fresh = incoming.join(existing, RECORD_KEY, "left_anti").select(*records.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh = incoming  # first run: the table does not exist yet
    fresh.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def log_dedup_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log records merged into a clean table, each record once."""
    table = f"{run_dir(spark, 'log_dedup_landing')}/records"
    records = read_landed(spark, table_path(tables_dir, "log_messages"))
    return merge_new_records(spark, table, records)


# --- windows and lateness ---------------------------------------------------------------------


def log_window_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per ip, name and closed 2-hour window, on-time count and latest time.

    Late rows are dropped; each closed window is written once to a results
    table, which is returned.  Undecodable records are written to a quarantine
    beside it, with their reasons.
    """
    topic = LogTopic(spark, tables_dir)
    flagged, _ = topic.flagged()
    out = run_dir(spark, "log_window_activity")
    write_parquet(topic.rejected, f"{out}/quarantine")
    return write_parquet(closed_window_activity(flagged), f"{out}/windows")


def log_surge_alerts(spark: SparkSession, tables_dir: str, history: int = 12, factor: int = 3) -> DataFrame:
    """Client ips whose count in a window is over ``factor`` times the mean of their ``history`` latest active ones.

    One ip has at most one row per window here, so the ordering stays small
    however many events the ip sends.  The alerts are written to their own table.
    """
    active = log_window_activity(spark, tables_dir).where(F.col("ip").isNotNull())
    active = active.groupBy("window_start_ms", "window_end_ms", "ip").agg(F.sum("event_count").alias("event_count"))
    before = Window.partitionBy("ip").orderBy("window_start_ms").rowsBetween(-history, -1)
    counted = active.withColumns({"previous_events": F.sum("event_count").over(before), "_windows": F.count("*").over(before)})
    alerts = counted.where((F.col("_windows") == history) & (F.col("event_count") * history > F.col("previous_events") * factor))
    return write_parquet(alerts.drop("_windows"), f"{run_dir(spark, 'log_surge_alerts')}/alerts")


def log_client_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each client ip's sessions: its events with no more than ``gap_ms`` between neighbours."""
    sessions = client_sessions(LogTopic(spark, tables_dir, materialize=False).valid, gap_ms)
    return sessions.select("ip", "session_start_ms", "session_end_ms", "event_count", "distinct_names")


def log_peak_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2-hour window, the most clients in session at the same moment and when that was first reached."""
    return concurrent_sessions(log_client_sessions(spark, tables_dir), WINDOW_MS)


def log_breakin_alerts(
    spark: SparkSession, tables_dir: str, failure: str = "ssh-fail", success: str = "login", least: int = 3, span_ms: int = WINDOW_MS
) -> DataFrame:
    """Logins of a client ip right after a run of failed attempts, as after a guessed password."""
    valid = LogTopic(spark, tables_dir, materialize=False).valid
    return successes_after_failures(valid, failure=failure, success=success, least=least, span_ms=span_ms)


def log_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and value types the log producers send, in how many records, and between which arrivals."""
    use_utc(spark)
    records = read_landed(spark, table_path(tables_dir, "log_messages"), LOG_TOPIC)
    distinct = distinct_records(records.select("topic", "partition", "offset", "timestamp", "value"), RECORD_KEY)
    return payload_fields(distinct.select("timestamp", "value")).groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival")
    )


def log_window_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closed window: rows counted, rows lost as late, and when and by which partition it was closed."""
    topic = LogTopic(spark, tables_dir)
    flagged, _ = topic.flagged()
    counts = reuse(
        flagged.where("window_closed").groupBy("window_start_ms", "window_end_ms").agg(
            F.count_if(~F.col("is_late")).alias("on_time_rows"), F.count_if(F.col("is_late")).alias("late_rows")
        )
    )
    listed = [r[0] for r in topic.listed_partitions.collect()]  # a topic has few partitions
    closing = window_closing_rows(topic.valid, counts, listed, delay_ms=DELAY_MS, size_ms=WINDOW_MS)
    return counts.join(closing, "window_end_ms").select(
        "window_start_ms",
        "window_end_ms",
        "on_time_rows",
        "late_rows",
        "closed_at",
        "closed_by",
        (F.unix_millis("closed_at") - F.col("window_end_ms")).alias("delay_ms"),
    )


def closed_window_emit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed windows counting every row they received (nothing dropped as late)."""
    topic = LogTopic(spark, tables_dir)
    flagged, _ = topic.flagged()
    return win.window_activity(flagged.where(F.col("window_closed")), WINDOW_MS)


def late_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows whose window was still open when they arrived; the dropped count is observed."""
    topic = LogTopic(spark, tables_dir)
    flagged, _ = topic.flagged()
    obs = Observation("late_drop")
    REPORTS["late_drop"] = obs
    observed = flagged.observe(obs, F.count_if(F.col("is_late")).alias("dropped_rows"))
    return observed.where(~F.col("is_late")).select("partition", "offset", "ip", "name", "occur_ms")


def late_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("is_late")).select(
        "partition", "offset", "arrival", "ip", "name", "occur_ms", "window_start_ms", "watermark_ms"
    )


def log_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrived after their window closed, written to their own table."""
    topic = LogTopic(spark, tables_dir)
    flagged, _ = topic.flagged()
    return write_parquet(late_rows(flagged), f"{run_dir(spark, 'log_late_rows')}/late")


def log_late_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and late rows per partition and arrival hour, with the greatest lag of late rows."""
    topic = LogTopic(spark, tables_dir)
    flagged, _ = topic.flagged()
    lag = F.when(F.col("is_late"), F.col("watermark_ms") - F.col("occur_ms"))
    return flagged.groupBy("partition", F.date_trunc("hour", "arrival").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.col("is_late")).cast("long").alias("late_rows"),
        F.max(lag).alias("max_lag_ms"),
    )


def log_window_allowed_lateness(spark: SparkSession, tables_dir: str, allowed_lateness_ms: int = 0) -> DataFrame:
    """Window activity accepting rows up to an allowed lateness; later rows go to their own output."""
    topic = LogTopic(spark, tables_dir)
    flagged, _ = topic.flagged(allowed_lateness_ms=allowed_lateness_ms)
    out = run_dir(spark, "log_window_allowed_lateness")
    write_parquet(late_rows(flagged), f"{out}/late")
    return write_parquet(closed_window_activity(flagged), f"{out}/windows")


def log_window_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per joined key ``ip#name`` and closed 2-hour window, with no disorder bound."""
    topic = LogTopic(spark, tables_dir)
    flagged, _ = topic.flagged(delay_ms=0)
    on_time = flagged.where(~F.col("is_late") & F.col("window_closed"))
    return win.window_key_count(on_time, WINDOW_MS)


def upsert_windows(spark: SparkSession, table: str, updates: DataFrame) -> DataFrame:
    """Upsert window rows into the results table at ``table`` on the window key.

    New keys are inserted and existing keys take the new row.  The table is
    partitioned by window day, and only the days that ``updates`` touches are
    written again: each gets a new ``version`` beside its old one.  A version
    counts once its marker is written to ``<table>_commits``, so a run that
    dies while its files appear leaves the last complete rows readable.
    """
    key = ["window_start_ms", "ip", "name"]
    updates = reuse(updates.withColumn("day", F.floor(F.col("window_start_ms") / DAY_MS)))
    days = updates.select("day").distinct()
    merged, version = updates, 0
    stored = _stored_windows(spark, table, updates.schema)
    if stored is not None:
        # Unfinished versions keep their number.
        version = int(stored.agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]) + 1
        existing = _latest_days(stored, _finished(spark, table)).join(days, "day", "left_semi")
        cond = [existing[k].eqNullSafe(updates[k]) for k in key]
        merged = existing.join(updates, cond, "left_anti").unionByName(updates)
    # Tasks hold whole days where these are small; a large day is split over several.
    merged = merged.withColumn("version", F.lit(version).cast("long")).hint("rebalance", "day")
    merged.write.mode("append").partitionBy("day", "version").parquet(table)
    spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{table}_commits")
    return read_windows(spark, table, updates.schema)


def read_windows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current rows of a results table with the columns ``schema``, its ``day`` included."""
    return _latest_days(_stored_windows(spark, table, schema), _finished(spark, table)).drop("day")


def _stored_windows(spark: SparkSession, table: str, schema: StructType) -> DataFrame | None:
    """All versions of the results table, or None before its first run."""
    try:
        return spark.read.schema(StructType([*schema.fields, StructField("version", LongType())])).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _finished(spark: SparkSession, table: str) -> DataFrame:
    """The versions that were written completely."""
    try:
        return spark.read.schema("version long").parquet(f"{table}_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "version long")


def _latest_days(stored: DataFrame, finished: DataFrame) -> DataFrame:
    """The rows of each day's greatest finished version."""
    whole = stored.join(finished, "version", "left_semi")
    latest = whole.groupBy("day").agg(F.max("version").alias("version"))
    return stored.join(latest, ["day", "version"], "left_semi").drop("version")


def correct_windows(spark: SparkSession, table: str, flagged: DataFrame) -> DataFrame:
    """Add the late rows to the published windows of the results table; returns every count that this changes.

    Both counts come from the log rows themselves, so a second run changes nothing.
    """
    counted = flagged.where("window_closed").groupBy("window_start_ms", "ip", "name").agg(
        F.count_if(~F.col("is_late")).alias("published_count"),
        F.count_if("is_late").alias("late_count"),
        F.max("occur_ms").alias("last_occur_ms"),
    )
    changed = reuse(counted.where("late_count > 0").select(
        "window_start_ms",
        window_end("window_start_ms", WINDOW_MS).alias("window_end_ms"),
        "ip",
        "name",
        "published_count",
        "late_count",
        (F.col("published_count") + F.col("late_count")).alias("corrected_count"),
        "last_occur_ms",
    ))
    upsert_windows(spark, table, changed.select(*win.ACTIVITY_COLUMNS[:-1], F.col("corrected_count").alias("event_count")))
    return changed


def log_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the closed windows, then repair them with the rows that arrived too late; the changed counts."""
    flagged, _ = LogTopic(spark, tables_dir).flagged()
    flagged = reuse(flagged)
    table = f"{run_dir(spark, 'log_window_corrections')}/results"
    upsert_windows(spark, table, closed_window_activity(flagged))
    return correct_windows(spark, table, flagged)


def log_window_activity_merge(spark: SparkSession, tables_dir: str, cut: dt.datetime | None = None) -> DataFrame:
    """Keep a results table current: upsert closed windows of records before ``cut``, then of all.

    Without ``cut`` the midpoint of the arrival range is used.
    """
    use_utc(spark)
    table = f"{run_dir(spark, 'log_window_activity_merge')}/results"
    topic = LogTopic(spark, tables_dir)
    if cut is None:
        bounds = topic.valid.agg(F.min("arrival").alias("lo"), F.max("arrival").alias("hi")).first()
        if bounds["lo"] is None:
            cut = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        else:
            cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    early = topic.valid.where(F.col("arrival") < F.lit(cut))
    first, _ = topic.flagged(rows=early)
    upsert_windows(spark, table, closed_window_activity(first))
    second, _ = topic.flagged()
    return upsert_windows(spark, table, closed_window_activity(second))
