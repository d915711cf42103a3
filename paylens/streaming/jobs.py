"""Structured Streaming jobs: bronze ingest, velocity scoring and alerts,
the silver merge, the running daily report and incremental gold refresh.

Every job takes a streaming DataFrame of landing rows (see
``paylens.sources.landing.stream_landing_files``), a sink table and a
checkpoint folder, and returns the started ``StreamingQuery``. The
checkpoint records which files were consumed, the state of open windows and
the watermark, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import logging
import time
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from paylens.operators import cleanse, merge, quality, reports
from paylens.operators.velocity import scored_velocity
from paylens.plans.jobs import GOLD_CLUSTER, SILVER_STAMPED_COLUMNS, silver_rows
from paylens.schema import DAILY_REPORT_COLUMNS
from paylens.settings import DEFAULT_SETTINGS, Settings
from paylens.sources.tables import overwrite_partitions, tag_table, write_table

log = logging.getLogger(__name__)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
DIRECT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (off-heap, spills to local disk,
    changelog checkpoints) unless the session already names a provider.

    Velocity state holds one entry per sender and open window, which grows
    with the number of active accounts; the default in-memory provider keeps
    it all on the executor heap. The provider is fixed by a query's first
    checkpoint, so this must run before a new query starts.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _is_local(spark: SparkSession, path: str) -> bool:
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return (urlsplit(path).scheme or urlsplit(default).scheme) == "file"


@contextmanager
def stream_settings(spark: SparkSession, checkpoint: str, **others: str) -> Iterator[None]:
    """Settings for the streams started inside; a stream keeps those that it starts with.

    A micro-batch writes several small files to its checkpoint. On a local or
    mounted disk, Spark's usual way starts a process for each step of that,
    which takes longer than the rows of a small landing file, so files are
    written directly there. A session that names a way keeps it. ``others`` are
    more settings.
    """
    wanted = dict(others)
    if spark.conf.get(FILE_MANAGER, None) is None and _is_local(spark, checkpoint):
        wanted[FILE_MANAGER] = DIRECT_FILES
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def initialized(query: StreamingQuery) -> StreamingQuery:
    """The query, once it has made its sources.

    They are made after the start and read the session's settings then, so
    ``stream_settings`` must hold until that is done.
    """
    while query.isActive and query.status["message"].startswith("Initializing"):
        time.sleep(0.01)
    return query


def state_partitions(spark: SparkSession) -> dict[str, str]:
    """The setting for how many partitions a stream's state has.

    Every micro-batch loads and commits each of them, however little it changes,
    so there are no more than cores (8 at least). A stream that resumes keeps the
    number of its first start.
    """
    partitions = "spark.sql.shuffle.partitions"
    most = max(8, spark.sparkContext.defaultParallelism)
    return {partitions: str(min(int(spark.conf.get(partitions)), most))}


def measured_broadcasts(spark: SparkSession) -> dict[str, str]:
    """Settings under which a join's side is only broadcast once its size has been measured.

    Before it runs, Spark takes a side to be as large as its compressed files,
    so it may send many times the session's limit through its driver.
    """
    planned, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    return {planned: "-1", measured: spark.conf.get(measured, None) or spark.conf.get(planned)}


def _trigger(writer, interval: str):
    """``once`` (or ``available``) drains every available file and stops;
    anything else is a processing-time interval."""
    if interval in ("once", "available", "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def start_table_sink(
    df: DataFrame,
    table: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: str = DEFAULT_SETTINGS.trigger_interval,
    layer: str | None = None,
) -> StreamingQuery:
    """Writes a stream to a table with a checkpoint and returns the query.

    ``append`` uses the file sink, which commits each micro-batch's files
    exactly once. ``complete`` (a running aggregate whose full result is
    re-emitted every micro-batch) replaces the table's content per
    micro-batch through ``foreachBatch``; a replayed batch rewrites the same
    content.
    """
    if output_mode == "append":
        writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        with stream_settings(df.sparkSession, checkpoint, **state_partitions(df.sparkSession)):
            query = initialized(_trigger(writer, trigger).toTable(table))
        if layer:
            tag_table(df.sparkSession, table, layer=layer)
        return query
    if output_mode != "complete":
        raise ValueError(f"unsupported output mode for a table sink: {output_mode}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table, mode="overwrite", layer=layer)

    writer = df.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    with stream_settings(df.sparkSession, checkpoint, **state_partitions(df.sparkSession)):
        return initialized(_trigger(writer, trigger).start())


def start_bronze_stream(
    landing: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = DEFAULT_SETTINGS.trigger_interval,
) -> StreamingQuery:
    """Appends landing rows to the bronze table as files arrive, stamping each
    micro-batch with its run time; flags become integers (others NULL)."""
    rows = cleanse.stamp_ingestion(cleanse.cast_flags(landing))
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    with stream_settings(landing.sparkSession, checkpoint):
        query = initialized(_trigger(writer, trigger).toTable(table))
    tag_table(landing.sparkSession, table, layer="bronze", comment="Raw landing transactions with load stamps")
    return query


def velocity_stream(silver_stream: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Scored sliding-window velocity over a stream of silver rows, with the
    allowed lateness as watermark; windows are final once it passes them."""
    timed = silver_stream.where(F.col("event_time").isNotNull()).withWatermark(
        "event_time", settings.watermark_delay
    )
    return scored_velocity(timed, settings)


def start_velocity_stream(
    landing: DataFrame,
    table: str,
    checkpoint: str,
    settings: Settings = DEFAULT_SETTINGS,
    trigger: str = DEFAULT_SETTINGS.trigger_interval,
    alerts_only: bool = False,
) -> StreamingQuery:
    """Cleans and masks landing rows, keeps velocity windows as state and
    appends each window to ``table`` once the watermark closes it. With
    ``alerts_only`` only suspicious windows are appended (the alert sink).
    The query's progress reports ``numRowsDroppedByWatermark`` per batch.

    Late rows are judged by the watermark of all earlier micro-batches. Spark
    does that for queries with a single stateful operator, if told that there
    are no more; otherwise its filter lags one batch behind."""
    spark = landing.sparkSession
    use_rocksdb_state(spark)
    scored = velocity_stream(silver_rows(landing, settings), settings)
    if alerts_only:
        scored = scored.where(F.col("is_suspicious"))
    writer = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    alone = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    with stream_settings(spark, checkpoint, **state_partitions(spark), **alone):
        return initialized(_trigger(writer, trigger).toTable(table))


class LateRowsListener(StreamingQueryListener):
    """Logs, per micro-batch of every stateful query, how many late (row,
    window) pairs the watermark dropped, and keeps the most recent counts
    (``history`` entries) per query for dashboards and tests."""

    def __init__(self, history: int = 1000):
        self.recent: dict[str, deque] = {}
        self.history = history

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in (progress.stateOperators or []))
        self.recent.setdefault(str(progress.id), deque(maxlen=self.history)).append((progress.batchId, dropped))
        if dropped:
            log.info("query %s batch %d: %d late pairs dropped", progress.name or progress.id, progress.batchId, dropped)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def dropped_by_watermark(query: StreamingQuery) -> list[int]:
    """Late (row, window) pairs dropped per micro-batch of a finished query,
    from its recent progress reports."""
    out = []
    for progress in query.recentProgress:
        ops = progress.stateOperators or []
        out.append(sum(op.numRowsDroppedByWatermark for op in ops))
    return out


class SilverMerge:
    """``foreachBatch`` handler: check the silver rules on the bronze rows of
    each micro-batch (a fail rule stops the stream), then clean, mask and
    insert-only merge them into the silver table.

    Files of one micro-batch are merged in the order in which they landed, so the
    table doesn't depend on how many there are.

    Each micro-batch has a partition of its own, ``merge_batch``. A batch that
    runs again, after a crash that left all, part or none of its rows, is
    compared with the other batches only and replaces that partition. Stored
    rows outside the batch's range of steps can't match, so Parquet statistics
    let the comparison skip their files.
    """

    def __init__(self, table: str, rules: list[quality.Rule], settings: Settings = DEFAULT_SETTINGS):
        self.table = table
        self.rules = quality.select_rules(rules, settings.silver_rules)
        self.settings = settings

    def ensure_table(self, spark: SparkSession, schema) -> None:
        if not spark.catalog.tableExists(self.table):
            empty = spark.createDataFrame([], schema).withColumn("merge_batch", F.lit(None).cast("bigint"))
            empty.write.format("parquet").partitionBy("merge_batch").saveAsTable(self.table)
            tag_table(spark, self.table, layer="silver", comment="Validated, pseudonymized transactions")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if "ingestion_timestamp" not in batch.columns:
            batch = cleanse.stamp_ingestion(batch)
        checked = quality.apply_rules(batch, self.rules).rows
        rows = cleanse.stamp_processing(silver_rows(checked, self.settings)).select(*SILVER_STAMPED_COLUMNS)
        self.ensure_table(batch.sparkSession, rows.schema)
        if "file_time" in rows.columns:
            rows = merge.replay_insert_only(rows, self.settings.merge_keys, "file_time")
        first, last = rows.agg(F.min("step"), F.max("step")).first()
        others = batch.sparkSession.table(self.table).where(
            (F.col("merge_batch") != batch_id) & F.col("step").between(F.lit(first), F.lit(last))
        )
        new = merge.insert_only_rows(rows, others, self.settings.merge_keys)
        overwrite_partitions(new.withColumn("merge_batch", F.lit(batch_id).cast("bigint")), self.table)


def start_silver_merge_stream(
    bronze_stream: DataFrame,
    handler: SilverMerge,
    checkpoint: str,
    trigger: str = DEFAULT_SETTINGS.trigger_interval,
) -> StreamingQuery:
    """Streams bronze rows through ``handler`` one micro-batch at a time."""
    spark = bronze_stream.sparkSession
    writer = bronze_stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    with stream_settings(spark, checkpoint, **measured_broadcasts(spark)):
        return initialized(_trigger(writer, trigger).start())


def running_daily_report(silver_stream: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """The daily report as running state with no watermark (late rows always
    count). Exact distinct counts cannot be kept on a stream, so senders and
    recipients are estimated by HyperLogLog sketches of 2^``sketch_bits``
    registers. With 14 the standard error is under 1%, and small numbers are
    exact.
    """
    grouped = silver_stream.withColumnRenamed("type", "transaction_type").groupBy(
        "transaction_date", "transaction_type"
    )
    agg = grouped.agg(
        *reports.daily_measures(),
        F.hll_sketch_estimate(F.hll_sketch_agg("nameOrig", sketch_bits)).alias("unique_originators"),
        F.hll_sketch_estimate(F.hll_sketch_agg("nameDest", sketch_bits)).alias("unique_recipients"),
    )
    return reports.with_rates(agg).select(*DAILY_REPORT_COLUMNS)


def start_daily_report_stream(
    landing: DataFrame,
    table: str,
    checkpoint: str,
    settings: Settings = DEFAULT_SETTINGS,
    trigger: str = DEFAULT_SETTINGS.trigger_interval,
) -> StreamingQuery:
    """Keeps the approximate daily report as state and rewrites the report
    table after every micro-batch (one row per date and type, so small)."""
    use_rocksdb_state(landing.sparkSession)
    report = running_daily_report(silver_rows(landing, settings))
    return start_table_sink(report, table, checkpoint, "complete", trigger, layer="gold")


class IncrementalDailyReport:
    """``foreachBatch`` handler: store a batch's clean rows in a silver table
    partitioned by date and batch, then recompute and replace only the report
    partitions of the dates the batch touched. Other dates stay as stored and
    readable; late rows update their old dates.

    Both writes replace partitions, so a micro-batch that runs again after a
    failure overwrites its own rows instead of adding them twice.
    """

    def __init__(self, silver_table: str, report_table: str, settings: Settings = DEFAULT_SETTINGS):
        self.silver_table = silver_table
        self.report_table = report_table
        self.settings = settings

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clean = silver_rows(batch, self.settings).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            if not spark.catalog.tableExists(self.silver_table):
                write_table(clean, self.silver_table, mode="overwrite", partition_by=["transaction_date", "batch_id"])
            else:
                overwrite_partitions(clean, self.silver_table)
            # The touched dates: at most one value per calendar day.
            dates = [r[0] for r in clean.select("transaction_date").distinct().collect()]
        finally:
            clean.unpersist()
        if not dates:
            return
        silver = spark.table(self.silver_table).drop("batch_id")
        known = [d for d in dates if d is not None]
        touched = F.col("transaction_date").isin(known) if known else F.lit(False)
        if None in dates:
            touched = touched | F.col("transaction_date").isNull()
        report = reports.daily_report(silver.where(touched))
        if not spark.catalog.tableExists(self.report_table):
            write_table(report, self.report_table, mode="overwrite", partition_by=["transaction_date"],
                        cluster_by=GOLD_CLUSTER, layer="gold")
        else:
            overwrite_partitions(report, self.report_table, cluster_by=list(GOLD_CLUSTER))


def start_incremental_daily_stream(
    landing: DataFrame,
    handler: IncrementalDailyReport,
    checkpoint: str,
    trigger: str = DEFAULT_SETTINGS.trigger_interval,
) -> StreamingQuery:
    writer = landing.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    with stream_settings(landing.sparkSession, checkpoint):
        return initialized(_trigger(writer, trigger).start())
