"""Structured Streaming ingestion of raw logs into the stored cleaned tables.

Each micro-batch is cleaned like the batch job and upserted by key with the
incremental merge (``fitlake.plans.incremental``), using the streaming epoch
id and the stream's own id as the batch id. Spark replays an epoch with the same rows after a failure
and the merge of an epoch id is idempotent, so the stored table is exactly
once. Summaries get the changes that the batch makes to them. Progress (source offsets) lives in the query's checkpoint; the
deduplication state is the stored table itself, so it never has to fit in
executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fitlake.functions import strict_date
from fitlake.plans import incremental as inc
from fitlake.schemas import RAW_SCHEMAS, CleaningRule


# Files taken per micro-batch unless a caller asks otherwise, so a large
# backlog is worked off in bounded batches instead of one huge first batch.
FILES_PER_BATCH = 1000

# Streams that remember keys keep them in RocksDB, in memory and on local disk;
# Spark's default store holds every key as an object in the executor's heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def raw_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Raw parquet files arriving in ``folder`` as a stream, with the table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class RollupTarget:
    """A summary that a stream keeps current, and its folder."""

    rollup: inc.Rollup
    summary_path: str


def epoch_name(spark: SparkSession, epoch_id: int) -> str:
    """A batch id for an epoch of the running stream. Epochs start from 0 in every new stream; its id keeps them apart."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id:012d}"


def batch_writer(
    table: inc.KeyedTable,
    prepare: Callable[[DataFrame], DataFrame],
    targets: Sequence[RollupTarget] = (),
    after: Callable[[SparkSession], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: clean, merge by key, refresh summaries, then ``after``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch_id = epoch_name(spark, epoch_id)
        inc.merge_batch(spark, table, prepare(batch), batch_id)
        for t in targets:
            inc.refresh_summary(spark, table, t.rollup, t.summary_path, batch_id)
        if after is not None:
            after(spark)

    return write


def run_until_caught_up(
    stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop (``availableNow``)."""
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def quarantine_reason(rule: CleaningRule) -> Column:
    """Why a raw row cannot be used as is: missing_required, bad_date, or null if fine."""
    missing = F.lit(False)
    for c in rule.required:
        missing = missing | F.col(c).isNull()
    date_text = F.col(rule.date_col)
    return F.when(missing, F.lit("missing_required")).when(
        date_text.isNotNull() & strict_date(date_text).isNull(), F.lit("bad_date")
    )


def quarantine_stream(stream: DataFrame, rule: CleaningRule) -> DataFrame:
    """Raw rows that are missing a required value or carry an unparseable date, with the reason.

    Stateless, so it appends to a file sink whose commit log makes it exactly once.
    """
    return (
        stream.withColumn("reason", quarantine_reason(rule))
        .filter(F.col("reason").isNotNull())
        .select("log_id", "member_id", F.col(rule.date_col).alias("workout_date_raw"), "reason")
    )


def append_to_files(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to parquet files at ``path`` until caught up; what it remembers is kept as ``STATE_STORE`` says."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    conf = df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            conf.set(name, value)
        query = writer.start()  # takes the settings as they are now
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()
    return query


def weekly_activity_watermarked(stream_rows: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Per member and ISO week (Monday start): sessions, minutes and calories, emitted once the week closes.

    ``stream_rows`` are cleaned workout rows (not deduplicated). Event time is
    the workout date; the watermark trails the latest date seen by
    ``lateness``, rows older than it are dropped, repeats of a log_id within
    the watermark are dropped, and a week is written once the watermark
    passes its end (append mode). Dates after today are mistakes; they are left out,
    or one of them would make all later rows late.
    """
    events = (
        stream_rows.filter(F.col("workout_date") <= F.current_date())
        .withColumn("event_time", F.timestamp_seconds(F.unix_date("workout_date").cast("long") * 86400))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["log_id"])
    )
    # Midnight in UTC stands for a day, whatever the session's time zone. Windows
    # are aligned to 1970-01-05, a Monday, so they are ISO weeks.
    week = F.window("event_time", "7 days", "7 days", "4 days")
    return (
        events.groupBy("member_id", week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum(F.col("duration_min").cast("bigint")), F.lit(0).cast("bigint")).alias("minutes"),
            F.coalesce(F.sum(F.col("calories_burned").cast("bigint")), F.lit(0).cast("bigint")).alias("calories"),
        )
        .select(
            "member_id",
            F.date_from_unix_date((F.unix_seconds("week.start") / 86400).cast("int")).alias("week_start"),
            "sessions",
            "minutes",
            "calories",
        )
    )
