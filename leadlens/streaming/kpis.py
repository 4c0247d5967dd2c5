"""Running KPIs over visit rows that keep arriving.

The source is a folder watched by Structured Streaming; new parquet files
are picked up in arrival order.  Each stream keeps its progress and state
in a checkpoint folder, so a stopped query restarts where it left off
without losing or double counting rows.  Aggregates are kept in complete
mode and every micro-batch's result is appended to the sink under its batch
id; :func:`latest_result` reads the newest one.  A retried batch writes the
same rows again, and readers drop such repeats.

Late rows count whatever their lateness: the aggregates carry no watermark,
so their state is one row per output key (one row, or one per month).  The
dedupe of re-delivered visits keeps every seen key in state, which RocksDB
holds on disk instead of in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.dates import month_key, month_label, parse_day
from ..operators.base import count_true, money_sum, rate_percent

BATCH_COL = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def visit_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Visit rows of the parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def conversion_counts(stream: DataFrame) -> DataFrame:
    """Running visits and conversions (every row counts)."""
    return stream.agg(F.count(F.lit(1)).alias("visits"), count_true("conversion").alias("conversions"))


def conversion_kpi_from_counts(counts: DataFrame, prior_factor: float = 0.9) -> DataFrame:
    """visits, conversions, rate, assumed_previous and delta from running counts."""
    rate = rate_percent(F.col("conversions"), F.col("visits"))
    return (counts.select("visits", "conversions", rate.alias("rate"))
                  .withColumn("assumed_previous", F.col("rate") * F.lit(float(prior_factor)))
                  .withColumn("delta", F.col("rate") - F.col("assumed_previous")))


def monthly_revenue_running(stream: DataFrame, key: str = "visit_id") -> DataFrame:
    """Running revenue per month of the visit day, each key counted once."""
    once = stream.dropDuplicates([key])
    v = once.withColumn("visit_day", parse_day("date")).where(F.col("visit_day").isNotNull())
    return v.groupBy(month_key().alias("month")).agg(
        F.min("visit_day").alias("_first"), money_sum("revenue_impact").alias("revenue"))


def monthly_revenue_from_running(running: DataFrame) -> DataFrame:
    return running.select("month", month_label("_first").alias("label"), "revenue")


def start_complete(agg: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start a complete-mode query appending each batch's result under ``sink``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
              .write.mode("append").partitionBy(BATCH_COL).parquet(sink))

    writer = (agg.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query keeps the settings it was started with; the session gets its own back.
    conf = agg.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def latest_result(spark: SparkSession, sink: str) -> DataFrame:
    """The newest batch's result in ``sink`` (repeats from a retried batch dropped)."""
    all_batches = spark.read.parquet(sink)
    newest = all_batches.agg(F.max(BATCH_COL)).scalar()
    return all_batches.where(F.col(BATCH_COL) == newest).drop(BATCH_COL).distinct()
