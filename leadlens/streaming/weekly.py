"""Weekly traffic from visits that keep arriving, with bounded live state and late rows kept.

Spark's own stateful operators drop rows that come after the watermark without
a trace, yet late visits count here.  So every micro-batch splits its rows by the
same rule, a watermark on the visit day as it stood before the batch:

* ``open``: the visitors of all weeks that can still change.  Each batch writes
  the next version; this is all that the running result needs.
* ``closed``: the visitors of weeks that the watermark has passed, written once.
* ``late``: whole rows that came for a closed week.
* ``weekly``: the running result of the open weeks after each batch.

A batch counts once its line in ``progress`` is written, the last thing it
does.  One that is stopped half-way runs again into new folders, and
nothing reads what it left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..functions.dates import parse_day, week_ending

VISITORS = "week_ending date, client_ip string, sessions long"
PROGRESS = "batch long, run string, newest date"


def _progress(spark: SparkSession, base: str) -> list[Row]:
    """The finished batches in order, one small row each."""
    try:
        return spark.read.parquet(f"{base}/progress").orderBy("batch").collect()
    except AnalysisException:
        return []


def _has_session() -> Column:
    return F.col("session_duration").isNotNull().cast("long").alias("sessions")


def _totals(visitors: DataFrame, *more: Column) -> DataFrame:
    return visitors.groupBy("week_ending").agg(F.count("client_ip").alias("users"), F.sum("sessions").alias("sessions"), *more)


def _add_batch(batch: DataFrame, number: int, base: str, lateness_days: int) -> None:
    spark = batch.sparkSession
    done = _progress(spark, base)
    if any(row.batch >= number for row in done):
        return
    run, before = uuid.uuid4().hex, done[-1] if done else None
    dated = batch.withColumn("visit_day", parse_day("date")).where("visit_day IS NOT NULL")
    dated = dated.withColumn("week_ending", week_ending()).persist()
    days = [day for day in (dated.agg(F.max("visit_day")).first()[0], before and before.newest) if day]
    if days:
        closed = lambda newest: F.date_add("week_ending", lateness_days) < F.lit(newest)
        late = closed(before.newest) if before else F.lit(False)
        dated.where(late).write.parquet(f"{base}/late/{run}")
        state = dated.where(~late).select("week_ending", "client_ip", _has_session())
        if before:
            state = state.unionByName(spark.read.schema(VISITORS).parquet(f"{base}/open/{before.run}"))
        state = state.groupBy("week_ending", "client_ip").agg(F.sum("sessions").alias("sessions")).persist()
        _totals(state).write.parquet(f"{base}/weekly/{run}")
        state.where(~closed(max(days))).write.parquet(f"{base}/open/{run}")
        state.where(closed(max(days))).write.parquet(f"{base}/closed/{run}")
        state.unpersist()
        spark.createDataFrame([(number, run, max(days))], PROGRESS).coalesce(1).write.mode("append").parquet(f"{base}/progress")
    dated.unpersist()


def start_weekly_traffic(stream: DataFrame, base: str, lateness_days: int = 14) -> StreamingQuery:
    """Process the visits that have arrived and stop; a later start with the same ``base`` goes on from there.

    A week closes once a visit day more than ``lateness_days`` after its end has arrived.
    """
    return (stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
            .foreachBatch(lambda batch, number: _add_batch(batch, number, base, lateness_days)).start())


def running_weeks(spark: SparkSession, base: str) -> DataFrame:
    """``week_ending``, ``users`` and ``sessions`` of the weeks that were open in the last batch, late rows left out."""
    return spark.read.parquet(f"{base}/weekly/{_progress(spark, base)[-1].run}")


def late_rows(spark: SparkSession, base: str) -> DataFrame:
    """The whole rows that came for weeks already closed."""
    return spark.read.parquet(*(f"{base}/late/{row.run}" for row in _progress(spark, base)))


def weekly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Users, sessions and late rows of every week so far, late rows merged in."""
    done = _progress(spark, base)
    if not done:
        return spark.createDataFrame([], "week_ending date, users long, sessions long, late_rows long")
    folders = [f"{base}/closed/{row.run}" for row in done] + [f"{base}/open/{done[-1].run}"]
    on_time = spark.read.schema(VISITORS).parquet(*folders).withColumn("late_rows", F.lit(0).cast("long"))
    late = late_rows(spark, base).select("week_ending", "client_ip", _has_session(), F.lit(1).cast("long").alias("late_rows"))
    visitors = on_time.unionByName(late).groupBy("week_ending", "client_ip").agg(
        F.sum("sessions").alias("sessions"), F.sum("late_rows").alias("late_rows"))
    return _totals(visitors, F.sum("late_rows").alias("late_rows"))
