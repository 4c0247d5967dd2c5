"""Weekly traffic from a stream: late rows, restarts and a batch that was stopped half-way."""

import datetime as dt

from pyspark.sql import functions as F

from leadlens.plans import streams
from leadlens.sources.tables import read_visits
from leadlens.streaming import weekly
from leadlens.streaming.kpis import visit_stream
from leadlens.plans.duckdb_sql import VISITS_WITH_DAY, week_ending
from tests.sqlcheck import duck

SCHEMA = "date string, client_ip string, session_duration int"


def deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def run(spark, scratch):
    stream = visit_stream(spark, f"{scratch}/in/*", spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
    weekly.start_weekly_traffic(stream, f"{scratch}/out").awaitTermination()
    return {r.week_ending.isoformat(): tuple(r)[1:] for r in weekly.weekly_traffic(spark, f"{scratch}/out").collect()}


def test_late_rows_are_kept_apart_and_counted(spark, scratch):
    first = [("01/01/2024", "a", 5), ("02/01/2024", "a", None), ("03/01/2024", None, 7), ("n/a", "x", 1)]
    deliver(spark, f"{scratch}/in", "1", first)
    assert run(spark, scratch) == {"2024-01-07": (1, 2, 0)}
    deliver(spark, f"{scratch}/in", "2", [("21/01/2024", "b", 5), ("04/01/2024", "c", 5)])  # 14 days after the end: still open
    assert run(spark, scratch) == {"2024-01-07": (2, 3, 0), "2024-01-21": (1, 1, 0)}
    deliver(spark, f"{scratch}/in", "3", [("22/01/2024", "b", 5), ("05/01/2024", "d", 5)])  # closes the week after this batch
    deliver(spark, f"{scratch}/in", "4", [("06/01/2024", "a", 5), ("06/01/2024", "e", None), ("20/01/2024", "b", None)])
    expected = {"2024-01-07": (4, 5, 2), "2024-01-21": (1, 1, 0), "2024-01-28": (1, 1, 0)}
    assert run(spark, scratch) == expected
    assert run(spark, scratch) == expected  # nothing new
    base = f"{scratch}/out"
    assert {r.week_ending for r in weekly.running_weeks(spark, base).collect()} == {dt.date(2024, 1, 21), dt.date(2024, 1, 28)}
    assert sorted(r.client_ip for r in weekly.late_rows(spark, base).collect()) == ["a", "e"]


def test_repeated_batch_counts_once(spark, scratch):
    rows = spark.createDataFrame([("01/01/2024", "a", 5)], SCHEMA)
    rows.write.parquet(f"{scratch}/open/left-over")
    for number in (0, 0, 1, 1):
        weekly._add_batch(rows, number, scratch, 14)
    assert [tuple(r) for r in weekly.weekly_traffic(spark, scratch).collect()] == [(dt.date(2024, 1, 7), 1, 2, 0)]


def test_table_read_as_stream(spark, sf001):
    found = streams.stream_weekly_traffic(spark, sf001)
    exact = duck(sf001).sql(f"SELECT {week_ending()}, COUNT(DISTINCT client_ip), COUNT(session_duration) FROM ({VISITS_WITH_DAY}) "
                            "WHERE visit_day IS NOT NULL GROUP BY 1").fetchall()
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(exact)
    assert found.agg(F.min("late_rows")).first()[0] >= 0


def test_table_in_many_files_gives_the_same_totals(spark, sf001, scratch):
    visits = read_visits(spark, sf001).select("visit_id", "date", "client_ip", "session_duration")
    visits.repartitionByRange(4, "visit_id").write.parquet(f"{scratch}/in")
    stream = visit_stream(spark, f"{scratch}/in", visits.schema, max_files_per_trigger=1)
    weekly.start_weekly_traffic(stream, f"{scratch}/out").awaitTermination()
    found = sorted(tuple(r)[:3] for r in weekly.weekly_traffic(spark, f"{scratch}/out").collect())
    assert found == sorted(tuple(r)[:3] for r in streams.stream_weekly_traffic(spark, sf001).collect())
