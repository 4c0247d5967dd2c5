"""leadlens: web-visit and sales-lead analytics on Spark.

The package turns one wide table of web visits enriched with sales-lead
fields into revenue and conversion KPIs, traffic breakdowns, profiling
tables and random-forest lead scores.  Every operator is a function from
Spark DataFrames to a Spark DataFrame, so the same code runs on a laptop
and on a cluster.

Layout
------
sources/    reading the tables, typing the text delivery, CSV and table sinks
functions/  column expressions: visit-day parsing, calendar keys, labels
operators/  DataFrame -> DataFrame operators (slices, KPIs, profiling, ranks)
model/      feature preparation, stratified splits, forests, evaluation
plans/      jobs that read a data folder and compose operators into results
streaming/  Structured Streaming versions of the running KPIs
"""

__version__ = "0.1.0"
