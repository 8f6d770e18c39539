"""Jobs: one function per report or flow, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the engine's Parquet tables (``fact_order_line``,
``order_extract``, ``drop_files``, ``arrival_events``, ``partition_status``).
Each job reads what it needs and returns a DataFrame; jobs that write files
(drops, curated days, the fact, status tables, stream sinks) write below a
fresh run folder in the shared checkpoint folder and return what they read
back from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from order_lake.operators import (
    approx,
    cube,
    curation,
    customers,
    date_orders,
    dimensions,
    events,
    extract,
    fact_reports,
    landing,
    loading,
    orders,
    quality,
    recovery,
    repairs,
    restatements,
    sales,
    summaries,
    validation,
)
from order_lake.plans import flows, raw_zone
from order_lake.schema import FACT_COLUMNS, FACT_SCHEMA
from order_lake.sources import catalog, named_files, sinks, storage, tables
from order_lake.streaming import drops as drop_streams
from order_lake.streaming import loads
from order_lake.streaming import notifications as notification_streams

# Calendar the daily checks report on, and the span missing loads are sought in.
CHECK_START, CHECK_END = _dt.date(2014, 12, 25), _dt.date(2019, 1, 7)
SPAN_START, SPAN_END = _dt.date(2015, 1, 1), _dt.date(2018, 12, 31)
# Run dates of the daily schedule, and the day previews and single runs use.
RUN_START, RUN_END = _dt.date(2015, 1, 2), _dt.date(2018, 12, 31)
SAMPLE_DAY = _dt.date(2016, 11, 25)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_fact(spark, root)


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_extract(spark, root)


# Sales trends -----------------------------------------------------------------

def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales(_fact(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_sales(_fact(spark, root))


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.weekly_sales(_fact(spark, root))


def sales_rollup_calendar(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_rollup_calendar(_fact(spark, root))


def sales_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_state_month(_fact(spark, root))


def state_sales_share(spark: SparkSession, root: str) -> DataFrame:
    return sales.state_sales_share(_fact(spark, root))


def yoy_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return sales.yoy_monthly_growth(_fact(spark, root))


def mom_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return sales.mom_monthly_growth(_fact(spark, root))


def rolling_7day_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.rolling_7day_sales(_fact(spark, root))


def ytd_running_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.ytd_running_sales(_fact(spark, root))


def sales_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_anomaly_days(_fact(spark, root))


def forecast_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.forecast_daily_sales(_fact(spark, root))


# Rankings and breakdowns ------------------------------------------------------

def top_states(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.top_states(_fact(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.top_customers(_fact(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.top_products(_fact(spark, root))


def top_states_per_year(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.top_states_per_year(_fact(spark, root))


def top_customers_per_state(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.top_customers_per_state(_fact(spark, root))


def top_cities_per_state(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.top_cities_per_state(_fact(spark, root))


def sales_by_ship_mode(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.sales_by_ship_mode(_fact(spark, root))


def ship_lag_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.ship_lag_by_mode(_fact(spark, root))


def ship_before_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.ship_before_order_lines(_fact(spark, root))


# Orders and customers ---------------------------------------------------------

def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_totals(_fact(spark, root))


def average_order_value_monthly(spark: SparkSession, root: str) -> DataFrame:
    return orders.average_order_value_monthly(_fact(spark, root))


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return orders.product_pairs(_fact(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_summary(_fact(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_scores(_fact(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_fact(spark, root))


def new_vs_returning_monthly(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_vs_returning_monthly(_fact(spark, root))


def pareto_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.pareto_customers(_fact(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_segments(_fact(spark, root))


# Approximate reports ----------------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(_fact(spark, root))


def approx_sales_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_sales_quantiles_by_state(_fact(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_fact(spark, root))


# Load checks and fact quality -------------------------------------------------

def dq_partition_nonempty(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_partition_nonempty(_fact(spark, root), CHECK_START, CHECK_END)


def count_rows_loaded(spark: SparkSession, root: str) -> DataFrame:
    return quality.count_rows_loaded(_fact(spark, root), CHECK_START, CHECK_END)


def missing_load_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_load_gaps(_fact(spark, root), SPAN_START, SPAN_END)


def reloaded_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.reloaded_days(_fact(spark, root))


def fact_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_quality_profile(_fact(spark, root))


# Master extract ---------------------------------------------------------------

def quarantine_bad_order_dates(spark: SparkSession, root: str) -> DataFrame:
    return extract.quarantine_bad_order_dates(_extract(spark, root))


def recover_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines with the order date found for them.

    Recovered lines of run dates are appended to the run's fact; lines without a date stay in its quarantine.
    """
    layout = _layout(spark, "recover_quarantined_lines")
    lines = recovery.recover_order_dates(_extract(spark, root)).checkpoint(eager=True)
    rows = recovery.recovered_rows(lines).where(F.col("dt").between(F.lit(RUN_START), F.lit(RUN_END)))
    flows.load_append(spark, rows, layout.fact)
    found = lines.select("row_id", "order_id", "order_date", "recovered_date", "source")
    found.where(F.col("source").isNull()).select("row_id", "order_id", "order_date").write.parquet(layout.quarantine)
    return found


def extract_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_duplicate_lines(_extract(spark, root))


def extract_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_quality_profile(_extract(spark, root))


def extract_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_sales_by_category(_extract(spark, root))


# Landing zone: validation, gating and status ----------------------------------

def _landed(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_landed(spark, root)


def _layout(spark: SparkSession, job: str) -> flows.RunLayout:
    return flows.RunLayout(storage.new_run_dir(spark, job))


def validate_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per drop; the folder statuses are recorded in the run's status table."""
    landed = _landed(spark, root)
    layout = _layout(spark, "validate_drop_files")
    drops = validation.latest_drops(landed).checkpoint(eager=True)
    flows.record_status(spark, validation.folder_verdicts(drops), layout.status)
    return drops.select("path", "dt", "ok", "message", "n_rows")


def gate_ready_partitions(spark: SparkSession, root: str) -> DataFrame:
    return validation.gate_ready_partitions(_landed(spark, root))


def validation_markers(spark: SparkSession, root: str) -> DataFrame:
    """Marker per folder, written as a file of the run's raw zone and to its marker table."""
    layout = _layout(spark, "validation_markers")
    verdicts = validation.folder_verdicts(validation.latest_drops(_landed(spark, root)))
    name, payload = validation.marker_columns(F.col("ok"), F.col("message"), F.col("partition_prefix"))
    markers = verdicts.select("partition_prefix", name.alias("marker"), payload.alias("payload"), "dt")
    markers = markers.checkpoint(eager=True)
    named_files.write_named_files(raw_zone.marker_files(markers), layout.landing)
    sinks.write_markers(markers, layout.markers)
    return spark.read.schema("partition_prefix string, marker string, payload string, dt date").json(
        layout.markers
    ).select("partition_prefix", "marker", "payload")


def restore_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Files of the raw zone after writing every current drop and marker to the run folder."""
    return raw_zone.restore_raw_zone(_landed(spark, root), storage.new_run_dir(spark, "restore_raw_zone"))


def upsert_partition_status(spark: SparkSession, root: str) -> DataFrame:
    """Status history collapsed to its current rows, then today's verdicts merged in place."""
    layout = _layout(spark, "upsert_partition_status")
    history = validation.current_status(tables.read_status(spark, root))
    flows.record_status(spark, history, layout.status)
    verdicts = validation.folder_verdicts(validation.latest_drops(_landed(spark, root)))
    merged = flows.record_status(spark, verdicts, layout.status)
    return merged.select("partition_prefix", "dt", "ok", "message", "checked_at")


def status_drift(spark: SparkSession, root: str) -> DataFrame:
    return validation.status_drift(tables.read_status(spark, root), _landed(spark, root))


def corrected_reuploads(spark: SparkSession, root: str) -> DataFrame:
    return validation.corrected_reuploads(_landed(spark, root))


def latest_drop_versions(spark: SparkSession, root: str) -> DataFrame:
    return landing.latest_drop_versions(_landed(spark, root))


def misnamed_objects(spark: SparkSession, root: str) -> DataFrame:
    return landing.misnamed_objects(_landed(spark, root))


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    return landing.header_variants(_landed(spark, root))


def late_drops(spark: SparkSession, root: str) -> DataFrame:
    return landing.late_drops(_landed(spark, root))


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    return landing.feed_coverage(_landed(spark, root))


def feed_date_order(spark: SparkSession, root: str) -> DataFrame:
    """How each feed writes its dates; all lines are curated with their own feed's order."""
    run = storage.new_run_dir(spark, "feed_date_order")
    lines = date_orders.lines_by_feed(_extract(spark, root), _landed(spark, root))
    found = date_orders.date_orders(lines).checkpoint(eager=True)
    sinks.write_curated(date_orders.curate_by_feed(lines, found), f"{run}/curated")
    return found


# Curation and loading ---------------------------------------------------------

def curate_partition(spark: SparkSession, root: str) -> DataFrame:
    """Curate every ready run date into the run's curated stage and read it back."""
    layout = _layout(spark, "curate_partition")
    return flows.curate(spark, _landed(spark, root), layout.curated, RUN_START, RUN_END)


def curated_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Lines that the curated run dates gained or lost, and when."""
    return restatements.curated_change_feed(_landed(spark, root), RUN_START, RUN_END)


def restated_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each month's lines and sales when first reported and now."""
    return restatements.restated_monthly_sales(_landed(spark, root), RUN_START, RUN_END)


def list_curated_files(spark: SparkSession, root: str) -> DataFrame:
    """Parquet files and rows per curated day, as a loader would list them."""
    layout = _layout(spark, "list_curated_files")
    curated = flows.curate(spark, _landed(spark, root), layout.curated, RUN_START, RUN_END)
    files = curated.groupBy("dt", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy("dt").agg(
        F.count(F.lit(1)).cast("int").alias("parquet_files"), F.sum("rows").alias("rows")
    )


def curated_file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Day, name, rows and bytes of every Parquet file in the run's curated stage."""
    layout = _layout(spark, "curated_file_sizes")
    curated = flows.curate(spark, _landed(spark, root), layout.curated, RUN_START, RUN_END)
    return curated.groupBy(
        "dt", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("bytes")
    ).agg(F.count(F.lit(1)).alias("rows")).select("dt", "file", "rows", "bytes")


def curated_day_preview(spark: SparkSession, root: str) -> DataFrame:
    rows = curation.curated_rows(_landed(spark, root), SAMPLE_DAY, SAMPLE_DAY)
    return curation.curated_day_preview(rows, SAMPLE_DAY)


def load_partition_replace(spark: SparkSession, root: str) -> DataFrame:
    """The fact after replace-loading every curated day."""
    layout = _layout(spark, "load_partition_replace")
    curated = flows.curate(spark, _landed(spark, root), layout.curated, RUN_START, RUN_END)
    return flows.load_into(spark, curated, _fact(spark, root), layout)


def load_partition_append(spark: SparkSession, root: str) -> DataFrame:
    """The fact after appending every curated day (opt-in loader); only the new rows are written."""
    return _fact(spark, root).unionByName(_appended(spark, root, "load_partition_append"))


def _appended(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Rows that the append loader wrote for all curated days."""
    layout = _layout(spark, job)
    curated = flows.curate(spark, _landed(spark, root), layout.curated, RUN_START, RUN_END)
    return flows.load_append(spark, curated, layout.fact)


def load_partition_append_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the append loader and report 'OK: loaded <date>' per day it wrote."""
    return loading.load_report(_appended(spark, root, "load_partition_append_report"))


def backfill_range(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "backfill_range")
    return flows.backfill_range(spark, _landed(spark, root), _fact(spark, root), layout, RUN_START, RUN_END)


def reconcile_drops_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows and sales the ready drops would curate against the fact's."""
    curated = curation.curated_rows(_landed(spark, root)).groupBy("dt").agg(
        F.count(F.lit(1)).alias("curated_rows"), F.sum("sales").alias("cs")
    )
    fact = _fact(spark, root).groupBy("dt").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("sales").alias("fs"))
    joined = curated.join(fact, "dt", "full")
    c = F.coalesce("curated_rows", F.lit(0)).cast("long")
    f = F.coalesce("fact_rows", F.lit(0)).cast("long")
    return joined.select(
        "dt",
        c.alias("curated_rows"),
        f.alias("fact_rows"),
        (f - c).alias("row_diff"),
        F.coalesce(F.round("cs", 2), F.lit(0.0)).alias("curated_sales"),
        F.coalesce(F.round("fs", 2), F.lit(0.0)).alias("fact_sales"),
    ).where((F.col("curated_rows") > 0) | (F.col("fact_rows") > 0))


# The standing fact: naming, repairing and describing it ------------------------

def publish_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Set up the named fact table, fill it, set it up again, and report how well its columns are filled."""
    location = f"{storage.new_run_dir(spark, 'publish_fact_table')}/fact_order_line"
    catalog.set_up_fact_table(spark, location)
    catalog.fill_fact_table(_fact(spark, root))
    return catalog.column_fill(catalog.set_up_fact_table(spark))


def repair_reloaded_days(spark: SparkSession, root: str) -> DataFrame:
    """The fact with every day loaded once; only days loaded several times are written again."""
    fact = _fact(spark, root)
    days = repairs.times_loaded(fact).checkpoint(eager=True)
    if days.isEmpty():
        return fact
    return flows.load_into(spark, repairs.single_loads(fact, days), fact, _layout(spark, "repair_reloaded_days"))


def refresh_sales_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales reports after a replace load, of which only the loaded days are counted again."""
    layout = _layout(spark, "refresh_sales_summaries")
    store, fact = f"{layout.base}/summaries", _fact(spark, root)
    summaries.refresh(fact, store)
    curated = flows.curate(spark, _landed(spark, root), layout.curated, RUN_START, RUN_END)
    loaded = [r["dt"] for r in curated.select("dt").distinct().collect()]
    summaries.refresh(flows.load_into(spark, curated, fact, layout), store, loaded)
    return summaries.reports(spark, store)


def conform_fact_text(spark: SparkSession, root: str) -> DataFrame:
    return repairs.conform_fact_text(_fact(spark, root))


def repair_postal_codes(spark: SparkSession, root: str) -> DataFrame:
    return repairs.repair_postal_codes(_fact(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales, orders and buyers by year, region, segment and category, with every subtotal."""
    return cube.sales_cube(_described_fact(spark, root, "sales_cube"))


def fact_with_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The fact joined to customer, state and product dimensions, which are written to the run folder."""
    return _described_fact(spark, root, "fact_with_dimensions")


def _described_fact(spark: SparkSession, root: str, job: str) -> DataFrame:
    run = storage.new_run_dir(spark, job)
    paths = {name: f"{run}/dim_{name}" for name in dimensions.DIMENSIONS}
    for name, path in paths.items():
        dimensions.dimension(_extract(spark, root), name).write.parquet(path)
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    return dimensions.fact_with_dimensions(_fact(spark, root), written)


# Master extract to fact -------------------------------------------------------

def slice_master_to_drops(spark: SparkSession, root: str) -> DataFrame:
    layout = _layout(spark, "slice_master_to_drops")
    return flows.slice_master_to_drops(
        spark, _extract(spark, root), layout.raw, RUN_START, RUN_END, layout.quarantine
    )


def master_to_fact_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The fact built from an empty start by slicing, validating, curating and loading every run date."""
    layout = _layout(spark, "master_to_fact_backfill")
    _, fact = flows.master_to_fact(spark, _extract(spark, root), layout, RUN_START, RUN_END)
    return fact.select(*FACT_COLUMNS)


def run_daily_load(
    spark: SparkSession, root: str, day: _dt.date = SAMPLE_DAY, standing_fact: str | None = None
) -> DataFrame:
    """Load one run date. With ``standing_fact`` the day is replaced in the table
    at that path; else it is written to a run folder and the tables stay as they are."""
    layout = flows.RunLayout(storage.new_run_dir(spark, "run_daily_load"), standing_fact)
    fact = None if standing_fact else _fact(spark, root)
    return flows.run_daily_load(spark, _extract(spark, root), fact, layout, day)


# Notifications (batch) --------------------------------------------------------

def late_notifications(spark: SparkSession, root: str) -> DataFrame:
    return events.late_notifications(tables.read_events(spark, root))


def missed_notifications(spark: SparkSession, root: str) -> DataFrame:
    return events.missed_notifications(_landed(spark, root), tables.read_events(spark, root))


# Streaming --------------------------------------------------------------------

def _landed_stream(spark: SparkSession, root: str) -> DataFrame:
    return drop_streams.landed_stream(spark, tables.table_path(root, "drop_files"))


def _events_stream(spark: SparkSession, root: str) -> DataFrame:
    return notification_streams.events_stream(spark, tables.table_path(root, "arrival_events"))


def _verdict_log(spark: SparkSession, root: str, run: str) -> str:
    """Judge all landed drop versions as a stream; returns the folder of the verdicts."""
    log = f"{run}/drop_verdicts"
    drop_streams.stream_validate(_landed_stream(spark, root), log, f"{run}/drop_checkpoint").awaitTermination()
    return log


def stream_validate_drops(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per drop version, judged as versions stream in."""
    run = storage.new_run_dir(spark, "stream_validate_drops")
    return drop_streams.read_verdicts(spark, _verdict_log(spark, root, run))


def _curate_stream(spark: SparkSession, root: str, job: str) -> str:
    run = storage.new_run_dir(spark, job)
    q = drop_streams.stream_curate(_landed_stream(spark, root), f"{run}/sink", f"{run}/checkpoint")
    q.awaitTermination()
    return f"{run}/sink"


def stream_curate_drops(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest passing version of every drop path, curated from a stream."""
    return drop_streams.current_rows(spark, _curate_stream(spark, root, "stream_curate_drops"))


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines and sales over the streamed, version-corrected curated rows."""
    return drop_streams.current_daily_sales(spark, _curate_stream(spark, root, "stream_daily_sales"))


def _notification_run(spark: SparkSession, root: str, job: str, with_drops: bool, hourly: bool = False) -> str:
    run = storage.new_run_dir(spark, job)
    log = _verdict_log(spark, root, run) if with_drops else None
    q = notification_streams.stream_notifications(
        spark, _events_stream(spark, root), f"{run}/sink", f"{run}/checkpoint", log, hourly_counts=hourly
    )
    q.awaitTermination()
    return f"{run}/sink"


def dedupe_arrival_events(spark: SparkSession, root: str) -> DataFrame:
    """Each notification once, as first delivered, de-duplicated across micro-batches."""
    return notification_streams.read_messages(spark, _notification_run(spark, root, "dedupe_arrival_events", False))


def arrival_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages, records and creations per event hour, late messages included."""
    return notification_streams.read_hourly(
        spark, _notification_run(spark, root, "arrival_counts_hourly", False, hourly=True)
    )


def handle_arrival_events(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the drops named by streamed notifications."""
    return notification_streams.read_verdicts(spark, _notification_run(spark, root, "handle_arrival_events", True))


def stream_notified_loads(spark: SparkSession, root: str) -> DataFrame:
    """The fact as the notification stream leaves it, from an empty start."""
    run = storage.new_run_dir(spark, "stream_notified_loads")
    log = _verdict_log(spark, root, run)
    layout = flows.RunLayout(run)
    loads.stream_loads(
        spark, _events_stream(spark, root), _landed(spark, root), log, layout, f"{run}/checkpoint", RUN_START, RUN_END
    ).awaitTermination()
    return tables.read_sink(spark, layout.fact, FACT_SCHEMA)


def notification_markers(spark: SparkSession, root: str) -> DataFrame:
    """Current marker per raw folder as the notification stream leaves it:
    the verdict of the latest message that judged one of the folder's drops."""
    return notification_streams.read_markers(spark, _notification_run(spark, root, "notification_markers", True))


def return_lines_by_product(spark: SparkSession, root: str) -> DataFrame:
    return fact_reports.return_lines_by_product(_fact(spark, root))


def status_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    return validation.status_history_compaction(tables.read_status(spark, root))


def feed_lateness_summary(spark: SparkSession, root: str) -> DataFrame:
    return landing.feed_lateness_summary(_landed(spark, root))
