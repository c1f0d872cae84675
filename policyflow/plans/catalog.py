"""Named queries over a folder of policy tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``policy_income``, ``policy_exports``, ``policy_export_lines``,
``policy_messages``) and returns a lazy DataFrame; jobs that must write
output (batch jobs, streams) do so below the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.functions import parse_id, round_amount, zero_to_null
from policyflow.functions.events import decode_event, decoded_fields, normalize_event, parsed_once
from policyflow.operators import asof, cleaning, estimates, graph, intervals, live_totals, quality, reports, restatements, spellings, timing, versions
from policyflow.operators.percentiles import exact_percentile
from policyflow.plans import batch_jobs
from policyflow.schemas import SOURCE_COLUMNS
from policyflow.session import fresh_work_dir, materialize
from policyflow.sources import csv_scans, sinks, tables
from policyflow.sources.topic import TopicConfig, write_segments
from policyflow.streaming import jobs as streams
from policyflow.streaming.decode import decode_records, without_event


def _basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_basic(tables.policy_income(spark, tables_dir))


def _advanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_advanced(tables.policy_income(spark, tables_dir))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = tables.policy_messages(spark, tables_dir)
    return parsed_once(msgs, decode_event(msgs["value"]), "event").select(decoded_fields())


# ----- cleaning profiles ----------------------------------------------------------------------

def clean_basic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy rows cleaned by the basic profile."""
    return _basic(spark, tables_dir)


def clean_advanced_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy rows cleaned by the advanced profile."""
    return _advanced(spark, tables_dir)


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy rows shaped into the twelve-field event the publisher sends."""
    return normalize_event(tables.policy_income(spark, tables_dir))


def event_stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded into the twelve event columns."""
    return _events(spark, tables_dir)


# ----- basic profile reports ------------------------------------------------------------------

def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric and text column of the
    basic-cleaned rows, to profile an export at a glance."""
    return reports.describe_columns(_basic(spark, tables_dir))


def policies_by_insurer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per insurer name as exported, most first: which insurers carry the book."""
    return reports.policies_by_insurer(_basic(spark, tables_dir))


def amount_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per payment method after the card relabel."""
    return reports.amount_by_payment_method(_basic(spark, tables_dir))


def policies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per registration year-month in calendar order, unparsed dates first."""
    return reports.policies_by_month(_basic(spark, tables_dir))


# ----- advanced profile reports ---------------------------------------------------------------

def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total and mean amount per registration year and month."""
    return reports.monthly_summary(_advanced(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cleaned client names with the largest total amount."""
    return reports.top_clients(_advanced(spark, tables_dir))


def payment_method_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total amount and share of all rows per payment method."""
    return reports.payment_method_share(_advanced(spark, tables_dir))


def insurer_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total and mean amount per insurer and registration month."""
    return reports.insurer_monthly_summary(_advanced(spark, tables_dir))


def advisor_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and total amount per sales advisor and registration month."""
    return reports.advisor_monthly_activity(_advanced(spark, tables_dir))


def advisor_insurer_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and total amount per sales advisor and insurer."""
    return reports.advisor_insurer_amounts(_advanced(spark, tables_dir))


def payment_method_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and total amount per registration month and payment method."""
    return reports.payment_method_by_month(_advanced(spark, tables_dir))


def quarterly_summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, total and mean amount per registration year and quarter."""
    return reports.quarterly_summary_by_year(_advanced(spark, tables_dir))


def monthly_summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows and totals with a subtotal per year and a grand total."""
    return reports.monthly_summary_rollup(_advanced(spark, tables_dir))


def insurer_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per insurer and year with one column per calendar month."""
    return reports.insurer_month_pivot(_advanced(spark, tables_dir))


def running_monthly_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals with the running total since the start of each year."""
    return reports.running_monthly_total(_advanced(spark, tables_dir))


def month_over_month_change_by_insurer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each insurer's monthly total beside the previous calendar month's and the change."""
    return reports.month_over_month_change_by_insurer(_advanced(spark, tables_dir))


def insurer_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the insurers placed first to third by total amount, ties sharing a place."""
    return reports.insurer_rank_by_month(_advanced(spark, tables_dir))


def top_clients_per_insurer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per insurer, the five clients with the largest total amount."""
    return reports.top_clients_per_insurer(_advanced(spark, tables_dir))


def top_advisors_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sales advisors with the largest total amount."""
    return reports.top_advisors_by_amount(_advanced(spark, tables_dir))


def issue_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of days from policy issue to income registration in 30-day bins."""
    return reports.issue_lag_distribution(_advanced(spark, tables_dir))


def negative_issue_lag_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries registered before their policy's issue date."""
    return reports.negative_issue_lag_entries(_advanced(spark, tables_dir))


def issue_lag_by_insurer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per insurer: entries with a known lag, mean, least and greatest lag, negative lags."""
    return reports.issue_lag_by_insurer(_advanced(spark, tables_dir))


def premium_expense_by_insurer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per insurer: total net premium, total expenses and expenses over premium."""
    return reports.premium_expense_by_insurer(_advanced(spark, tables_dir))


def client_policy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: distinct policies, income entries and total amount."""
    return reports.client_policy_counts(_advanced(spark, tables_dir))


def client_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year in which clients first appear: how many are active in each later year, and their amount."""
    return reports.client_cohort_retention(_advanced(spark, tables_dir))


def policy_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy number: entries, first and last registration, total amount, client spellings."""
    return reports.policy_installments(_advanced(spark, tables_dir))


def policy_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy numbers whose entries disagree on insurer or client."""
    return reports.policy_number_conflicts(_advanced(spark, tables_dir))


def insurer_amount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each insurer's share of all rows and of the total known amount."""
    return reports.insurer_amount_share(_advanced(spark, tables_dir))


def product_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, policies, amounts and expense share per product line."""
    return reports.product_line_summary(_advanced(spark, tables_dir))


# ----- event reports over the whole topic as one batch ----------------------------------------

def payment_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages per payment method as sent, most first, the whole topic as one batch."""
    return reports.payment_method_counts(_events(spark, tables_dir))


def insurer_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages, total and mean amount per insurer, largest total first."""
    return reports.insurer_amounts(_events(spark, tables_dir))


def advisor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages per sales advisor, most first."""
    return reports.advisor_activity(_events(spark, tables_dir))


def amount_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, mean, least and greatest amount over the topic's messages."""
    return reports.amount_statistics(_events(spark, tables_dir))


# ----- CSV export files -----------------------------------------------------------------------

def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files read positionally into the eleven typed columns, backslash escaping."""
    return csv_scans.scan_typed(tables.policy_export_lines(spark, tables_dir)).select(*SOURCE_COLUMNS)


def csv_scan_doubled_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files read positionally, a doubled quote inside quotes being one quote."""
    return csv_scans.scan_doubled_quotes(tables.policy_export_lines(spark, tables_dir)).select(*SOURCE_COLUMNS)


def csv_scan_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files read as text bound by header name; quoted fields may span lines."""
    return csv_scans.scan_by_header(tables.policy_export_lines(spark, tables_dir)).select(*SOURCE_COLUMNS)


def export_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: records and the structural defects that make rows unreliable."""
    return quality.export_file_validation(tables.policy_export_lines(spark, tables_dir),
                                          tables.policy_exports(spark, tables_dir))


def _export_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = csv_scans.scan_doubled_quotes(tables.policy_export_lines(spark, tables_dir))
    cleaned = cleaning.clean_advanced(records, keep=("export_id", "line_no"))
    return versions.with_export_info(cleaned, tables.policy_exports(spark, tables_dir))


def upsert_exports_by_entry_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table: the latest exported version of each income entry."""
    merged = versions.merge_exports(_export_versions(spark, tables_dir))
    return merged.select(*SOURCE_COLUMNS, "export_id")


def export_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of amount or payment method between consecutive exports of an entry."""
    return versions.change_log(_export_versions(spark, tables_dir))


def restated_months_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose policies or amount each new export changes, with the figures before and after."""
    return restatements.restated_months(_export_versions(spark, tables_dir))


def archived_event_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived event beside the export version of its entry that was valid when it arrived.

    ``Estado`` is igual when both amounts are equal, distinto when not, and
    sin_version when no export had brought the entry yet.
    """
    archive = decode_records(tables.policy_archive_messages(spark, tables_dir))
    messages = archive.select(parse_id(F.col("ID_Ingreso")).alias("id"), F.col("llegada").alias("at"), "partition", "offset",
                              zero_to_null(round_amount(F.col("Monto_Poliza"))).alias("Monto_Evento"))
    exported = _export_versions(spark, tables_dir).select(
        F.col("ID_Ingreso").alias("id"), F.col("exported_at").alias("at"), F.struct("export_id", "line_no").alias("place"),
        F.struct("export_id", F.col("Monto_Poliza").alias("Monto_Vigente")).alias("version"))
    found = asof.valid_versions(messages, exported).select("partition", "offset", F.col("id").alias("ID_Ingreso"), "Monto_Evento", "valid", "valid.*")
    state = (F.when(F.col("valid").isNull(), "sin_version").when(F.col("Monto_Evento").eqNullSafe(F.col("Monto_Vigente")), "igual")
             .otherwise("distinto"))
    return found.withColumn("Estado", state).drop("valid")


# ----- data quality over policy_income --------------------------------------------------------

def duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once with every field equal, and how often."""
    return quality.duplicate_entries(tables.policy_income(spark, tables_dir))


def conflicting_entry_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry ids whose rows differ, such as corrected re-entries, with their amounts."""
    return quality.conflicting_entry_versions(tables.policy_income(spark, tables_dir))


def insurer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insurer spellings that the advanced profile's character allow-list merges."""
    return quality.merged_spellings(tables.policy_income(spark, tables_dir), "Nombre_Aseguradora")


def client_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client spellings that the advanced profile's character allow-list merges."""
    return quality.merged_spellings(tables.policy_income(spark, tables_dir), "Nombre_Cliente")


def profile_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, rows where the basic and advanced profiles disagree."""
    return quality.profile_reconciliation(tables.policy_income(spark, tables_dir))


def invalid_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per column and defect that the profiles cannot read: export quality."""
    return quality.invalid_field_counts(tables.policy_income(spark, tables_dir))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the valid and quarantined tables; returns the quarantined rows."""
    out = fresh_work_dir(spark, "quarantine")
    _, quarantined = batch_jobs.quarantine_job(tables.policy_income(spark, tables_dir), out)
    return quarantined


def standardize_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All policy rows with one agreed spelling per insurer, advisor and client."""
    return spellings.standardize_names(tables.policy_income(spark, tables_dir).select(*SOURCE_COLUMNS))


def client_overlapping_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies of one client and product line whose periods overlap: clients insured twice."""
    return intervals.overlapping_policies(_advanced(spark, tables_dir))


# ----- jobs -----------------------------------------------------------------------------------

def basic_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic job over every export file; returns the written table."""
    out = fresh_work_dir(spark, "basic-job")
    return batch_jobs.basic_job(tables.policy_export_lines(spark, tables_dir), out)


def advanced_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advanced job over every export file; returns the cached view's rows."""
    out = fresh_work_dir(spark, "advanced-job")
    return batch_jobs.advanced_job(tables.policy_export_lines(spark, tables_dir), out)


def publish_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every export record to an offline topic folder; returns them decoded."""
    out = fresh_work_dir(spark, "publish-job")
    topic = TopicConfig(transport="folder", path=f"{out}/topic")
    return batch_jobs.publish_job(tables.policy_export_lines(spark, tables_dir), topic)


def quarter_slice(spark: SparkSession, tables_dir: str, trimestre: int = 1) -> DataFrame:
    """Advanced-cleaned rows of one quarter, read from the quarter-partitioned table."""
    out = fresh_work_dir(spark, "by-quarter")
    batch_jobs.write_by_quarter(_advanced(spark, tables_dir), f"{out}/por_trimestre")
    return batch_jobs.read_quarter(spark, f"{out}/por_trimestre", trimestre)


# ----- streams over the topic -----------------------------------------------------------------
# Offline, the topic is a folder of time-ordered segment files laid out from
# policy_messages; each segment is one micro-batch.

TOPIC_SEGMENTS = 4


def _stage_topic(spark: SparkSession, tables_dir: str, work: str) -> TopicConfig:
    return write_segments(tables.policy_messages(spark, tables_dir), f"{work}/topic", TOPIC_SEGMENTS)


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and message count of each non-empty micro-batch of the topic."""
    work = fresh_work_dir(spark, "stream-batch-counts")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_batch_counts(spark, topic, f"{work}/out", f"{work}/checkpoint")
    return streams.read_batch_counts(spark, f"{work}/out")


def stream_restart_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch counts over two runs: stopped after the first committed batch,
    then restarted from the same checkpoint and output folder."""
    work = fresh_work_dir(spark, "stream-restart")
    topic = _stage_topic(spark, tables_dir, work)
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    streams.run_until_first_commit(
        lambda: streams.run_batch_counts(spark, topic, out, checkpoint, wait=False))
    streams.run_batch_counts(spark, topic, out, checkpoint)
    return streams.read_batch_counts(spark, out)


def stream_batch_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch payment, insurer, advisor and amount reports, in long form."""
    work = fresh_work_dir(spark, "stream-batch-reports")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_batch_reports(spark, topic, f"{work}/out", f"{work}/checkpoint")
    return streams.read_batch_reports(spark, f"{work}/out")


def stream_skip_failed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch reports that skip failed batches: returns each batch's outcome.

    A batch fails when a larger share of its messages holds no event than in
    the whole topic. It leaves no reports, and later batches go on.
    """
    work = fresh_work_dir(spark, "stream-skip-failed")
    topic = _stage_topic(spark, tables_dir, work)
    usual = _events(spark, tables_dir).agg(F.avg(without_event().cast("int"))).first()[0] or 0.0
    streams.run_batch_reports(spark, topic, f"{work}/out", f"{work}/checkpoint", on_error="skip", max_malformed=usual)
    status = sinks.read_written(spark, f"{work}/out/estado", "batch_id long, Estado string, Error string")
    return status.select("batch_id", "Estado", "Error")


def stream_events_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded event appended once to a Parquet table, read back."""
    work = fresh_work_dir(spark, "stream-events-table")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_events_to_table(spark, topic, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table")


def stream_quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not decode to a complete event, with the reason."""
    work = fresh_work_dir(spark, "stream-quarantine")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_quarantine(spark, topic, f"{work}/out", f"{work}/checkpoint")
    return streams.read_quarantine(spark, f"{work}/out")


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded row per distinct message value: its earliest copy."""
    work = fresh_work_dir(spark, "stream-dedupe")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_dedupe(spark, topic, f"{work}/out", f"{work}/checkpoint")
    return streams.read_dedupe(spark, f"{work}/out")


def stream_cumulative_payment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-method counts over the whole topic."""
    work = fresh_work_dir(spark, "stream-payment-counts")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_cumulative_payment_counts(spark, topic, f"{work}/out", f"{work}/checkpoint")
    latest = streams.read_latest(spark, f"{work}/out", ["Metodo_Pago"],
                                 "Metodo_Pago string, count long, batch_id long")
    return latest.select("Metodo_Pago", "count")


def stream_cumulative_insurer_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-insurer rows, total and mean amount over the whole topic."""
    work = fresh_work_dir(spark, "stream-insurer-amounts")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_cumulative_insurer_amounts(spark, topic, f"{work}/out", f"{work}/checkpoint")
    return streams.read_cumulative_insurer_amounts(spark, f"{work}/out")


def stream_event_time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and amount per hourly window of event time, late events dropped."""
    work = fresh_work_dir(spark, "stream-windows")
    topic = _stage_topic(spark, tables_dir, work)
    query = streams.run_event_time_windows(spark, topic, f"{work}/out", f"{work}/checkpoint")
    return streams.read_event_time_windows(spark, f"{work}/out", streams.final_watermark(query))


def stream_batch_sql(spark: SparkSession, tables_dir: str, consulta: str = streams.DEFAULT_BATCH_SQL) -> DataFrame:
    """The answer of a SQL question to every micro-batch of the topic, asked of the view ``ingresos``."""
    work = fresh_work_dir(spark, "stream-batch-sql")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_batch_sql(spark, topic, f"{work}/out", f"{work}/checkpoint", consulta)
    return streams.read_batch_sql(spark, f"{work}/out", consulta)


def stream_amount_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages whose amount is above the 99th percentile of their insurer's cleaned entries."""
    work = fresh_work_dir(spark, "stream-alerts")
    topic = _stage_topic(spark, tables_dir, work)
    limits = materialize(_amount_limits(spark, tables_dir), "limits")
    streams.run_amount_alerts(spark, topic, limits, f"{work}/alertas", f"{work}/checkpoint")
    return sinks.read_written(spark, f"{work}/alertas", "partition int, offset long, Nombre_Aseguradora string, Monto_Poliza double, Limite double")


def _amount_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    finite = ~F.isnan("Monto_Poliza") & (F.abs("Monto_Poliza") != float("inf"))
    return exact_percentile(_advanced(spark, tables_dir).where(finite), "Nombre_Aseguradora", "Monto_Poliza", 99, "Limite")


def stream_advisor_sessions(spark: SparkSession, tables_dir: str, pausa_minutos: int = 30, espera_horas: int = 24) -> DataFrame:
    """Working sessions of each sales advisor over the whole topic, late events included."""
    work = fresh_work_dir(spark, "stream-sessions")
    topic = _stage_topic(spark, tables_dir, work)
    streams.run_advisor_sessions(spark, topic, f"{work}/out", f"{work}/checkpoint", pausa_minutos, espera_horas)
    return streams.read_advisor_sessions(spark, f"{work}/out", pausa_minutos)


def exports_to_topic_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every export record, read the topic back as a stream and total its events per report and group."""
    work = fresh_work_dir(spark, "exports-to-topic")
    topic = TopicConfig(transport="folder", path=f"{work}/topic", files_per_batch=4)
    batch_jobs.publish_exports(tables.policy_export_lines(spark, tables_dir), topic)
    streams.run_cumulative_reports(spark, topic, f"{work}/out", f"{work}/checkpoint")
    return streams.read_cumulative_reports(spark, f"{work}/out")


def history_and_live_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per insurer of the cleaned history, kept current by the topic's events of entries it does not hold."""
    work = fresh_work_dir(spark, "history-and-live")
    topic = _stage_topic(spark, tables_dir, work)
    history = _advanced(spark, tables_dir)
    known = materialize(history.select("ID_Ingreso").where("ID_Ingreso IS NOT NULL").distinct(), "known-entries")
    streams.run_live_totals(spark, topic, known, f"{work}/vivas", f"{work}/checkpoint")
    return live_totals.current_totals(live_totals.month_parts(history), streams.read_live_totals(spark, f"{work}/vivas"))


# ----- message timing -------------------------------------------------------------------------

def late_messages(spark: SparkSession, tables_dir: str, umbral_minutos: float = 60) -> DataFrame:
    """Messages that reached the topic more than the threshold after their event time."""
    return timing.late_messages(tables.policy_messages(spark, tables_dir), umbral_minutos)


def message_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: messages, malformed ones and delay behind event time."""
    return timing.message_delay_by_hour(tables.policy_messages(spark, tables_dir))


# ----- estimates, groups, forecasts -----------------------------------------------------------

def approx_distinct_clients_by_insurer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and a sketch estimate of distinct clients per insurer."""
    return estimates.approx_distinct_clients_by_insurer(_advanced(spark, tables_dir))


def amount_quantiles_by_insurer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of the median, 90th and 99th percentile amount per insurer."""
    return estimates.amount_quantiles_by_insurer(_advanced(spark, tables_dir))


def monthly_amount_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three monthly totals per insurer from a least-squares trend."""
    return estimates.monthly_amount_forecast(_advanced(spark, tables_dir))


def policy_amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust z-scores of each entry's amount, premium, expenses and lag within its insurer and
    product line."""
    return estimates.policy_amount_anomalies(_advanced(spark, tables_dir))


def client_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client name spellings grouped by shared policy numbers, chains included."""
    return graph.client_identity_clusters(_advanced(spark, tables_dir))
