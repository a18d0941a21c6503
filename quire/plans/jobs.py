"""Query functions: each takes a session and the folder holding the tables.

Every function reads the landed tables under ``root`` and returns the result
DataFrame; the ones that publish outputs write them under the session's
output folder first (see ``quire.session.output_root``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT_RERUN_CUTOFF
from quire.operators import analysis as an
from quire.operators.allocation import transfer_allocation as allocated_transfers
from quire.operators import documents as docs
from quire.operators import orders as od
from quire.operators import quality as qa
from quire.operators import reconciliation as rc
from quire.operators import reports as rp
from quire.plans.daily import DailyRun
from quire.plans.publish import (
    archive_raw_feeds,
    export_from_staged,
    manual_rerun_day,
    nightly_batch,
    number_raw_feed,
    run_reports,
    sheet_manifest,
    stage_batch,
    write_companion_sheets,
)
from quire.plans.resent import rerun_resent_files
from quire.session import apply_job_settings, stage_table
from quire.streaming.ingest import incremental_ingest, stream_order_numbering, stream_transfer_extract
from quire.sources import decode as dc
from quire.sources import landing as ld
from quire.sources import stock_lines as sl
from quire.sources import transactions as tr
from quire.sources.tables import FeedStore


def _run(spark: SparkSession, root: str) -> DailyRun:
    apply_job_settings(spark)
    return DailyRun.open(spark, root)


# ---- landing and gates -------------------------------------------------------

def scan_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long after the start of its run date each batch's last file arrived, to plan the nightly start."""
    return qa.arrival_delay(_run(spark, root).all_selected)


def match_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file tagged with its feed and batch by the naming rules."""
    return _run(spark, root).matched


def latest_feed_file(spark: SparkSession, root: str) -> DataFrame:
    """The file every later step reads for each batch day and feed."""
    return _run(spark, root).all_selected.drop("run_date")


def feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Batch days whose three feeds are not all present and non-empty."""
    return _run(spark, root).completeness


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Stock files whose first lines carry a file date other than the run date."""
    return _run(spark, root).feed_freshness()


def batches_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Batch feeds whose chosen file changes once files listed after the cut-off count."""
    apply_job_settings(spark)
    return ld.batches_to_rerun(FeedStore(spark, root).feed_files, DEFAULT_RERUN_CUTOFF)


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys listed more than once."""
    s = FeedStore(spark, root)
    return qa.lookup_key_conflicts(s.account_map, s.item_master, s.warehouse_stock)


def read_lookup_tables(spark: SparkSession, root: str) -> DataFrame:
    """A profile of the three lookups a run reads: rows, distinct keys and null values per lookup."""
    s = FeedStore(spark, root)
    parts = [
        s.account_map.select(F.lit("account_map").alias("lookup"), F.col("Billto").alias("key"),
                             F.col("Ssacct").cast("string").alias("value")),
        s.item_master.select(F.lit("item_master").alias("lookup"), F.trim("ITEMNO").alias("key"),
                             F.col("DESC").cast("string").alias("value")),
        s.warehouse_stock.select(F.lit("warehouse_stock").alias("lookup"), F.col("ISBN").alias("key"),
                                 F.col("INGOH").cast("string").alias("value")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("lookup").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("key").alias("keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"))


# ---- raw transaction text ------------------------------------------------------

def decode_feed_text(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent transaction lines decoded as UTF-8, or the whole file as Windows-1252."""
    return dc.decode_feed_text(FeedStore(spark, root).feed_lines)


def scrub_text(spark: SparkSession, root: str) -> DataFrame:
    """Decoded lines with double quotes, apostrophes and commas removed."""
    return dc.scrub_text(decode_feed_text(spark, root))


def scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Decoded lines parsed into the 22 typed order-line fields."""
    return tr.scan_transactions(decode_feed_text(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Decoded lines the parser rejects, with the first reason."""
    return tr.quarantine_bad_lines(decode_feed_text(spark, root))


# ---- raw stock text --------------------------------------------------------------

def scan_movements(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent movement lines parsed into their 13 typed fields."""
    return sl.scan_stock_lines(FeedStore(spark, root).stock_feed_lines, "movements")


def scan_positions(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent position lines parsed into their 13 typed fields."""
    return sl.scan_stock_lines(FeedStore(spark, root).stock_feed_lines, "positions")


def rejected_stock_lines(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent movement and position lines that do not parse, with the first reason."""
    return sl.rejected_stock_lines(FeedStore(spark, root).stock_feed_lines)


# ---- order lines -----------------------------------------------------------------

def number_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line numbers within orders and dense order ids, per batch, in file order."""
    return _run(spark, root).numbered.select("batch_date", "path", "line_no", "Ordnum", "Line_num", "Order_id")


def numbered_feed_text(spark: SparkSession, root: str) -> DataFrame:
    """The numbered transaction feed as tab-separated text lines."""
    return _run(spark, root).numbered_feed_text()


def screen_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Billable lines with their final billing account."""
    return _run(spark, root).screened.select("batch_date", "path", "line_no", "Billto", "Crossref")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The staged daily table: screened lines after the return, price, warehouse and tag rules."""
    return _run(spark, root).cleaned


def route_documents(spark: SparkSession, root: str) -> DataFrame:
    """The upload each cleaned line goes to: RV, CR or SL."""
    return _run(spark, root).routed.select("batch_date", "path", "line_no", "Order_id", "Line_num", "doc_type")


def pdate_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lines whose order date cannot be read."""
    return od.pdate_failures(_run(spark, root).routed)


def headerless_documents(spark: SparkSession, root: str) -> DataFrame:
    """Orders with detail lines but no header line in some upload."""
    return docs.headerless_documents(_run(spark, root).routed)


def review_header(spark: SparkSession, root: str) -> DataFrame:
    """Sheet RV_Header of the review-copy upload."""
    return _run(spark, root).review_header()


def review_detail(spark: SparkSession, root: str) -> DataFrame:
    """Sheet RV_Detail of the review-copy upload."""
    return _run(spark, root).review_detail()


def credit_header(spark: SparkSession, root: str) -> DataFrame:
    """Sheet Credit_Debit_Notes of the credit upload."""
    return _run(spark, root).credit_header()


def credit_detail(spark: SparkSession, root: str) -> DataFrame:
    """Sheet Credit_Debit_Details of the credit upload."""
    return _run(spark, root).credit_detail()


def sales_header(spark: SparkSession, root: str) -> DataFrame:
    """Sheet Orders of the sales upload."""
    return _run(spark, root).sales_header()


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    """Sheet Order_Details of the sales upload."""
    return _run(spark, root).sales_detail()


def render_sheet_text(spark: SparkSession, root: str) -> DataFrame:
    """The sales detail sheet as the all-text cells the accounting import reads."""
    return docs.render_sales_detail_text(_run(spark, root).sales_detail())


def staged_sales_header(spark: SparkSession, root: str) -> DataFrame:
    """Sales headers exported from the staged table with SQL null logic."""
    return docs.staged_sales_header(_run(spark, root).staged)


def staged_sales_detail(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines exported from the staged table with SQL null logic."""
    return docs.staged_sales_detail(_run(spark, root).staged)


def staged_credit_header(spark: SparkSession, root: str) -> DataFrame:
    """Credit headers exported from the staged table with SQL null logic."""
    return docs.staged_credit_header(_run(spark, root).staged)


def staged_credit_detail(spark: SparkSession, root: str) -> DataFrame:
    """Credit lines exported from the staged table, each with its own warehouse."""
    return docs.staged_credit_detail(_run(spark, root).staged)


# ---- stock -----------------------------------------------------------------------

def warehouse_demand(spark: SparkSession, root: str) -> DataFrame:
    """Sold quantity per batch and title shipping from the main warehouse."""
    return _run(spark, root).warehouse_demand()


def stock_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose sold quantity exceeds whole units on hand at the main warehouse."""
    return _run(spark, root).stock_shortfall()


def locked_stock(spark: SparkSession, root: str) -> DataFrame:
    """Quality-hold positions at the main site."""
    return _run(spark, root).locked_stock()


def in_process_stock(spark: SparkSession, root: str) -> DataFrame:
    """Positions still in process at the main site."""
    return _run(spark, root).in_process_stock()


# ---- movements -------------------------------------------------------------------

def clean_movements(spark: SparkSession, root: str) -> DataFrame:
    """The staged movement table: warehouse classes, ignored activity dropped, transfers routed."""
    return _run(spark, root).clean_moves


def transfer_extract(spark: SparkSession, root: str) -> DataFrame:
    """Transfers to post from the distributor's I locations."""
    return _run(spark, root).transfer_extract()


def transfer_upload(spark: SparkSession, root: str) -> DataFrame:
    """Sheet Transfer of the transfer upload, as text."""
    return _run(spark, root).transfer_upload()


def delimited_extract_text(spark: SparkSession, root: str) -> DataFrame:
    """Exact lines of Transfer.csv, ING_Transfers.csv, LOCKEDT.TXT and INPRO.TXT per batch."""
    return _run(spark, root).extract_lines()


# ---- reports ---------------------------------------------------------------------

def enabled_reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports the control table switches on."""
    return rp.enabled_reports(FeedStore(spark, root).report_switches)


def report_gate(spark: SparkSession, root: str) -> DataFrame:
    """Status of each enabled report per batch: ok, empty, unknown or none."""
    return _run(spark, root).report_gate()


def report_cc_ips(spark: SparkSession, root: str) -> DataFrame:
    """Cycle-count adjustments at the distributor's main site."""
    return _run(spark, root).report("report_cc_ips")


def report_cc_ing(spark: SparkSession, root: str) -> DataFrame:
    """Cycle-count adjustments at the main warehouse."""
    return _run(spark, root).report("report_cc_ing")


def report_oh_ips(spark: SparkSession, root: str) -> DataFrame:
    """On-hand corrections at the distributor's main site."""
    return _run(spark, root).report("report_oh_ips")


def report_oh_ing(spark: SparkSession, root: str) -> DataFrame:
    """On-hand corrections at the main warehouse."""
    return _run(spark, root).report("report_oh_ing")


def report_rr(spark: SparkSession, root: str) -> DataFrame:
    """RR movements at any warehouse, keyed by ISBN."""
    return _run(spark, root).report("report_rr")


def report_ti(spark: SparkSession, root: str) -> DataFrame:
    """TI movements at any warehouse."""
    return _run(spark, root).report("report_ti")


def report_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Sales and return adjustment lines as landed, with item-master titles."""
    return _run(spark, root).report("report_adjustments")


# ---- analysis --------------------------------------------------------------------

def late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose order number already came in an earlier batch."""
    return an.late_order_lines(stage_table(_run(spark, root).numbered, "numbered"))


def repeated_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that repeat an earlier line in every field."""
    run = _run(spark, root)
    return an.repeated_order_lines(run.order_rows, run.routed_unnumbered)


def return_rate_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Returned against sold quantity per batch and billing account."""
    return an.return_rate_by_account(_run(spark, root).routed_unnumbered)


def days_of_cover(spark: SparkSession, root: str, first: date = date(2026, 5, 4), last: date = date(2026, 5, 31)) -> DataFrame:
    """How long main-warehouse stock lasts at the demand from ``first`` to ``last``."""
    run = _run(spark, root)
    window = F.col("batch_date").between(first, last)
    delivered = run.all_selected.where(window & (F.col("feed") == "transactions") & (F.col("length") > 0)).count()
    return an.days_of_cover(run.warehouse_demand().where(window), run.store.warehouse_stock, delivered)


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose stock changed between two days by other than the day's movements."""
    run = _run(spark, root)
    return rc.stock_reconciliation(run.all_selected, run.move_rows, run.position_rows)


def transfer_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Transfers to correct where a newer movement file replaced one already posted."""
    run = _run(spark, root)
    files = ld.pin_selection(rc.replaced_movement_files(run.matched, run.all_selected), run.span)
    paths = [r.path for r in files.collect()]
    return rc.transfer_corrections(files, run.store.stock_moves.where(F.col("path").isin(paths)))


def credit_companion_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Write the header-only sheets of each batch's credit workbook; one row per batch, sheet and column."""
    return write_companion_sheets(spark, root)


def transfer_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Which of the distributor's stock covers which order line that the main warehouse can't fill."""
    run = _run(spark, root)
    return allocated_transfers(run.routed_unnumbered, run.store.warehouse_stock, run.position_rows, run.rules)


def demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each title's recent daily demand against the weeks before, to restock titles that take off."""
    run = _run(spark, root)
    return an.demand_trend(run.warehouse_demand(), run.all_selected.where("feed = 'transactions'"))


def stuck_stock(spark: SparkSession, root: str) -> DataFrame:
    """Titles that stay on quality hold or in process at the main site day after day."""
    run = _run(spark, root)
    held = [df.select("batch_date", "ISBN", "Invcode", "QTY") for df in (run.locked_stock(), run.in_process_stock())]
    return an.stuck_stock(held[0].unionByName(held[1]), run.all_selected.where("feed = 'positions'"))


def overpaid_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits that refund more per copy than the account last paid for the title."""
    return an.overpaid_credits(_run(spark, root).routed_unnumbered)
