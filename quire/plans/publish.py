"""Jobs that publish batch outputs: archive, staging, the nightly run, reruns, exports and reports.

Each job writes under the session's output folder and returns a small summary
DataFrame read from what it wrote or counted.  Shared intermediates are
checkpointed into the session's checkpoint folder, which cuts their lineage
and lets a lost executor's work be re-read rather than recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import DEFAULT_RERUN_DAY, DEFAULT_SPAN, RULES, BatchSpan, Rules
from quire.operators import documents as docs
from quire.operators import movements as mv
from quire.operators import orders as od
from quire.operators import reports as rp
from quire.operators import stock as st
from quire.operators.sequencing import number_lines
from quire.plans.daily import DailyRun
from quire.session import checkpoint_dir, output_root, stage_table
from quire.sinks import text as tx
from quire.sinks.datasets import counted_by_day, joined_texts, run_concurrently, write_batches, write_empty
from quire.sources.decode import decode_replacing
from quire.sources.landing import STANDARD_NAMES, batch_calendar
from quire.sources.tables import FeedStore
from quire.sources.transactions import feed_batch_date

NIGHTLY_OUTPUTS = ("transfer_extract", "transfer_upload", "review_header", "review_detail", "credit_header",
                   "credit_detail", "sales_header", "sales_detail", "stock_shortfall", "locked_stock",
                   "in_process_stock", "remapped")

# The output that fills each sheet of the upload workbooks.
SHEET_OUTPUTS = {
    ("TRANSFER_SAGE_UPLOAD", "Transfer"): "transfer_upload",
    ("RV_SAGE_UPLOAD", "RV_Header"): "review_header",
    ("RV_SAGE_UPLOAD", "RV_Detail"): "review_detail",
    ("CR_SAGE_UPLOAD", "Credit_Debit_Notes"): "credit_header",
    ("CR_SAGE_UPLOAD", "Credit_Debit_Details"): "credit_detail",
    ("SL_SAGE_UPLOAD", "Orders"): "sales_header",
    ("SL_SAGE_UPLOAD", "Order_Details"): "sales_detail",
}

# Sort order of each written sheet: headers by id, details by id and line.
SHEET_ORDER = {
    "Transfer": ("line_no",),
    "RV_Header": ("ORDUNIQ",), "RV_Detail": ("ORDUNIQ", "LINENUM"),
    "Credit_Debit_Notes": ("CRDUNIQ",), "Credit_Debit_Details": ("CRDUNIQ", "LINENUM"),
    "Orders": ("ORDUNIQ",), "Order_Details": ("ORDUNIQ", "LINENUM"),
}


def _days(batches: DataFrame) -> list[date]:
    """The batch days of a run; a span bounds their number."""
    return sorted(r.batch_date for r in batches.select("batch_date").distinct().collect())


def _days_frame(spark: SparkSession, days: list[date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "batch_date date")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _written_batches(df: DataFrame, path: str, days: list[date], render: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Write ``df`` as the batches ``days`` of a dataset and read them back, so later outputs start from rows gathered by day.

    ``render`` makes the written columns from gathered rows.
    """
    write_batches(df, path, days, render=render)
    schema = render(df).schema
    return df.sparkSession.read.schema(schema).parquet(path).where(F.col("batch_date").isin(days)).select(*schema.names)


class Published:
    """The day's outputs built from its cleaned lines and movements, which are written first as IPS_DAILY and IPS_INV."""

    # Outputs that select from these two datasets keep their layout by day.
    GATHERED = frozenset({"transfer_extract", "transfer_upload", "review_header", "review_detail", "credit_header",
                          "credit_detail", "sales_header", "sales_detail"})

    def __init__(self, run: DailyRun, out: str, days: list[date], part: str = ""):
        self.run = run
        screened, self.remapped = counted_by_day(run.screened, F.col("Crossref") == "X")
        clean = lambda lines: od.clean_lines(lines, run.rules).select(*od.CLEAN_COLUMNS)
        daily, self.moves = run_concurrently([lambda: _written_batches(screened, f"{out}/IPS_DAILY{part}", days, clean),
                                              lambda: _written_batches(run.clean_moves, f"{out}/IPS_INV{part}", days)])
        self.routed = od.route_lines(daily)
        self.positions = run.position_rows
        extract = mv.transfer_extract(self.moves)
        demand = st.warehouse_demand(self.routed)
        self.outputs: dict[str, DataFrame] = {
            "transfer_extract": extract,
            "transfer_upload": mv.transfer_upload(extract),
            "review_header": docs.review_header(self.routed),
            "review_detail": docs.review_detail(self.routed),
            "credit_header": docs.credit_header(self.routed),
            "credit_detail": docs.credit_detail(self.routed),
            "sales_header": docs.sales_header(self.routed),
            "sales_detail": docs.sales_detail(self.routed),
            "stock_shortfall": st.stock_shortfall(demand, run.store.warehouse_stock),
            "locked_stock": st.locked_stock(self.positions, run.rules),
            "in_process_stock": st.in_process_stock(self.positions, run.rules),
        }

    def sheets(self) -> dict[tuple[str, str], DataFrame]:
        return {sheet: self.outputs[name] for sheet, name in SHEET_OUTPUTS.items()}

    def extract_files(self, batches: DataFrame) -> DataFrame:
        plans = [(tx.TRANSFER_CSV, self.outputs["transfer_extract"]),
                 (tx.ING_TRANSFERS_CSV, self.outputs["stock_shortfall"]),
                 (tx.LOCKEDT_TXT, self.outputs["locked_stock"]),
                 (tx.INPRO_TXT, self.outputs["in_process_stock"])]
        return _union([tx.extract_file(rows, spec, batches) for spec, rows in plans])


def _sheet_task(df: DataFrame, sheet: str, path: str, days: list[date]):
    """A write of one sheet as text cells, sorted by its numbers before they become text."""
    return lambda: write_batches(df.drop("path"), path, days, sort_cols=SHEET_ORDER[sheet], render=lambda cells: docs.sheet_as_text(cells.drop("line_no")))


def _companion_tasks(spark: SparkSession, out: str, days: list[date], part: str = "") -> list:
    """Writes of the header-only sheets that the credit import requires, each an empty table for every batch."""
    return [lambda s=df.schema, p=f"{out}/CR_SAGE_UPLOAD/{sheet}{part}": write_empty(spark, s, [f"{p}/batch_date={day}" for day in days])
            for sheet, df in docs.credit_companion_sheets(spark).items()]


def publish_batches(run: DailyRun, batches: DataFrame, out: str, cleared: list[date] | None = None, part: str = "") -> DataFrame:
    """Write every nightly output of ``batches`` and return rows per batch and output.

    Earlier outputs of these batches are replaced, also by nothing, and those of the
    ``cleared`` days are emptied.  Rows are counted while they are written.
    ``part`` names a folder inside each dataset that takes this run alone.
    """
    days = _days(batches)
    replaced = sorted({*days, *(cleared or ())})
    spark = run.spark
    published = Published(run, out, replaced, part)
    lines = published.extract_files(batches)
    tasks = {name: lambda d=df, p=f"{out}/{name}{part}", g=name in published.GATHERED: write_batches(d, p, replaced, gathered=g) for name, df in published.outputs.items()}
    others = [lambda: tx.write_text_lines(lines, f"{out}/files{part}", replaced, *tx.FILE_ORDER),
              lambda: write_batches(run.feed_freshness(), f"{out}/freshness_warnings{part}", replaced),
              *[_sheet_task(df, sheet, f"{out}/workbooks/{workbook}/{sheet}{part}", replaced) for (workbook, sheet), df in published.sheets().items()],
              *_companion_tasks(spark, f"{out}/workbooks", replaced, part)]
    written = dict(zip(tasks, run_concurrently([*tasks.values(), *others]))) | {"remapped": published.remapped()}
    # At most one row for each batch day and output.
    summary = spark.createDataFrame([(day, name, written[name].get(day, 0)) for day in days for name in NIGHTLY_OUTPUTS], "batch_date date, output string, rows bigint")
    sheet_rows = [(day, workbook, sheet, written[name].get(day, 0)) for (workbook, sheet), name in SHEET_OUTPUTS.items() for day in days]
    manifest = docs.sheet_manifest(batches, spark.createDataFrame(sheet_rows, "batch_date date, workbook string, sheet string, rows bigint"), docs.WORKBOOKS)
    run_concurrently([lambda: write_batches(summary, f"{out}/run_counts{part}", replaced), lambda: write_batches(manifest, f"{out}/sheet_manifest{part}", replaced)])
    return summary


def nightly_batch(spark: SparkSession, root: str, span: BatchSpan = DEFAULT_SPAN) -> DataFrame:
    """Every complete batch of the span turned into all uploads and extracts; rows per output.

    Batches with a completeness finding are skipped and write nothing.
    """
    base = DailyRun.open(spark, root, span=span)
    batches = _days_frame(spark, _days(base.complete))
    out = output_root(spark) + "/nightly"
    write_batches(base.completeness, f"{out}/completeness_findings", _days(batch_calendar(spark, span)))
    return publish_batches(base.for_batches(batches), batches, out)


def manual_rerun_day(spark: SparkSession, root: str, day: date = DEFAULT_RERUN_DAY) -> DataFrame:
    """Rerun one day from its selected files, whatever the completeness gate says.

    Replaces only that day's outputs; a feed with no selected file gives empty outputs.
    """
    base = DailyRun.open(spark, root)
    batches = spark.createDataFrame([(day,)], "batch_date date")
    out = output_root(spark) + "/nightly"
    return publish_batches(base.for_batches(batches), batches, out)


# ---- staging -----------------------------------------------------------------

def archive_selected(run: DailyRun, out: str, days: list[date]) -> DataFrame:
    """Archive each batch's selected raw rows under the standard feed names; rows per batch and feed."""
    sources = {"transactions": run.order_rows, "movements": run.move_rows.drop("run_date"),
               "positions": run.position_rows}

    def archive(feed: str, rows: DataFrame) -> dict[date, int]:
        moved, restore = joined_texts(rows)
        return write_batches(moved, f"{out}/{STANDARD_NAMES[feed]}", days, render=restore)

    written = run_concurrently([lambda f=feed, r=rows: archive(f, r) for feed, rows in sources.items()])
    counts = run.spark.createDataFrame([(day, feed, n) for feed, rows in zip(sources, written) for day, n in rows.items()], "batch_date date, feed string, rows bigint")
    sel = run.selection.select("batch_date", "feed", "path")
    names = run.spark.createDataFrame(list(STANDARD_NAMES.items()), "feed string, standard_name string")
    return (counts.join(sel, ["batch_date", "feed"], "inner")
            .join(F.broadcast(names), "feed", "inner")
            .select("batch_date", "feed", "standard_name", "path", F.col("rows").cast("bigint")))


def archive_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Keep every batch's untouched selected feed rows under standard names, replacing older copies."""
    run = DailyRun.open(spark, root)
    return stage_table(archive_selected(run, output_root(spark) + "/archive", _days(batch_calendar(spark, run.span))), "archived")


def stage_batch(spark: SparkSession, root: str) -> DataFrame:
    """Select, gate, archive and number each complete day's feeds for the rule job.

    One row per staged batch and feed: the selected path, its row count and,
    for the stock feeds, the freshness warning.
    """
    base = DailyRun.open(spark, root)
    run = base.for_batches(_days_frame(spark, _days(base.complete)))
    # Days that became incomplete lose what an earlier run staged for them.
    days = _days(batch_calendar(spark, base.span))
    out = output_root(spark) + "/staging"
    write_batches(base.completeness, f"{out}/completeness_findings", days)
    archived = stage_table(archive_selected(run, f"{out}/archive", days), "archived")
    tx.write_numbered_feed(run.order_rows, f"{out}/files", days, run.rules.order_id_start)
    fresh = stage_table(run.feed_freshness(), "freshness")
    write_batches(fresh, f"{out}/freshness_warnings", days)
    sel = run.selection.select("batch_date", "feed", "path")
    counts = archived.select("batch_date", "feed", "rows")
    return (sel.join(counts, ["batch_date", "feed"], "left")
            .join(fresh.select("batch_date", "feed", "stale"), ["batch_date", "feed"], "left")
            .select("batch_date", "feed", "path", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    "stale"))


def number_raw_lines(lines: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Raw lines of transaction files with the line number and order id that the load needs: path, line_no, text.

    Lines are not parsed: the order number is the text before the first tab, and lines
    with too few or too many fields stay.  Empty lines are left out.
    """
    kept = decode_replacing(lines).where("text <> ''").withColumn("Ordnum", F.substring_index("text", "\t", 1))
    numbered = number_lines(kept, rules.order_id_start, batch="path")
    return numbered.select("path", "line_no", F.concat_ws("\t", "text", "Line_num", "Order_id").alias("text"))


def number_raw_feed(spark: SparkSession, root: str) -> DataFrame:
    """Number the re-sent transaction files and write each batch's as IPS_DAILY.TXT, in line order."""
    numbered = stage_table(number_raw_lines(FeedStore(spark, root).feed_lines), "numbered_lines")
    files = numbered.withColumns({"batch_date": feed_batch_date(F.col("path")), "file": F.lit("IPS_DAILY.TXT")}).where("batch_date is not null")
    tx.write_text_lines(files, output_root(spark) + "/raw_numbered/files", _days(files.select("batch_date").distinct()), "line_no")
    return numbered


# ---- exports and reports -------------------------------------------------------

def sheet_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet of the four upload workbooks per batch with a non-empty transactions or movements file."""
    run = DailyRun.open(spark, root)
    batches = run.batches_with("transactions", "movements", non_empty=True)
    counts = docs.document_sheet_counts(run.routed).unionByName(
        docs.sheet_counts("TRANSFER_SAGE_UPLOAD", "Transfer", run.transfer_extract()))
    return docs.sheet_manifest(batches, counts, docs.WORKBOOKS)


def export_from_staged(spark: SparkSession, root: str) -> DataFrame:
    """Sales and credit uploads from the staged daily table, with SQL null logic; the sheet manifest."""
    run = DailyRun.open(spark, root)
    checkpoint_dir(spark)
    staged_all = stage_table(run.routed, "routed")
    batches = staged_all.select("batch_date").distinct()
    staged = docs.staged_lines(staged_all)
    out = output_root(spark) + "/staged_export"
    sheets = {
        ("SL_SAGE_UPLOAD", "Orders"): docs.staged_sales_header(staged),
        ("SL_SAGE_UPLOAD", "Order_Details"): docs.staged_sales_detail(staged),
        ("CR_SAGE_UPLOAD", "Credit_Debit_Notes"): docs.staged_credit_header(staged),
        ("CR_SAGE_UPLOAD", "Credit_Debit_Details"): docs.staged_credit_detail(staged),
    }
    counts = [docs.sheet_counts(workbook, sheet, df) for (workbook, sheet), df in sheets.items()]
    days = _days(batch_calendar(spark, run.span))
    run_concurrently([_sheet_task(df, sheet, f"{out}/{workbook}/{sheet}", days) for (workbook, sheet), df in sheets.items()]
                     + _companion_tasks(spark, out, _days(batches)))
    manifest = docs.sheet_manifest(batches, _union(counts), docs.STAGED_WORKBOOKS)
    write_batches(manifest, f"{out}/sheet_manifest", days)
    return manifest.select("batch_date", "workbook", "sheet", "position", "rows", "named_range")


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    """Gate the enabled reports per batch and write each passing report; one row per written report.

    A batch with an empty enabled report fails: none of its reports is written, and
    those of an earlier run are emptied.  The gate is written with the reason.
    """
    run = DailyRun.open(spark, root)
    items = run.store.item_master
    enabled = rp.enabled_reports(run.store.report_switches)
    known = [r.report_name for r in enabled.where(F.col("report_name").isin(*rp.REPORTS)).collect()]
    moves = stage_table(run.clean_moves, "clean_movements")
    reports: dict[str, DataFrame] = {}

    def build(name: str) -> None:
        query = rp.REPORTS[name].query
        rows = rp.report_adjustments(run.order_rows, items) if query == "report_adjustments" else getattr(rp, query)(moves, items)
        reports[name] = stage_table(rows, name)

    run_concurrently([lambda n=name: build(n) for name in known])
    none = spark.createDataFrame([], "batch_date date, report_name string, rows bigint")
    counts = _union([none, *(df.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows"))
                             .select("batch_date", F.lit(name).alias("report_name"), "rows") for name, df in reports.items())])
    gate = stage_table(rp.report_gate(run.batches_with("movements", "transactions"), enabled, counts), "report_gate")
    out = output_root(spark) + "/reports"
    days = _days(batch_calendar(spark, run.span))
    failing = gate.where(F.col("status").isin("empty", "none")).select("batch_date").distinct()
    ok = gate.join(failing, "batch_date", "left_anti").where(F.col("status") == "ok")
    tasks = [lambda: write_batches(gate, f"{out}/report_gate", days)]
    summaries = [spark.createDataFrame([], "batch_date date, report string, rows bigint, header_offset int, columns string")]
    for name in sorted(reports):
        spec, df = rp.REPORTS[name], reports[name]
        cols = rp.report_columns(df, spec)
        mine = ok.where(F.col("report_name") == name)
        rows = df.join(mine.select("batch_date"), "batch_date", "left_semi").select("batch_date", *cols)
        tasks.append(lambda d=rows, p=f"{out}/{name}": write_batches(d, p, days))
        summaries.append(mine.select("batch_date", F.lit(name).alias("report"), "rows",
                                     F.lit(spec.header_offset).alias("header_offset"), F.lit(",".join(cols)).alias("columns")))
    run_concurrently(tasks)
    return _union(summaries)


def write_companion_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The five sheets without rows that the credit import requires, written per batch and described by column."""
    run = DailyRun.open(spark, root)
    days = _days(run.batches_with("transactions", "movements", non_empty=True))
    run_concurrently(_companion_tasks(spark, output_root(spark) + "/companion_sheets", days))
    rows = [(day, sheet.name, sheet.position, i + 1, column) for day in days for sheet in docs.WORKBOOKS
            if sheet.name in docs.CREDIT_COMPANION_SHEETS for i, column in enumerate(sheet.columns)]
    return spark.createDataFrame(rows, "batch_date date, sheet string, position int, column_no int, column_name string")
