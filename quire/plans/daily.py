"""The daily run as one lazily built plan over any number of batch days.

``DailyRun`` wires the operators together: listing, selection, numbering,
rules, documents, stock and reports.  Every intermediate is a DataFrame keyed
by ``batch_date``, so one day and a whole span share the same plan.  Nothing
here reads the clock: the run date always comes from the batch.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.config import DEFAULT_SPAN, RULES, BatchSpan, Rules
from quire.operators import documents as docs
from quire.operators import movements as mv
from quire.operators import orders as od
from quire.operators import quality as qa
from quire.operators import reports as rp
from quire.operators import stock as st
from quire.operators.sequencing import number_lines
from quire.sinks import text as tx
from quire.sources.landing import latest_feed_file, match_feed_files, pin_selection, selected_rows
from quire.sources.tables import FeedStore


class DailyRun:
    """Lazy plans for the batches of a span, optionally narrowed to some days.

    ``only`` restricts every feed to the listed batch days (a DataFrame with a
    ``batch_date`` column, one row per day); the selection itself is always
    computed from the whole listing, unless ``selected`` names the files to read.
    """

    def __init__(self, store: FeedStore, span: BatchSpan = DEFAULT_SPAN, rules: Rules = RULES,
                 only: DataFrame | None = None, order_lines: DataFrame | None = None,
                 feed_files: DataFrame | None = None, selected: DataFrame | None = None):
        self.store = store
        self.spark = store.spark
        self.span = span
        self.rules = rules
        self.only = only
        self._order_lines = order_lines
        self._feed_files = feed_files
        self._selected = selected

    @classmethod
    def open(cls, spark, root: str, **kwargs) -> "DailyRun":
        return cls(FeedStore(spark, root), **kwargs)

    def for_batches(self, batches: DataFrame) -> "DailyRun":
        return DailyRun(self.store, self.span, self.rules, only=batches, order_lines=self._order_lines,
                        feed_files=self._feed_files, selected=self._selected)

    # ---- listing and selection ---------------------------------------------

    @cached_property
    def listing(self) -> DataFrame:
        return self._feed_files if self._feed_files is not None else self.store.feed_files

    @cached_property
    def matched(self) -> DataFrame:
        return match_feed_files(self.listing, self.span)

    @cached_property
    def all_selected(self) -> DataFrame:
        """latest_feed_file over the span, whatever ``only`` says, or the files that the run was given; pinned as a literal table."""
        return pin_selection(latest_feed_file(self.matched) if self._selected is None else self._selected, self.span)

    @cached_property
    def selection(self) -> DataFrame:
        sel = self.all_selected
        if self.only is not None:
            sel = pin_selection(sel.join(F.broadcast(self.only.select("batch_date")), "batch_date", "left_semi"),
                                self.span)
        return sel

    def selected_paths(self, feed: str) -> list[str]:
        return [r.path for r in self.selection.where(F.col("feed") == feed).select("path").collect()]

    def feed_rows(self, rows: DataFrame, feed: str) -> DataFrame:
        return selected_rows(rows, self.selection, feed, self.selected_paths(feed))

    @cached_property
    def completeness(self) -> DataFrame:
        return qa.feed_completeness(self.all_selected, self.span)

    @cached_property
    def complete(self) -> DataFrame:
        return qa.complete_batches(self.all_selected, self.span)

    def batches_with(self, *feeds: str, non_empty: bool = False) -> DataFrame:
        sel = self.selection.where(F.col("feed").isin(*feeds))
        if non_empty:
            sel = sel.where(F.col("length") > 0)
        return sel.select("batch_date").distinct()

    # ---- order lines -------------------------------------------------------

    @cached_property
    def order_rows(self) -> DataFrame:
        rows = self._order_lines if self._order_lines is not None else self.store.order_lines
        return self.feed_rows(rows, "transactions").drop("run_date")

    @cached_property
    def numbered(self) -> DataFrame:
        return number_lines(self.order_rows, self.rules.order_id_start)

    @cached_property
    def screened(self) -> DataFrame:
        return od.screen_lines(self.numbered, self.store.account_map, self.rules)

    @cached_property
    def cleaned(self) -> DataFrame:
        return od.clean_lines(self.screened, self.rules).select(*od.CLEAN_COLUMNS)

    @cached_property
    def routed(self) -> DataFrame:
        return od.route_lines(self.cleaned)

    @cached_property
    def routed_unnumbered(self) -> DataFrame:
        """The same rules without line numbers or order ids, for queries that never use them.

        Numbering shuffles every order line; demand and shortfall only need a
        partial aggregate, so they skip it.
        """
        screened = od.screen_lines(self.order_rows, self.store.account_map, self.rules)
        return od.route_lines(od.clean_lines(screened, self.rules))

    # ---- documents ---------------------------------------------------------

    def review_header(self) -> DataFrame:
        return docs.review_header(self.routed)

    def review_detail(self) -> DataFrame:
        return docs.review_detail(self.routed)

    def credit_header(self) -> DataFrame:
        return docs.credit_header(self.routed)

    def credit_detail(self) -> DataFrame:
        return docs.credit_detail(self.routed)

    def sales_header(self) -> DataFrame:
        return docs.sales_header(self.routed)

    def sales_detail(self) -> DataFrame:
        return docs.sales_detail(self.routed)

    @cached_property
    def staged(self) -> DataFrame:
        return docs.staged_lines(self.routed)

    # ---- stock -------------------------------------------------------------

    def warehouse_demand(self) -> DataFrame:
        return st.warehouse_demand(self.routed_unnumbered)

    def stock_shortfall(self) -> DataFrame:
        return st.stock_shortfall(self.warehouse_demand(), self.store.warehouse_stock)

    @cached_property
    def position_rows(self) -> DataFrame:
        return self.feed_rows(self.store.stock_positions, "positions").drop("run_date")

    def locked_stock(self) -> DataFrame:
        return st.locked_stock(self.position_rows, self.rules)

    def in_process_stock(self) -> DataFrame:
        return st.in_process_stock(self.position_rows, self.rules)

    # ---- movements ---------------------------------------------------------

    @cached_property
    def move_rows(self) -> DataFrame:
        return self.feed_rows(self.store.stock_moves, "movements")

    @cached_property
    def clean_moves(self) -> DataFrame:
        return mv.clean_movements(self.move_rows, self.rules)

    def transfer_extract(self) -> DataFrame:
        return mv.transfer_extract(self.clean_moves)

    def transfer_upload(self) -> DataFrame:
        return mv.transfer_upload(self.transfer_extract())

    def feed_freshness(self) -> DataFrame:
        """Freshness of the selected stock files; only those files are scanned."""
        moves = self.store.stock_moves.where(F.col("path").isin(self.selected_paths("movements")))
        positions = self.store.stock_positions.where(F.col("path").isin(self.selected_paths("positions")))
        return qa.feed_freshness(self.selection, moves, positions)

    # ---- reports -----------------------------------------------------------

    def report(self, query: str) -> DataFrame:
        items = self.store.item_master
        if query == "report_adjustments":
            return rp.report_adjustments(self.order_rows, items)
        return getattr(rp, query)(self.clean_moves, items)

    def report_counts(self) -> DataFrame:
        """Rows per batch of every known report, for the gate: one pass over movements, one over lines."""
        adjustments = (self.report("report_adjustments").groupBy("batch_date")
                       .agg(F.count(F.lit(1)).alias("rows"))
                       .select("batch_date", F.lit("ADJ_S_R").alias("report_name"), "rows"))
        return rp.movement_report_counts(self.clean_moves, self.store.item_master).unionByName(adjustments)

    def report_gate(self) -> DataFrame:
        enabled = rp.enabled_reports(self.store.report_switches)
        return rp.report_gate(self.batches_with("movements", "transactions"), enabled, self.report_counts())

    # ---- extracts as text --------------------------------------------------

    def extract_lines(self, extract: str | None = None) -> DataFrame:
        """Lines of the four comma-separated extracts, each per batch with its source feed selected."""
        plans = [
            (tx.TRANSFER_CSV, self.transfer_extract(), ("movements",)),
            (tx.ING_TRANSFERS_CSV, self.stock_shortfall(), ("transactions",)),
            (tx.LOCKEDT_TXT, self.locked_stock(), ("positions",)),
            (tx.INPRO_TXT, self.in_process_stock(), ("positions",)),
        ]
        out = None
        for spec, rows, feeds in plans:
            if extract is not None and spec.name != extract:
                continue
            lines = tx.extract_lines(rows, spec, self.batches_with(*feeds))
            out = lines if out is None else out.unionByName(lines)
        return out

    def numbered_feed_text(self) -> DataFrame:
        return tx.numbered_feed_text(self.numbered)
