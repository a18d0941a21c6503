"""Laws the daily queries keep over the full test tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from quire.operators import orders as od
from quire.operators import reports as rp
from quire.plans import jobs
from quire.plans.daily import DailyRun


def test_routing_partitions_cleaned_lines(spark, sf001):
    routed = jobs.route_documents(spark, sf001)
    cleaned = jobs.clean_order_lines(spark, sf001)
    assert routed.count() == cleaned.count()
    kinds = {r.doc_type: r["count"] for r in routed.groupBy("doc_type").count().collect()}
    assert set(kinds) <= {"RV", "CR", "SL"}
    details = (jobs.review_detail(spark, sf001).count() + jobs.credit_detail(spark, sf001).count()
               + jobs.sales_detail(spark, sf001).count())
    assert details == cleaned.count()


def test_remapping_keeps_rows(spark, odd_dir):
    run = DailyRun.open(spark, odd_dir)
    with_map = run.screened
    without = od.screen_lines(run.numbered, None)
    assert with_map.count() == without.count()
    assert with_map.select("path", "line_no").distinct().count() == with_map.count()


def test_numbering_ignores_partitioning(spark, sf001):
    before = Counter(tuple(r) for r in jobs.number_order_lines(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = Counter(tuple(r) for r in jobs.number_order_lines(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_order_ids_are_dense_per_batch(spark, odd_dir):
    ids = (jobs.number_order_lines(spark, odd_dir).groupBy("batch_date")
           .agg(F.min("Order_id").alias("lo"), F.max("Order_id").alias("hi"),
                F.countDistinct("Order_id").alias("n")).collect())
    assert ids and all(r.lo == 6300 and r.hi - r.lo + 1 == r.n for r in ids)


def test_transfer_extract_laws(spark, odd_dir):
    rows = jobs.transfer_extract(spark, odd_dir).collect()
    assert rows
    assert all(r.Qty == r.Qtyreq and r.Qty >= 0 and r.Ponum is not None and r.Fromloc != "DAMAGE" for r in rows)


def test_headerless_matches_sheets(spark, sf001):
    headerless = {(r.batch_date, r.doc_type, r.Order_id) for r in jobs.headerless_documents(spark, sf001).collect()}
    want = set()
    for kind, header, detail, key in (("RV", jobs.review_header, jobs.review_detail, "ORDUNIQ"),
                                      ("CR", jobs.credit_header, jobs.credit_detail, "CRDUNIQ"),
                                      ("SL", jobs.sales_header, jobs.sales_detail, "ORDUNIQ")):
        heads = {(r.batch_date, r[key]) for r in header(spark, sf001).collect()}
        lines = {(r.batch_date, r[key]) for r in detail(spark, sf001).collect()}
        want |= {(b, kind, o) for b, o in lines - heads}
    assert headerless == want


def test_rerun_cutoff_after_everything_is_empty(spark, sf001):
    import datetime as dt

    from quire.sources.landing import batches_to_rerun
    from quire.sources.tables import FeedStore

    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    assert batches_to_rerun(FeedStore(spark, sf001).feed_files, late).count() == 0


def test_report_gate_counts_match_reports(spark, sf001):
    gate = {(r.batch_date, r.report_name): (r.status, r.rows) for r in jobs.report_gate(spark, sf001).collect()}
    for name, spec in rp.REPORTS.items():
        counts = Counter(r.batch_date for r in getattr(jobs, spec.query)(spark, sf001).select("batch_date").collect())
        for (batch, rname), (status, rows) in gate.items():
            if rname == name:
                assert rows == counts.get(batch, 0)
                assert status == ("ok" if rows else "empty")


def test_report_control_cases(spark):
    batches = spark.createDataFrame([("2026-04-06",)], "d string").select(F.to_date("d").alias("batch_date"))
    counts = spark.createDataFrame([("2026-04-06", "INV_ADJ_CC_IPS", 2), ("2026-04-06", "INV_ADJ_CC_ING", 2)],
                                   "d string, report_name string, rows bigint") \
        .select(F.to_date("d").alias("batch_date"), "report_name", "rows")

    def statuses(names, c=counts):
        return sorted((r.report_name, r.status) for r in rp.report_gate(
            batches, spark.createDataFrame([(n,) for n in names], "report_name string"), c).collect())

    assert statuses(["INV_ADJ_CC_IPS"]) == [("INV_ADJ_CC_IPS", "ok")]
    assert statuses([]) == [(None, "none")]
    assert statuses(["INV_ADJ_CC_IPS"], counts.limit(0)) == [("INV_ADJ_CC_IPS", "empty")]
    assert statuses(["NOT_A_REAL_REPORT"]) == [("NOT_A_REAL_REPORT", "unknown")]
    assert statuses(["INV_ADJ_CC_ING", "INV_ADJ_CC_IPS"]) == [("INV_ADJ_CC_ING", "ok"), ("INV_ADJ_CC_IPS", "ok")]


def test_enabled_reports_names(spark):
    switches = spark.createDataFrame(
        [(" INV_RR   ", "X"), ("INV_TI", "x"), (None, "X"), ("", "X"), ("A" * 50 + "TAIL", "X"), ("INV_RR", "X")],
        "ReportName string, Data string")
    names = sorted(r.report_name for r in rp.enabled_reports(switches).collect())
    assert names == ["A" * 50, "INV_RR"]
