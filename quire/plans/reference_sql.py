"""Reference SQL (DuckDB dialect) stating what the daily queries return.

Each constant is a whole query over the tables registered as views under
their own names.  They spell the rules out the direct way (whole-batch
windows, plain joins) and serve as an independent statement of the results
the Spark plans must reproduce.
"""

from __future__ import annotations

_CODES_RETURN = "'20','50','2001','2002','2008','2009','2018','2020','2501','2509','3501','3508','3509','3520'"
_CODES_DAMAGE = "'20','50','2001','2002','2008','2009','2020','2501','2509','3501','3509','3520'"

_SELECTION = """
cal AS (
  SELECT CAST(d AS DATE) AS batch_date, CAST(d + INTERVAL 1 DAY AS DATE) AS run_date
  FROM range(TIMESTAMP '2026-04-06', TIMESTAMP '2026-06-01', INTERVAL 1 DAY) t(d)
),
named AS (
  SELECT path, modification_time, length, regexp_extract(path, '([^/]*)$', 1) AS name FROM feed_files
),
matched AS (
  SELECT n.path, 'transactions' AS feed, c.batch_date, c.run_date,
         strftime(c.batch_date, '%m%d%Y') AS batch_label, n.modification_time, n.length
  FROM named n JOIN cal c
    ON lower(n.name) = lower('TransactionFile' || strftime(c.run_date, '%Y%m%d') || '.txt')
  UNION ALL
  SELECT n.path, CASE WHEN lower(substr(n.name, 9)) = '.cdt' THEN 'movements' ELSE 'positions' END,
         c.batch_date, c.run_date, strftime(c.batch_date, '%m%d%Y'), n.modification_time, n.length
  FROM named n JOIN cal c
    ON length(n.name) = 12 AND substr(n.name, 1, 4) = strftime(c.run_date, '%m%d')
   AND lower(substr(n.name, 9)) IN ('.cdt', '.cdp')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, feed ORDER BY modification_time DESC, path) AS rn,
         count(*) OVER (PARTITION BY batch_date, feed) AS candidates
  FROM matched
),
selected AS (
  SELECT batch_date, feed, path, modification_time, length, run_date, candidates FROM ranked WHERE rn = 1
)"""

_PDATE = """CASE
  WHEN regexp_full_match(trim(Pdate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(Pdate), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(trim(Pdate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(Pdate), '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match(trim(Pdate), '[0-9]{8}') THEN CAST(try_strptime(trim(Pdate), '%Y%m%d') AS DATE)
END"""

_ORDERS = _SELECTION + f""",
tx AS (
  SELECT o.*, s.batch_date FROM order_lines o JOIN selected s ON o.path = s.path AND s.feed = 'transactions'
),
firsts AS (SELECT batch_date, Ordnum, min(line_no) AS first_line FROM tx GROUP BY batch_date, Ordnum),
ids AS (
  SELECT batch_date, Ordnum, CAST(6299 + row_number() OVER (PARTITION BY batch_date ORDER BY first_line) AS BIGINT)
         AS Order_id
  FROM firsts
),
numbered AS (
  SELECT t.*, CAST(row_number() OVER (PARTITION BY t.batch_date, t.Ordnum ORDER BY t.line_no) AS INTEGER) AS Line_num,
         i.Order_id
  FROM tx t JOIN ids i ON t.batch_date = i.batch_date AND t.Ordnum IS NOT DISTINCT FROM i.Ordnum
),
xref AS (SELECT Billto, max(Ssacct) AS Ssacct FROM account_map GROUP BY Billto),
kept AS (
  SELECT * REPLACE (CASE WHEN Billto = '000808073' THEN Shipto ELSE Billto END AS Billto)
  FROM numbered
  WHERE NOT coalesce(Qty = 0, false) AND NOT coalesce(ISBN IN ('0', ''), false)
    AND NOT coalesce(Billto IN ('000799074', '000647955'), false)
    AND NOT coalesce(starts_with(ISBN, '97814629'), false)
),
screened AS (
  SELECT k.* REPLACE (CASE WHEN x.Billto IS NOT NULL THEN x.Ssacct ELSE k.Billto END AS Billto),
         CASE WHEN x.Billto IS NOT NULL THEN 'X' END AS Crossref
  FROM kept k LEFT JOIN xref x ON k.Billto = x.Billto
),
c1 AS (
  SELECT * REPLACE (CASE WHEN RettyP IN ({_CODES_RETURN}) OR Price = 0 OR Ext < 0 THEN 'Return' ELSE Otype END AS Otype)
  FROM screened
),
c2 AS (
  SELECT * REPLACE (CAST(abs(Price) AS DECIMAL(18,4)) AS Price,
                    CAST(CASE WHEN Ext = 0 THEN 100 ELSE Discount END AS DECIMAL(18,4)) AS Discount,
                    Ordnum || 'I' AS Ordnum),
         CASE WHEN RettyP IN ({_CODES_DAMAGE}) THEN 'DAMAGE' WHEN Ingwhs = 'HH' THEN 'IPS' ELSE 'ING' END AS Whs
  FROM c1
),
c3 AS (SELECT *, {_PDATE} AS parsed_date FROM c2 WHERE NOT coalesce(substr(Otypesra, 1, 1) IN ('S', 'R'), false)),
cleaned AS (
  SELECT *, Ordnum AS Rep_inv, Qty AS Repqty, 'REVIEW' AS Review, 'FALSE' AS Post,
         CASE WHEN Discount = 100 THEN 'TRANSFILEREV_' || strftime(parsed_date, '%m%d%y')
              WHEN NOT coalesce(Otype = 'Return', false) THEN 'TRANSFILE_' || strftime(parsed_date, '%m%d%y') END AS Traninfo,
         CASE WHEN Discount = 100 THEN 'RV' WHEN Otype = 'Return' THEN 'CR' ELSE 'SL' END AS doc_type,
         strftime(parsed_date, '%-m/%-d/%Y') AS orddate
  FROM c3
)"""

_MOVES = _SELECTION + """,
mv AS (
  SELECT m.*, s.batch_date, s.run_date FROM stock_moves m JOIN selected s ON m.path = s.path AND s.feed = 'movements'
),
m1 AS (
  SELECT * REPLACE (CASE WHEN starts_with(WHS, '631760') THEN 'IPS' WHEN WHS = '6318681' THEN 'DAMAGE' ELSE 'ING' END AS WHS)
  FROM mv WHERE NOT coalesce(Acttype IN ('SS', 'IM', 'RT'), false)
),
m2 AS (
  SELECT * REPLACE (CASE WHEN Acttype IN ('??', 'HS', 'HD') THEN 'DAMAGE'
                         WHEN Acttype IN ('DT', 'TC', 'TD', 'TE', 'TN', 'TH') THEN WHS ELSE FromLoc END AS FromLoc),
         CASE WHEN Acttype IN ('??', 'HS', 'HD') THEN WHS WHEN Acttype = 'DT' THEN 'DAMAGE'
              WHEN Acttype IN ('TC', 'TD', 'TE', 'TN', 'TH') THEN 'ING' END AS ToLoc
  FROM m1
),
moves AS (
  SELECT * REPLACE (CASE WHEN FromLoc IS NOT NULL AND FromLoc <> '' THEN abs(Qty) ELSE Qty END AS Qty),
         CASE WHEN FromLoc IS NOT NULL AND FromLoc <> '' THEN 'IPS_TRANS_' || strftime(run_date, '%m%d%y') END AS PONum,
         CASE WHEN FromLoc IS NOT NULL AND FromLoc <> '' THEN abs(Qty) END AS Qtyreq
  FROM m2
),
items AS (SELECT trim(ITEMNO) AS item, "DESC" AS TITLE FROM item_master),
titled AS (
  SELECT m.*, i.TITLE, rpad(CAST(m.EAN AS VARCHAR), 24, ' ') AS padded
  FROM moves m LEFT JOIN items i ON i.item = CAST(m.EAN AS VARCHAR)
)"""

_POSITIONS = _SELECTION + """,
pos AS (
  SELECT p.*, s.batch_date FROM stock_positions p JOIN selected s ON p.path = s.path AND s.feed = 'positions'
)"""

_HEADER = "batch_date, Order_id AS {id}, Ordnum AS ORDNUMBER, Billto AS CUSTOMER, Ponumber AS PONUMBER, orddate AS ORDDATE"
_SHEET_TAIL = ", Rep_inv AS \"DESC\", Traninfo AS COMMENT, Post AS POSTINV"
_SL_DETAIL = ("batch_date, Order_id AS ORDUNIQ, Line_num AS LINENUM, ISBN AS ITEM, Whs AS LOCATION, Qty AS QTYORDERED, "
              "Price AS PRIUNTPRC, Discount AS DISCPER, Repqty AS QTYSHIPPED")
_CR_DETAIL = ("batch_date, Order_id AS CRDUNIQ, Line_num AS LINENUM, ISBN AS ITEM, {loc} AS LOCATION, Qty AS QTYRETURN, "
              "Price AS PRIUNTPRC, Discount AS DISCPER")
_STAGED_SL = "doc_type <> 'RV' AND Otype <> 'Return' AND Discount <> 100"
_STAGED_CR = "doc_type <> 'RV' AND Otype = 'Return'"


def _mv_report(where: str, item: str = "EAN", reason: bool = True) -> str:
    if reason:
        cols = f"batch_date, path, line_no, Acttype AS REASONCODE, WHS, padded AS {item}, TITLE, Qty AS QTY"
    else:
        cols = "batch_date, path, line_no, WHS, padded AS EAN, TITLE, Qty AS QTY, Acttype AS ACTTYPE"
    return f"WITH {_MOVES}\nSELECT {cols} FROM titled WHERE {where}"


MATCH_FEED_FILES = f"WITH {_SELECTION}\nSELECT * FROM matched"
LATEST_FEED_FILE = (f"WITH {_SELECTION}\nSELECT batch_date, feed, path, modification_time, length, candidates "
                    "FROM selected")
FEED_COMPLETENESS = f"""WITH {_SELECTION},
expected AS (SELECT c.batch_date, f.feed FROM cal c, (VALUES ('transactions'), ('movements'), ('positions')) f(feed))
SELECT e.batch_date, e.feed, CASE WHEN s.path IS NULL THEN 'missing' ELSE 'empty' END AS problem
FROM expected e LEFT JOIN selected s ON e.batch_date = s.batch_date AND e.feed = s.feed
WHERE s.path IS NULL OR s.length = 0"""
FEED_FRESHNESS = f"""WITH {_SELECTION},
files AS (SELECT * FROM selected WHERE feed IN ('movements', 'positions') AND length > 0),
lines AS (
  SELECT path, line_no, FileDate AS fd FROM stock_moves UNION ALL SELECT path, line_no, Fdate FROM stock_positions
),
firsts AS (
  SELECT l.path, l.fd, f.run_date, row_number() OVER (PARTITION BY l.path ORDER BY l.line_no) AS rn
  FROM lines l JOIN files f ON l.path = f.path
),
counts AS (
  SELECT path, count(*) AS n, count(*) FILTER (WHERE fd IS NULL OR fd <> strftime(run_date, '%Y%m%d')) AS stale_n
  FROM firsts WHERE rn <= 10 GROUP BY path
)
SELECT f.batch_date, f.feed, f.path, coalesce(c.n, 0) AS lines_checked, coalesce(c.stale_n, 0) AS stale_lines,
       coalesce(c.stale_n, 0) > 0 AS stale
FROM files f LEFT JOIN counts c ON f.path = c.path"""
NUMBER_ORDER_LINES = f"WITH {_ORDERS}\nSELECT batch_date, path, line_no, Ordnum, Line_num, Order_id FROM numbered"
SCREEN_ORDER_LINES = f"WITH {_ORDERS}\nSELECT batch_date, path, line_no, Billto, Crossref FROM screened"
CLEAN_ORDER_LINES = f"""WITH {_ORDERS}
SELECT batch_date, path, line_no, Line_num, Order_id, Ordnum, Otype, Otypesra, Ponumber, Billto, Billtoname, Bcntry,
       Shipto, Shipname, ISBN, Title, Client, Qty, Ext, Price, Discount, Currenttyp, RettyP, Linekey, Ingwhs, St_name,
       Pdate, Crossref, Whs, Rep_inv, Repqty, Review, Post, Traninfo
FROM cleaned"""
ROUTE_DOCUMENTS = f"WITH {_ORDERS}\nSELECT batch_date, path, line_no, Order_id, Line_num, doc_type FROM cleaned"
PDATE_PARSE_FAILURES = (f"WITH {_ORDERS}\nSELECT batch_date, path, line_no, Ordnum, Pdate, doc_type FROM cleaned "
                        "WHERE parsed_date IS NULL")
HEADERLESS_DOCUMENTS = f"""WITH {_ORDERS}
SELECT batch_date, doc_type, Order_id, count(*) AS lines FROM cleaned
GROUP BY batch_date, doc_type, Order_id HAVING count(*) FILTER (WHERE Line_num = 1) = 0"""
REVIEW_HEADER = (f"WITH {_ORDERS}\nSELECT {_HEADER.format(id='ORDUNIQ')}{_SHEET_TAIL} FROM cleaned "
                 "WHERE doc_type = 'RV' AND Line_num = 1")
REVIEW_DETAIL = f"""WITH {_ORDERS}
SELECT batch_date, Order_id AS ORDUNIQ, Line_num AS LINENUM, ISBN AS ITEM, Review AS REVIEW, Whs AS LOCATION,
       Qty AS QTYORDERED, Price AS PRIUNTPRC, Discount AS DISCPER, Repqty AS QTYSHIPPED
FROM cleaned WHERE doc_type = 'RV'"""
CREDIT_HEADER = (f"WITH {_ORDERS}\nSELECT {_HEADER.format(id='CRDUNIQ')} FROM cleaned "
                 "WHERE doc_type = 'CR' AND Line_num = 1")
CREDIT_DETAIL = f"WITH {_ORDERS}\nSELECT {_CR_DETAIL.format(loc=repr('DAMAGE'))} FROM cleaned WHERE doc_type = 'CR'"
SALES_HEADER = (f"WITH {_ORDERS}\nSELECT {_HEADER.format(id='ORDUNIQ')}{_SHEET_TAIL} FROM cleaned "
                "WHERE doc_type = 'SL' AND Line_num = 1")
SALES_DETAIL = f"WITH {_ORDERS}\nSELECT {_SL_DETAIL} FROM cleaned WHERE doc_type = 'SL'"
STAGED_SALES_HEADER = (f"WITH {_ORDERS}\nSELECT {_HEADER.format(id='ORDUNIQ')}{_SHEET_TAIL} FROM cleaned "
                       f"WHERE {_STAGED_SL} AND Line_num = 1")
STAGED_SALES_DETAIL = f"WITH {_ORDERS}\nSELECT {_SL_DETAIL} FROM cleaned WHERE {_STAGED_SL}"
STAGED_CREDIT_HEADER = (f"WITH {_ORDERS}\nSELECT {_HEADER.format(id='CRDUNIQ')} FROM cleaned "
                        f"WHERE {_STAGED_CR} AND Line_num = 1")
STAGED_CREDIT_DETAIL = f"WITH {_ORDERS}\nSELECT {_CR_DETAIL.format(loc='Whs')} FROM cleaned WHERE {_STAGED_CR}"
WAREHOUSE_DEMAND = f"""WITH {_ORDERS}
SELECT batch_date, ISBN, CAST(sum(Qty) AS BIGINT) AS IPS_Qty FROM cleaned
WHERE doc_type = 'SL' AND Whs = 'ING' AND ISBN IS NOT NULL GROUP BY batch_date, ISBN"""
STOCK_SHORTFALL = f"""WITH {_ORDERS},
demand AS (
  SELECT batch_date, ISBN, CAST(sum(Qty) AS BIGINT) AS IPS_Qty FROM cleaned
  WHERE doc_type = 'SL' AND Whs = 'ING' AND ISBN IS NOT NULL GROUP BY batch_date, ISBN
)
SELECT d.batch_date, d.ISBN, CAST(trunc(w.INGOH) AS BIGINT) - d.IPS_Qty AS TOTAL_QTY_ING
FROM demand d JOIN warehouse_stock w ON d.ISBN = w.ISBN
WHERE w.INGOH IS NOT NULL AND CAST(trunc(w.INGOH) AS BIGINT) - d.IPS_Qty < 0"""
REPORT_ADJUSTMENTS = f"""WITH {_ORDERS}
SELECT n.batch_date, n.path, n.line_no, rpad(n.ISBN, 24, ' ') AS ISBN, i."DESC" AS TITLE, n.Ordnum, n.Otype,
       n.Ponumber, n.Otypesra, n.Billto, n.Billtoname, n.Qty AS QTY, n.Price,
       CAST(round(n.Ext, 2) AS DECIMAL(18,4)) AS Ext, n.Discount
FROM numbered n JOIN item_master i ON rtrim(n.ISBN, ' ') = rtrim(i.ITEMNO, ' ')
WHERE substr(n.Otypesra, 1, 1) IN ('S', 'R')"""
CLEAN_MOVEMENTS = f"""WITH {_MOVES}
SELECT batch_date, run_date, path, line_no, TutNum, FileDate, WHS, ISBN10, UPS, EAN, Transcode, Qty, Each, Dispcode,
       Linenum, Acttype, FromLoc, ToLoc, PONum, Qtyreq
FROM moves"""
TRANSFER_EXTRACT = f"""WITH {_MOVES}
SELECT batch_date, path, line_no, Linenum AS linenum, EAN AS Ean, FromLoc AS Fromloc, ToLoc AS Toloc, Qty,
       PONum AS Ponum, Qtyreq
FROM moves WHERE starts_with(FromLoc, 'I')"""
REPORT_CC_IPS = _mv_report("WHS = 'IPS' AND Acttype = 'CC'")
REPORT_CC_ING = _mv_report("WHS = 'ING' AND Acttype = 'CC'")
REPORT_OH_IPS = _mv_report("WHS = 'IPS' AND Acttype IN ('OH', 'KA', 'KW')")
REPORT_OH_ING = _mv_report("WHS = 'ING' AND Acttype IN ('OH', 'KA', 'KW')")
REPORT_RR = _mv_report("Acttype = 'RR'", item="ISBN")
REPORT_TI = _mv_report("Acttype = 'TI'", reason=False)
LOCKED_STOCK = (f"WITH {_POSITIONS}\nSELECT batch_date, path, line_no, F1, Fdate, San, ISBN10, F5, ISBN, Invcode, QTY "
                "FROM pos WHERE Invcode = 'QH' AND San = '631760X'")
IN_PROCESS_STOCK = (f"WITH {_POSITIONS}\nSELECT batch_date, path, line_no, F1, Fdate, San, ISBN10, F5, ISBN, Invcode, "
                    "QTY, column9, column10, column11, column12, column13 FROM pos "
                    "WHERE Invcode = 'OP' AND San = '631760X'")
ENABLED_REPORTS = """SELECT DISTINCT trim(substr(ReportName, 1, 50)) AS report_name FROM report_switches
WHERE Data = 'X' AND trim(substr(ReportName, 1, 50)) <> ''"""
LOOKUP_KEY_CONFLICTS = """
SELECT 'account_map' AS lookup, Billto AS key, count(*) AS rows,
       count(DISTINCT Ssacct) + max(CASE WHEN Ssacct IS NULL THEN 1 ELSE 0 END) AS "values"
FROM account_map GROUP BY Billto HAVING count(*) >= 2
UNION ALL
SELECT 'item_master', trim(ITEMNO), count(*), count(DISTINCT "DESC") + max(CASE WHEN "DESC" IS NULL THEN 1 ELSE 0 END)
FROM item_master GROUP BY trim(ITEMNO) HAVING count(*) >= 2
UNION ALL
SELECT 'warehouse_stock', ISBN, count(*), count(DISTINCT INGOH) + max(CASE WHEN INGOH IS NULL THEN 1 ELSE 0 END)
FROM warehouse_stock GROUP BY ISBN HAVING count(*) >= 2"""
BATCHES_TO_RERUN = f"""WITH {_SELECTION},
early AS (
  SELECT batch_date, feed, path FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, feed ORDER BY modification_time DESC, path) AS r
    FROM matched WHERE modification_time <= TIMESTAMPTZ '2026-05-15 00:00:00+00') WHERE r = 1
)
SELECT s.batch_date, s.feed, e.path AS path_before, s.path AS path_after
FROM selected s LEFT JOIN early e ON s.batch_date = e.batch_date AND s.feed = e.feed
WHERE e.path IS NULL OR e.path <> s.path"""

REFERENCE_SQL: dict[str, str] = {
    "match_feed_files": MATCH_FEED_FILES,
    "latest_feed_file": LATEST_FEED_FILE,
    "feed_completeness": FEED_COMPLETENESS,
    "feed_freshness": FEED_FRESHNESS,
    "batches_to_rerun": BATCHES_TO_RERUN,
    "lookup_key_conflicts": LOOKUP_KEY_CONFLICTS,
    "number_order_lines": NUMBER_ORDER_LINES,
    "screen_order_lines": SCREEN_ORDER_LINES,
    "clean_order_lines": CLEAN_ORDER_LINES,
    "route_documents": ROUTE_DOCUMENTS,
    "pdate_parse_failures": PDATE_PARSE_FAILURES,
    "headerless_documents": HEADERLESS_DOCUMENTS,
    "review_header": REVIEW_HEADER,
    "review_detail": REVIEW_DETAIL,
    "credit_header": CREDIT_HEADER,
    "credit_detail": CREDIT_DETAIL,
    "sales_header": SALES_HEADER,
    "sales_detail": SALES_DETAIL,
    "staged_sales_header": STAGED_SALES_HEADER,
    "staged_sales_detail": STAGED_SALES_DETAIL,
    "staged_credit_header": STAGED_CREDIT_HEADER,
    "staged_credit_detail": STAGED_CREDIT_DETAIL,
    "warehouse_demand": WAREHOUSE_DEMAND,
    "stock_shortfall": STOCK_SHORTFALL,
    "report_adjustments": REPORT_ADJUSTMENTS,
    "clean_movements": CLEAN_MOVEMENTS,
    "transfer_extract": TRANSFER_EXTRACT,
    "report_cc_ips": REPORT_CC_IPS,
    "report_cc_ing": REPORT_CC_ING,
    "report_oh_ips": REPORT_OH_IPS,
    "report_oh_ing": REPORT_OH_ING,
    "report_rr": REPORT_RR,
    "report_ti": REPORT_TI,
    "locked_stock": LOCKED_STOCK,
    "in_process_stock": IN_PROCESS_STOCK,
    "enabled_reports": ENABLED_REPORTS,
}
