"""DuckDB SQL equivalents of the queries in :mod:`fundflow.queries.steps`."""

from fundflow.queries.dataset_sql import (
    BY_ARRIVAL,
    FACT_COLUMNS,
    FUND_KEY,
    IS_ACTIVE,
    LANDED_MONTHS,
    LINES,
    LISTED_ONCE,
    LISTINGS,
    MONTHLY_NAME,
    REPORTS,
    NAME_IN_URL,
    is_due,
    month_of,
    ratio_sql,
    strip_tax_id_sql,
)
from fundflow.queries.jobs_sql import INCREMENTAL_LOAD
from fundflow.queries.register_sql import ALERT_DIGEST

STRIP_TAX_ID = f"SELECT seq, {strip_tax_id_sql()} AS co_prd FROM daily_reports"

PAD_TAX_ID = f"WITH {LINES} SELECT seq, co_prd FROM lines"

PARSE_DATE_LENIENT = f"WITH {LINES} SELECT seq, dt_ref FROM lines"

PARSE_DATE_STRICT = (
    f"{PARSE_DATE_LENIENT} WHERE dt_ref IS NOT NULL OR dt_comptc IS NULL"
)

DATE_PARTS = f"""WITH {LINES}
SELECT seq, year(dt_ref)::INTEGER AS report_year, month(dt_ref)::INTEGER AS report_month FROM lines"""

PROJECT_COLUMNS = (
    f"WITH {LINES} SELECT seq, co_prd, dt_ref, vl_patrim_liq, resg_dia FROM lines"
)

DROP_MISSING = (
    "SELECT * FROM daily_reports WHERE cnpj_fundo IS NOT NULL AND dt_comptc IS NOT NULL"
)

FILTER_FUND = f"SELECT * FROM daily_reports WHERE {FUND_KEY} = '00731942000160'"

FILTER_MONTH = f"WITH {REPORTS} SELECT {FACT_COLUMNS} FROM batch WHERE {month_of('dt_ref')} = 202401"

FIRST_ROWS = """SELECT *, row_number() OVER (ORDER BY seq)::INTEGER AS row_no
FROM (SELECT * FROM daily_reports ORDER BY seq LIMIT 5)"""

LAST_ROWS = """SELECT *, row_number() OVER (ORDER BY seq)::INTEGER AS row_no
FROM (SELECT * FROM daily_reports ORDER BY seq DESC LIMIT 5)"""

DEDUP_KEEP_LAST = (
    f"WITH {REPORTS} SELECT co_prd, dt_ref, seq, vl_patrim_liq, resg_dia FROM reports"
)

DEDUP_DROP_ALL = f"""WITH {LINES}
SELECT co_prd, dt_ref, seq, vl_patrim_liq, resg_dia FROM lines WHERE co_prd IS NOT NULL AND dt_ref IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY co_prd, dt_ref) = 1"""

LAG_BY_DATE = (
    f"WITH {REPORTS} SELECT co_prd, dt_ref, base AS previous_assets FROM based"
)

LAG_BY_ARRIVAL = f"""WITH {REPORTS}
SELECT co_prd, dt_ref, lag(vl_patrim_liq) OVER ({BY_ARRIVAL}) AS previous_assets FROM reports"""

FLOAT_DIVIDE = f"SELECT seq, {ratio_sql('resg_dia', 'vl_patrim_liq')} AS same_day_ratio FROM daily_reports"

REDEMPTION_RATIO = (
    f"WITH {REPORTS} SELECT co_prd, dt_ref, vl_patrim_liq, resg_dia, pc_resg FROM batch"
)

DATE_RANGE = f"WITH {REPORTS} SELECT min(dt_ref) AS first_date, max(dt_ref) AS last_date FROM batch"

APPEND_FACTS = f"WITH {REPORTS} SELECT * FROM stored_facts UNION ALL SELECT {FACT_COLUMNS} FROM batch"

REPLACE_FROM_DATE = INCREMENTAL_LOAD

REPLACE_MONTHS = f"""WITH {REPORTS}, {LANDED_MONTHS}
SELECT * FROM other_months UNION ALL SELECT {FACT_COLUMNS} FROM batch"""

FILTER_FROM_DATE = "SELECT * FROM stored_facts WHERE dt_ref >= DATE '2023-09-04'"

SORT_FUND_DATE = "SELECT * FROM stored_facts ORDER BY ALL NULLS LAST"

WRITE_CSV = "SELECT * REPLACE (dt_ref::VARCHAR AS dt_ref) FROM stored_facts"

UNION_BY_NAME = (
    "SELECT * FROM daily_reports UNION ALL BY NAME SELECT * FROM captured_reports"
)

SYMMETRIC_DIFFERENCE = f"""WITH {REPORTS}
(SELECT co_prd, dt_ref FROM stored_facts EXCEPT SELECT co_prd, dt_ref FROM reports)
UNION ALL (SELECT co_prd, dt_ref FROM reports EXCEPT SELECT co_prd, dt_ref FROM stored_facts)"""

FILTER_ACTIVE_FUNDS = f"SELECT * FROM fund_register WHERE {IS_ACTIVE}"

FILTER_ADMINISTRATOR = "SELECT * FROM fund_register WHERE admin = 'ZORVANTE DTVM S.A.'"

ROWS_SEEN_ONCE = f"SELECT * FROM fund_register QUALIFY {LISTED_ONCE}"

_PRODUCT_JOIN_CLAUSE = (
    f"product_registry p ON {strip_tax_id_sql()} IS NOT DISTINCT FROM p.co_prd"
)

JOIN_INNER = f"SELECT seq, {strip_tax_id_sql()} AS co_prd, product_id FROM fund_register JOIN {_PRODUCT_JOIN_CLAUSE}"

JOIN_LEFT = f"SELECT seq, {strip_tax_id_sql()} AS co_prd, product_id FROM fund_register LEFT JOIN {_PRODUCT_JOIN_CLAUSE}"

JOIN_ANTI = f"SELECT seq, {strip_tax_id_sql()} AS co_prd, denom_social FROM ({ROWS_SEEN_ONCE}) ANTI JOIN {_PRODUCT_JOIN_CLAUSE}"

FORMAT_MESSAGE = f"SELECT admin, subject FROM ({ALERT_DIGEST})"

ABSOLUTE_URL = f"WITH {LISTINGS} SELECT page_id, row_no, url FROM timed_entries"

PARSE_TIMESTAMP = (
    f"WITH {LISTINGS} SELECT page_id, row_no, dt_modificacao FROM timed_entries"
)

STAMP_CAPTURE_TIME = (
    f"WITH {LISTINGS} SELECT page_id, url, dt_modificacao, dt_captura FROM listed"
)

FILTER_CSV_FILES = "SELECT * FROM file_manifest WHERE ends_with(url, '.csv')"

SELECT_MONTH_FILES = (
    f"SELECT * FROM file_manifest WHERE {is_due(NAME_IN_URL, 'dt_captura')}"
)

URL_FILE_NAME = f"SELECT *, {NAME_IN_URL} AS file_name FROM file_manifest"

FILE_PERIOD = f"""
SELECT *, try_cast(regexp_extract(url, '(?:^|/)' || {MONTHLY_NAME} || '$', 1) AS INTEGER) AS ref_month
FROM file_manifest"""

TIMESTAMP_TO_DATE = "SELECT *, dt_captura::DATE AS run_date FROM file_manifest"

REFERENCE_DATE = (
    "SELECT *, dt_captura::DATE - 2 AS published_through FROM file_manifest"
)

PREVIOUS_MONTH = """
SELECT *, (dt_captura::DATE - 2 - INTERVAL 1 MONTH)::DATE AS month_before FROM file_manifest"""

FORMAT_PERIOD = (
    "SELECT *, strftime(dt_captura::DATE - 2, '%Y%m') AS period FROM file_manifest"
)
