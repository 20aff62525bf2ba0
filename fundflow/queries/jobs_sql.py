"""DuckDB SQL equivalents of the queries in :mod:`fundflow.queries.jobs`."""

from fundflow.queries.dataset_sql import (
    BY_DATE,
    EXPORTED,
    FACT_COLUMNS,
    LANDED_MONTHS,
    LISTINGS,
    REPORT_DATE,
    REPORTS,
    UNREGISTERED,
    NAME_IN_URL,
    backfill_cte,
    is_due,
    month_of,
    pad_key_sql,
    ratio_sql,
)
from fundflow.queries.sources_sql import SCAN_DAILY_CSV

_LOADED = f"""{REPORTS},
loaded AS (
    SELECT {FACT_COLUMNS} FROM stored_facts WHERE (dt_ref >= (SELECT min(dt_ref) FROM batch)) IS NOT TRUE
    UNION ALL SELECT {FACT_COLUMNS} FROM batch)"""

CAPTURE_PLAN = f"""WITH {LISTINGS}
SELECT page_id, url, {NAME_IN_URL} AS file_name, dt_modificacao, dt_captura,
       {is_due(NAME_IN_URL, "dt_captura")} AS selected
FROM listed"""

APPEND_MANIFEST = f"""WITH {LISTINGS}
SELECT * FROM file_manifest UNION ALL SELECT url, dt_modificacao, dt_captura FROM listed"""

INCREMENTAL_LOAD = f"WITH {_LOADED} SELECT * FROM loaded"

BACKFILL_LOAD = f"""WITH {LANDED_MONTHS}, {backfill_cte("daily_reports SEMI JOIN landed_months USING (file_name)")}
SELECT * FROM other_months UNION ALL SELECT {FACT_COLUMNS} FROM backfilled"""

REPORT_FILES_LOAD = f"""WITH daily_reports AS (
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS seq FROM ({SCAN_DAILY_CSV})),
{REPORTS}
SELECT co_prd, dt_ref, file_id, vl_patrim_liq, resg_dia, pc_resg FROM batch"""

UPSERT_FACTS = f"""WITH {REPORTS}
SELECT *, 'kept' AS merge_action FROM stored_facts ANTI JOIN batch USING (co_prd, dt_ref)
UNION ALL SELECT {FACT_COLUMNS}, 'updated' FROM batch SEMI JOIN stored_facts USING (co_prd, dt_ref)
UNION ALL SELECT {FACT_COLUMNS}, 'inserted' FROM batch ANTI JOIN stored_facts USING (co_prd, dt_ref)"""

PUBLISH_FACTS_DATABASE = f"""WITH {_LOADED}
SELECT {month_of("dt_ref")} AS ref_month, count(*) AS fact_rows, count(DISTINCT co_prd) AS funds,
       count(*) FILTER (isinf(pc_resg)) AS infinite_ratios, sum(resg_dia) AS total_resg
FROM loaded GROUP BY 1"""

EXPORT_FACTS = f"""WITH {EXPORTED}
SELECT co_prd, dt_ref, cnpj_fundo, dt_comptc, vl_quota, vl_patrim_liq, captc_dia, resg_dia, nr_cotst, pc_resg
FROM exported"""

EXPORT_PREVIEW = f"""WITH {EXPORTED},
ends AS (
    (SELECT 'head' AS side, * FROM exported ORDER BY seq LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM exported ORDER BY seq DESC LIMIT 5))
SELECT side, row_number() OVER (PARTITION BY side ORDER BY seq)::INTEGER AS row_no,
       seq, co_prd, dt_ref, pc_resg
FROM ends"""

FUND_HISTORY = f"""WITH {EXPORTED}
SELECT row_number() OVER (ORDER BY dt_comptc)::INTEGER AS row_no, co_prd, dt_comptc, {REPORT_DATE} AS dt_ref,
       vl_patrim_liq, resg_dia, pc_resg
FROM (SELECT * FROM exported WHERE co_prd = '00731942000160' ORDER BY dt_comptc DESC LIMIT 20)"""

UNREGISTERED_FUNDS = f"""WITH {UNREGISTERED}
SELECT seq, co_prd, denom_social FROM unregistered WHERE admin = 'ZORVANTE DTVM S.A.'"""

_DOWNLOADED = f"""captured AS (
    SELECT * FROM ({CAPTURE_PLAN}) WHERE page_id = (
        SELECT page_id FROM listing_pages WHERE page_url = 'http://data.example.com/daily/'
        ORDER BY fetched_at DESC, page_id DESC LIMIT 1)),
downloaded AS (
    SELECT * FROM daily_reports WHERE file_name IN (SELECT file_name FROM captured WHERE selected))"""

SCHEDULED_RUN = f"""WITH {_DOWNLOADED}
SELECT 1 AS step_no, 'capture' AS step_name, count(*) AS rows_in, count(*) FILTER (selected) AS rows_out,
       count(*) + (SELECT count(*) FROM file_manifest) AS rows_stored
FROM captured
UNION ALL (
    WITH daily_reports AS (SELECT * FROM downloaded), {_LOADED}
    SELECT 2, 'load', (SELECT count(*) FROM lines), (SELECT count(*) FROM batch), count(*) FROM loaded)
UNION ALL (
    WITH {UNREGISTERED}
    SELECT 3, 'reconcile', (SELECT count(*) FROM snapshot), count(*), NULL
    FROM unregistered WHERE admin = 'ZORVANTE DTVM S.A.')"""

SCHEDULED_RUN_DATABASE = f"""WITH {_DOWNLOADED}
SELECT 'manifest' AS table_name, dt_captura::DATE AS ref_day, count(*) AS row_count,
       count(DISTINCT url) AS distinct_keys, max(dt_captura) AS last_captured, max(dt_modificacao) AS last_modified
FROM (SELECT * FROM file_manifest UNION ALL SELECT url, dt_modificacao, dt_captura FROM captured) GROUP BY 2
UNION ALL BY NAME (
    WITH daily_reports AS (SELECT * FROM downloaded), {_LOADED}
    SELECT 'facts' AS table_name, dt_ref AS ref_day, count(*) AS row_count, count(DISTINCT co_prd) AS distinct_keys,
           count(*) FILTER (isinf(pc_resg)) AS infinite_ratios, max(pc_resg) FILTER (isfinite(pc_resg)) AS max_ratio,
           sum(resg_dia) AS total_resg
    FROM loaded GROUP BY 2)"""

STANDALONE_RUN_LOG = f"""WITH after_backfill AS ({BACKFILL_LOAD}), {LANDED_MONTHS}
SELECT 1 AS run_no, 'backfill_load' AS job_name,
       (SELECT count(*) FROM daily_reports SEMI JOIN landed_months USING (file_name)) AS rows_in,
       count(*) - (SELECT count(*) FROM other_months) AS rows_out, count(*) AS rows_stored
FROM after_backfill
UNION ALL (
    WITH stored_facts AS (SELECT * FROM after_backfill), {_LOADED}
    SELECT 2, 'incremental_load', (SELECT count(*) FROM lines), (SELECT count(*) FROM batch), count(*) FROM loaded)
UNION ALL SELECT 3, 'export_facts', (SELECT count(*) FROM daily_reports), count(*), NULL FROM ({EXPORT_FACTS})
UNION ALL (
    WITH {UNREGISTERED}
    SELECT 4, 'unregistered_funds', (SELECT count(*) FROM snapshot), count(*), NULL
    FROM unregistered WHERE admin = 'ZORVANTE DTVM S.A.')"""

REPAIR_STORED_FACTS = f"""WITH versions AS (
    SELECT * EXCLUDE (pc_resg), max(pc_resg) AS stored_ratio
    FROM (SELECT * REPLACE ({pad_key_sql("co_prd")} AS co_prd) FROM stored_facts)
    WHERE co_prd IS NOT NULL AND dt_ref IS NOT NULL GROUP BY ALL),
agreed AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY co_prd, dt_ref) = 1)
SELECT * EXCLUDE (stored_ratio, base, place),
       CASE WHEN place = 1 THEN stored_ratio ELSE {ratio_sql("resg_dia", "base")} END AS pc_resg
FROM (SELECT *, lag(vl_patrim_liq) OVER ({BY_DATE}) AS base, row_number() OVER ({BY_DATE}) AS place FROM agreed)"""
