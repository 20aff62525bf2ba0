"""DuckDB SQL for the final results of :mod:`fundflow.queries.streams`, computed in batch over the full history."""

from fundflow.queries.dataset_sql import (
    CAPTURES,
    FACT_COLUMNS,
    IS_ACTIVE,
    ratio_sql,
    strip_tax_id_sql,
)

_CAPTURES_WITH_RATIO = f"""{CAPTURES},
rated AS (
    SELECT *, {ratio_sql("resg_dia", "base")} AS pc_resg
    FROM (SELECT *, lag(vl_patrim_liq) OVER (PARTITION BY captured_at, co_prd ORDER BY dt_ref) AS base
          FROM sightings))"""

STREAM_REFRESH = f"""WITH {_CAPTURES_WITH_RATIO},
batches AS (SELECT * FROM rated WHERE pc_resg IS NOT NULL),
cutoffs AS (SELECT captured_at, min(dt_ref) AS cutoff FROM batches GROUP BY 1)
SELECT {FACT_COLUMNS} FROM stored_facts ANTI JOIN cutoffs ON dt_ref >= cutoff
UNION ALL
SELECT {FACT_COLUMNS} FROM batches b ANTI JOIN cutoffs c ON dt_ref >= cutoff AND c.captured_at > b.captured_at
"""

STREAM_LATEST_REPORTS = f"""WITH {CAPTURES}
SELECT co_prd, dt_ref, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       arg_max_null(vl_patrim_liq, captured_at) AS vl_patrim_liq,
       arg_max_null(resg_dia, captured_at) AS resg_dia
FROM sightings GROUP BY 1, 2"""

STREAM_DAILY_TOTALS = f"""
SELECT dt_ref, count(*) AS funds, count(*) FILTER (resg_dia > 0) AS redeeming_funds,
       sum(resg_dia) AS total_resg, sum(vl_patrim_liq) AS total_assets
FROM ({STREAM_LATEST_REPORTS}) GROUP BY 1"""

STREAM_DISTINCT_REPORTS = f"""WITH {CAPTURES}
SELECT DISTINCT co_prd, dt_ref, vl_patrim_liq, resg_dia FROM captured_lines"""

STREAM_REDEMPTION_ALERTS = f"""WITH {_CAPTURES_WITH_RATIO}
SELECT co_prd, dt_ref, captured_at AS alerted_at, resg_dia, pc_resg
FROM rated SEMI JOIN product_registry USING (co_prd) WHERE pc_resg >= 0.05
QUALIFY captured_at = min(captured_at) OVER (PARTITION BY co_prd, dt_ref)"""

STREAM_FILE_VERSIONS = """
SELECT url, dt_modificacao, min(dt_captura) AS first_seen, max(dt_captura) AS last_seen,
       count(DISTINCT dt_captura) AS sightings
FROM file_manifest WHERE ends_with(url, '.csv') GROUP BY 1, 2"""

STREAM_UNREGISTERED_FUNDS = f"""WITH snapshots AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM fund_register)),
open_now AS (
    SELECT * FROM (SELECT {strip_tax_id_sql()} AS co_prd, snapshot_date FROM fund_register WHERE {IS_ACTIVE})
    ANTI JOIN product_registry USING (co_prd) WHERE co_prd IS NOT NULL),
open_before AS (
    SELECT co_prd, next_date FROM open_now JOIN snapshots USING (snapshot_date) WHERE next_date IS NOT NULL)
SELECT *, 'opened' AS event_type FROM (FROM open_now EXCEPT FROM open_before)
UNION ALL SELECT *, 'closed' FROM (FROM open_before EXCEPT FROM open_now)"""
