"""DuckDB SQL equivalents of the queries in :mod:`fundflow.queries.monitoring`."""

from fundflow.queries.dataset_sql import (
    BY_DATE,
    CAPTURES,
    MONTHLY_NAME,
    NAME_IN_URL,
    month_of,
    ratio_sql,
)

_RUNS = """listed AS (
    SELECT url, regexp_extract(url, '(?s).*/') AS folder, dt_captura, max(dt_modificacao) AS modified
    FROM file_manifest WHERE ends_with(url, '.csv') GROUP BY ALL),
runs AS (
    SELECT *, lag(dt_captura) OVER (PARTITION BY folder ORDER BY dt_captura) AS previous_run
    FROM (SELECT DISTINCT folder, dt_captura FROM listed) QUALIFY previous_run IS NOT NULL)"""

FILES_NOT_LANDED = f"""
SELECT url, {NAME_IN_URL} AS file_name, max(dt_modificacao) AS dt_modificacao,
       min(dt_captura) AS first_listed
FROM file_manifest
WHERE ends_with(url, '.csv') AND {NAME_IN_URL} NOT IN (SELECT file_name FROM landed_files) GROUP BY 1"""

LISTING_CHANGES = f"""WITH {_RUNS},
later AS (SELECT url, dt_captura, modified AS new_modified FROM listed JOIN runs USING (folder, dt_captura)),
earlier AS (
    SELECT url, r.dt_captura, modified AS old_modified
    FROM listed l JOIN runs r ON l.folder = r.folder AND l.dt_captura = r.previous_run)
SELECT url, dt_captura,
       CASE WHEN old_modified IS NULL THEN 'added' WHEN new_modified IS NULL THEN 'removed'
            ELSE 'modified' END AS change_type, old_modified, new_modified
FROM earlier FULL JOIN later USING (url, dt_captura) WHERE old_modified IS DISTINCT FROM new_modified"""

MONTHS_TO_BACKFILL = f"""WITH versions AS (
    SELECT url, try_cast(regexp_extract(url, '/' || {MONTHLY_NAME} || '$', 1) AS INTEGER) AS ref_month,
           dt_modificacao, min(dt_captura)::DATE - 2 - INTERVAL 1 MONTH AS refreshed_from
    FROM file_manifest GROUP BY 1, 2, 3
    QUALIFY dt_modificacao > min(dt_modificacao) OVER (PARTITION BY url))
SELECT url, ref_month, count(*) AS missed_versions, max(dt_modificacao) AS last_modified
FROM versions WHERE ref_month < {month_of("refreshed_from")} GROUP BY 1, 2"""

MISSED_CAPTURES = f"""WITH {_RUNS}
SELECT folder, previous_run, dt_captura AS next_run,
       (epoch_us(dt_captura) - epoch_us(previous_run)) // 1000000 AS gap_seconds,
       (gap_seconds + 12000) // 24000 - 1 AS missed_runs
FROM runs WHERE gap_seconds >= 36000"""

REPORT_CORRECTIONS = f"""WITH {CAPTURES},
later AS (SELECT * FROM sightings JOIN captures USING (captured_at) WHERE previous_capture IS NOT NULL),
earlier AS (
    SELECT s.* REPLACE (c.captured_at AS captured_at)
    FROM sightings s JOIN captures c ON s.captured_at = c.previous_capture)
SELECT captured_at, co_prd, dt_ref,
       CASE WHEN e.seq IS NULL THEN 'added' WHEN l.seq IS NULL THEN 'withdrawn'
            WHEN e.vl_patrim_liq IS DISTINCT FROM l.vl_patrim_liq
              OR e.resg_dia IS DISTINCT FROM l.resg_dia THEN 'changed' END AS change_type,
       e.vl_patrim_liq AS old_assets, l.vl_patrim_liq AS new_assets,
       e.resg_dia AS old_resg, l.resg_dia AS new_resg
FROM earlier e FULL JOIN later l USING (captured_at, co_prd, dt_ref)
WHERE change_type IS NOT NULL AND dt_ref >= date_trunc('month', captured_at::DATE - 2) - INTERVAL 1 MONTH"""

REPORT_VERSIONS = f"""WITH {CAPTURES},
starts AS (
    SELECT * FROM sightings WINDOW history AS (PARTITION BY co_prd, dt_ref ORDER BY captured_at)
    QUALIFY row_number() OVER history = 1 OR vl_patrim_liq IS DISTINCT FROM lag(vl_patrim_liq) OVER history
        OR resg_dia IS DISTINCT FROM lag(resg_dia) OVER history)
SELECT co_prd, dt_ref, row_number() OVER history::INTEGER AS version_no, captured_at AS known_from,
       lead(captured_at) OVER history AS known_until, vl_patrim_liq, resg_dia
FROM starts WINDOW history AS (PARTITION BY co_prd, dt_ref ORDER BY captured_at)"""

PUBLICATION_DELAY = f"""WITH {CAPTURES},
first_seen AS (SELECT co_prd, dt_ref, min(captured_at) AS captured_at FROM sightings GROUP BY 1, 2)
SELECT co_prd, count(*) AS report_count,
       count(*) FILTER (previous_capture::DATE - dt_ref >= 2) AS late_reports,
       avg(captured_at::DATE - dt_ref) AS mean_delay, max(captured_at::DATE - dt_ref)::INTEGER AS max_delay
FROM first_seen JOIN captures USING (captured_at) WHERE previous_capture IS NOT NULL GROUP BY 1"""

REPORTS_AS_KNOWN_AT = f"""WITH {CAPTURES},
known AS (
    SELECT * FROM sightings WHERE captured_at <= TIMESTAMP '2024-02-09 00:00:00'
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY co_prd, dt_ref))
SELECT co_prd, dt_ref, captured_at, vl_patrim_liq, resg_dia, {ratio_sql("resg_dia", "base")} AS pc_resg
FROM (SELECT *, lag(vl_patrim_liq) OVER ({BY_DATE}) AS base FROM known)"""

MIRROR_LAG = f"""WITH listed AS (
    SELECT *, regexp_extract(url, '(?s).*/') AS folder, {NAME_IN_URL} AS file_name,
           'http://data.example.com' || nullif(regexp_extract(folder, '/(daily|register)/$'), '') AS main
    FROM mirror_manifest WHERE ends_with(url, '.csv')),
watched AS (SELECT folder, main, min(dt_captura) AS first_run, max(dt_captura) AS last_run FROM listed GROUP BY ALL),
versions AS (
    SELECT main, file_name, dt_modificacao, min(dt_captura) AS main_seen
    FROM listed JOIN watched USING (folder, main) WHERE folder = main GROUP BY ALL HAVING main_seen > min(first_run))
SELECT w.folder AS mirror_folder, v.file_name, v.dt_modificacao, main_seen, min(l.dt_captura) AS mirror_seen,
       floor((epoch_us(mirror_seen) - epoch_us(main_seen)) / 1e6)::BIGINT AS lag_seconds
FROM versions v JOIN watched w ON w.main = v.main AND w.folder <> v.main AND main_seen BETWEEN first_run AND last_run
LEFT JOIN listed l ON l.folder = w.folder AND l.file_name = v.file_name AND l.dt_modificacao >= v.dt_modificacao
GROUP BY 1, 2, 3, 4"""
