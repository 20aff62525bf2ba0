"""DuckDB SQL equivalents of the queries in :mod:`fundflow.queries.quality`."""

from fundflow.queries.dataset_sql import (
    BY_ARRIVAL,
    BY_DATE,
    EXPORTED,
    FILE_LINES,
    LANDED_MONTHS,
    LINES,
    MONTHLY_NAME,
    REPORTS,
    backfill_cte,
    month_of,
    ratio_sql,
    strip_tax_id_sql,
)

REPORT_FILE_INVENTORY = f"""WITH {FILE_LINES}
SELECT file_id, file_name, ends_with(file_name, '.csv') AS is_csv,
       CASE WHEN regexp_full_match(file_name, {MONTHLY_NAME}) THEN file_name[15:18]::INTEGER END AS file_year,
       CASE WHEN file_year IS NOT NULL THEN file_name[19:20]::INTEGER END AS file_month,
       size_bytes, coalesce(len([line FOR line IN text_lines[2:] IF line <> '']), 0) AS data_lines,
       try(decode(content)) IS NOT NULL AS is_utf8
FROM file_texts"""

HEADER_DRIFT = f"""WITH {FILE_LINES},
paired AS (
    SELECT file_id, lag(file_id) OVER folder_order AS previous_file_id,
           headings AS later, lag(headings) OVER folder_order AS earlier
    FROM monthly_files WHERE text_lines[1] <> ''
    WINDOW folder_order AS (PARTITION BY folder ORDER BY file_name, file_id))
SELECT file_id, previous_file_id,
       array_to_string(list_sort(list_distinct([h FOR h IN later IF NOT h IN earlier])), ';') AS added,
       array_to_string(list_sort(list_distinct([h FOR h IN earlier IF NOT h IN later])), ';') AS removed,
       list_filter(later, lambda h, i: h IN earlier AND list_position(later, h) = i)
           <> list_filter(earlier, lambda h, i: h IN later AND list_position(earlier, h) = i) AS reordered,
       list_has_all(later, ['CNPJ_FUNDO', 'DT_COMPTC', 'VL_PATRIM_LIQ', 'RESG_DIA']) AS loadable
FROM paired WHERE later <> earlier"""

INFER_COLUMN_TYPES = f"""WITH {FILE_LINES},
headings AS (
    SELECT file_id, generate_subscripts(headings, 1)::INTEGER AS column_no, unnest(headings) AS heading
    FROM monthly_files WHERE text_lines[1] <> ''),
cells AS (
    SELECT h.*, line_no, fields[column_no] AS cell
    FROM headings h LEFT JOIN file_lines l ON h.file_id = l.file_id AND len(fields) <= len(l.headings))
SELECT file_id, column_no, heading, count(cell) AS value_count, count(line_no) - count(cell) AS null_count,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type
FROM cells GROUP BY 1, 2, 3"""

STAGE_COUNTS = f"""WITH {REPORTS}
SELECT 'read' AS stage, count(*) AS row_count, min(dt_ref) AS first_date, max(dt_ref) AS last_date FROM lines
UNION ALL SELECT 'dated', count(dt_ref), min(dt_ref), max(dt_ref) FROM lines
UNION ALL SELECT 'deduplicated', count(dt_ref), min(dt_ref), max(dt_ref)
          FROM (SELECT DISTINCT co_prd, dt_ref FROM lines)
UNION ALL SELECT 'with_ratio', count(*), min(dt_ref), max(dt_ref) FROM batch"""

REJECTED_REPORTS = f"""WITH {REPORTS},
placed AS (SELECT *, row_number() OVER ({BY_DATE}) AS place FROM based)
SELECT l.seq, l.file_name, l.co_prd, l.dt_comptc,
       CASE WHEN l.dt_comptc IS NULL THEN 'missing_date'
            WHEN l.dt_ref IS NULL THEN 'bad_date'
            WHEN l.cnpj_fundo IS NULL THEN 'missing_fund'
            WHEN r.seq IS NULL THEN 'superseded'
            WHEN place = 1 THEN 'first_report'
            WHEN r.resg_dia IS NULL OR base IS NULL THEN 'missing_amount'
            WHEN r.resg_dia = 0 AND base = 0 THEN 'zero_over_zero' END AS reason
FROM lines l LEFT JOIN placed r ON l.seq = r.seq WHERE reason IS NOT NULL"""

LOAD_RULE_COMPARISON = f"""WITH {REPORTS}, {EXPORTED}, {backfill_cte("daily_reports")}
SELECT d.seq, i.seq IS NOT NULL AS incremental_kept, i.pc_resg AS incremental_ratio,
       b.seq IS NOT NULL AS backfill_kept, b.pc_resg AS backfill_ratio,
       e.seq IS NOT NULL AS export_kept, e.pc_resg AS export_ratio
FROM daily_reports d LEFT JOIN batch i ON d.seq = i.seq LEFT JOIN backfilled b ON d.seq = b.seq
LEFT JOIN exported e ON d.seq = e.seq"""

BACKFILL_DATE_CHECK = f"""WITH {LINES}
SELECT file_name, count(*) AS line_count, count(*) FILTER (dt_comptc IS NULL) AS missing_dates,
       count(*) FILTER (malformed) AS malformed_dates,
       count(*) FILTER (NOT contains(file_name, strftime(dt_ref, '%Y%m'))) AS stray_dates,
       min(seq) FILTER (malformed) AS first_bad_seq,
       arg_min(dt_comptc, seq) FILTER (malformed) AS first_bad_text, NOT bool_or(malformed) AS loadable
FROM (SELECT *, dt_comptc IS NOT NULL AND dt_ref IS NULL AS malformed FROM lines) GROUP BY 1"""

INCREMENTAL_LOAD_LOSSES = f"""WITH {REPORTS}
SELECT co_prd, dt_ref, vl_patrim_liq, resg_dia, (SELECT min(dt_ref) FROM batch) AS cutoff
FROM stored_facts ANTI JOIN batch USING (co_prd, dt_ref) WHERE dt_ref >= (SELECT min(dt_ref) FROM batch)"""

CUTOFF_OUTLIERS = f"""WITH {REPORTS},
first_month AS (
    SELECT min(try_cast(file_name[15:20] AS INTEGER)) FROM daily_reports
    WHERE regexp_full_match(file_name, {MONTHLY_NAME})),
early_facts AS (SELECT * FROM stored_facts WHERE {month_of("dt_ref")} < (FROM first_month))
SELECT dt_ref, seq, co_prd, (SELECT count(*) FROM early_facts e WHERE e.dt_ref >= b.dt_ref) AS stored_rows_at_stake
FROM batch b WHERE {month_of("dt_ref")} < (FROM first_month)"""

BACKFILL_RERUN_DUPLICATES = f"""WITH {LANDED_MONTHS},
{backfill_cte("daily_reports SEMI JOIN landed_months USING (file_name)")}
SELECT seq, co_prd, dt_ref FROM backfilled ANTI JOIN landed_months ON {month_of("dt_ref")} = ref_month"""

REPEATED_REPORTS = f"""WITH {LINES}
SELECT co_prd, dt_ref, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT (vl_patrim_liq, resg_dia)) AS variants, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(vl_patrim_liq, seq) AS first_assets, arg_max_null(vl_patrim_liq, seq) AS last_assets
FROM lines WHERE co_prd IS NOT NULL AND dt_ref IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

SORTED_REPORTS = f"""WITH {LINES}
SELECT seq, row_number() OVER (ORDER BY co_prd NULLS LAST, dt_ref NULLS LAST, seq) AS row_no, co_prd, dt_ref
FROM lines"""

TAX_ID_SPELLINGS = f"""WITH {LINES},
spelt AS (SELECT co_prd, cnpj_fundo, count(*) AS uses FROM lines WHERE co_prd IS NOT NULL GROUP BY 1, 2)
SELECT co_prd, regexp_full_match(co_prd, '[0-9]{{14}}') AS well_formed, count(*) AS spellings,
       count(DISTINCT {strip_tax_id_sql()}) AS unpadded_keys, sum(uses)::BIGINT AS line_count,
       first(cnpj_fundo ORDER BY uses DESC, cnpj_fundo) AS usual_spelling
FROM spelt GROUP BY 1 HAVING NOT well_formed OR spellings > 1"""

FREQUENT_TAX_IDS = f"""WITH {LINES}
SELECT co_prd, count(*) AS lines_estimate, (SELECT count(co_prd) FROM lines) AS total_lines
FROM lines WHERE co_prd IS NOT NULL GROUP BY 1 HAVING count(*) * 100 >= (SELECT count(co_prd) FROM lines)"""

STORED_RATIO_AUDIT = f"""WITH single AS (
    SELECT * FROM stored_facts WHERE co_prd IS NOT NULL AND dt_ref IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY co_prd, dt_ref) = 1)
SELECT co_prd, dt_ref, lag(dt_ref) OVER ({BY_DATE}) AS previous_date, pc_resg,
       resg_dia / nullif(lag(vl_patrim_liq) OVER ({BY_DATE}), 0) AS expected_ratio
FROM single
QUALIFY isfinite(pc_resg) AND isfinite(expected_ratio)
    AND abs(pc_resg - expected_ratio) > 1e-9 * greatest(abs(pc_resg), abs(expected_ratio))"""

BOUNDARY_RATIOS = f"""WITH {REPORTS},
earliest AS (SELECT * FROM reports QUALIFY row_number() OVER ({BY_DATE}) = 1)
SELECT e.co_prd, e.dt_ref, e.resg_dia, s.dt_ref AS previous_date, s.vl_patrim_liq AS previous_assets,
       {ratio_sql("e.resg_dia", "s.vl_patrim_liq")} AS pc_resg
FROM earliest e LEFT JOIN stored_facts s ON e.co_prd = s.co_prd AND s.dt_ref < e.dt_ref
QUALIFY row_number() OVER (PARTITION BY e.co_prd ORDER BY s.dt_ref DESC, s.vl_patrim_liq DESC NULLS LAST) = 1
"""

OUT_OF_ORDER_REPORTS = f"""WITH {REPORTS}
SELECT co_prd, dt_ref, lag(dt_ref) OVER ({BY_DATE}) AS previous_by_date,
       lag(dt_ref) OVER ({BY_ARRIVAL}) AS previous_by_arrival,
       lag(vl_patrim_liq) OVER ({BY_DATE}) AS assets_by_date,
       lag(vl_patrim_liq) OVER ({BY_ARRIVAL}) AS assets_by_arrival
FROM reports QUALIFY previous_by_date IS DISTINCT FROM previous_by_arrival"""

NET_ASSET_BREAKS = f"""WITH {REPORTS},
paired AS (
    SELECT *, lag(dt_ref) OVER ({BY_DATE}) AS previous_date, lag(vl_quota) OVER ({BY_DATE}) AS price
    FROM based)
SELECT co_prd, dt_ref, previous_date, vl_patrim_liq,
       base * vl_quota / price + captc_dia - resg_dia AS expected_assets
FROM paired WHERE base > 0 AND price > 0 AND abs(vl_patrim_liq - expected_assets) > 0.01 * base"""
