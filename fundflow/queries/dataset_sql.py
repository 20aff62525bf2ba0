"""Shared SQL expressions and CTEs for the DuckDB queries."""


def strip_tax_id_sql(tax_id: str = "cnpj_fundo") -> str:
    """Return a SQL expression that strips punctuation from a tax ID."""
    return f"translate({tax_id}, '.-/', '')"


def pad_key_sql(key: str) -> str:
    """Return a SQL expression that left-pads a key with zeros to at least 14 characters."""
    return f"lpad({key}, greatest(14, length({key}))::INTEGER, '0')"


def ratio_sql(redemptions: str, denominator: str) -> str:
    """Return a SQL expression for the redemption ratio; nonzero redemptions over zero give signed infinity."""
    return f"""CASE WHEN {denominator} <> 0 THEN {redemptions} / {denominator}
                    WHEN {denominator} = 0 AND {redemptions} <> 0 THEN sign({redemptions}) * 'Infinity'::DOUBLE END"""


def month_of(date_expr: str) -> str:
    """Return a SQL expression that converts a date to a YYYYMM integer."""
    return f"(year({date_expr}) * 100 + month({date_expr}))::INTEGER"


def is_due(file_name: str, run_time: str) -> str:
    """Return a SQL predicate that checks whether a run at ``run_time`` should download the file."""
    reference_date = f"({run_time}::DATE - 2)"
    return f"""(ends_with({file_name}, '.csv') AND (contains({file_name}, strftime({reference_date}, '%Y%m'))
        OR contains({file_name}, strftime({reference_date} - INTERVAL 1 MONTH, '%Y%m'))))"""


FUND_KEY = pad_key_sql(strip_tax_id_sql())
REPORT_DATE = """CASE WHEN regexp_full_match(dt_comptc, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND NOT starts_with(dt_comptc, '0000') THEN try_cast(dt_comptc AS DATE) END"""
NAME_IN_URL = "regexp_extract(url, '[^/]*$')"
MONTHLY_NAME = "'inf_diario_fi_([0-9]{4}(?:0[1-9]|1[0-2]))[.]csv'"
IS_ACTIVE = "sit = 'EM FUNCIONAMENTO NORMAL'"
FACT_COLUMNS = "co_prd, dt_ref, cnpj_fundo, vl_quota, vl_patrim_liq, captc_dia, resg_dia, nr_cotst, pc_resg"
BY_DATE = "PARTITION BY co_prd ORDER BY dt_ref"
BY_ARRIVAL = "PARTITION BY co_prd ORDER BY seq"

LINES = f"lines AS (SELECT *, {FUND_KEY} AS co_prd, {REPORT_DATE} AS dt_ref FROM daily_reports)"

REPORTS = f"""{LINES},
reports AS (
    SELECT * FROM lines WHERE co_prd IS NOT NULL AND dt_ref IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY co_prd, dt_ref)),
based AS (SELECT *, lag(vl_patrim_liq) OVER ({BY_DATE}) AS base FROM reports),
rated AS (
    SELECT *, {ratio_sql("resg_dia", "base")} AS pc_resg, resg_dia / nullif(base, 0) AS finite_ratio FROM based),
batch AS (SELECT * FROM rated WHERE pc_resg IS NOT NULL)"""

EXPORTED = f"""export_lines AS (
    SELECT *, {FUND_KEY} AS co_prd, dt_comptc AS dt_ref FROM daily_reports
    WHERE cnpj_fundo IS NOT NULL AND dt_comptc IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY co_prd, dt_comptc)),
exported AS (
    SELECT *, {ratio_sql("resg_dia", "base")} AS pc_resg
    FROM (SELECT *, lag(vl_patrim_liq) OVER ({BY_ARRIVAL}) AS base FROM export_lines))"""


def backfill_cte(source: str) -> str:
    """Return the CTEs that define ``backfilled``, the facts a backfill derives from the lines in ``source``."""
    return f"""backfill_lines AS (
    SELECT * FROM (SELECT *, {strip_tax_id_sql()} AS co_prd, {REPORT_DATE} AS dt_ref FROM {source})
    WHERE dt_comptc IS NULL OR dt_ref IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY co_prd, dt_ref) = 1),
backfilled AS (
    SELECT *, CASE WHEN co_prd IS NOT NULL THEN {ratio_sql("resg_dia", "base")} END AS pc_resg
    FROM (SELECT *, lag(vl_patrim_liq) OVER ({BY_ARRIVAL}) AS base FROM backfill_lines))"""


LANDED_MONTHS = f"""landed_months AS (
    SELECT file_name, try_cast(regexp_extract(file_name, {MONTHLY_NAME}, 1) AS INTEGER) AS ref_month
    FROM landed_files WHERE regexp_full_match(file_name, {MONTHLY_NAME})),
other_months AS (SELECT * FROM stored_facts ANTI JOIN landed_months ON {month_of("dt_ref")} = ref_month)"""

CAPTURES = f"""captured_lines AS (
    SELECT * FROM (SELECT *, {FUND_KEY} AS co_prd, {REPORT_DATE} AS dt_ref FROM captured_reports)
    WHERE co_prd IS NOT NULL AND dt_ref IS NOT NULL),
sightings AS (
    SELECT * FROM captured_lines QUALIFY seq = max(seq) OVER (PARTITION BY captured_at, co_prd, dt_ref)),
captures AS (
    SELECT captured_at, lag(captured_at) OVER (ORDER BY captured_at) AS previous_capture
    FROM (SELECT DISTINCT captured_at FROM captured_reports))"""

SNAPSHOT = f"""snapshot AS (
    SELECT *, {strip_tax_id_sql()} AS co_prd FROM fund_register
    WHERE file_name = (SELECT max(file_name) FROM fund_register)),
active AS (SELECT * FROM snapshot WHERE {IS_ACTIVE})"""

LISTED_ONCE = """count(*) OVER (
    PARTITION BY file_name, snapshot_date, cnpj_fundo, denom_social, sit, admin, classe, dt_reg) = 1"""

UNREGISTERED = f"""{SNAPSHOT},
unregistered AS (
    SELECT * FROM active ANTI JOIN product_registry p ON active.co_prd IS NOT DISTINCT FROM p.co_prd
    QUALIFY {LISTED_ONCE})"""

REGISTER = f"""register AS (SELECT *, {FUND_KEY} AS co_prd FROM fund_register WHERE cnpj_fundo IS NOT NULL),
latest_entries AS (SELECT * FROM register QUALIFY seq = max(seq) OVER (PARTITION BY co_prd))"""

# Latin-1 maps each byte to the Unicode code point with the same value.
FILE_LINES = f"""file_texts AS (
    SELECT *, octet_length(content) AS size_bytes, string_split(replace(
        array_to_string([chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(content), '..')], ''),
        chr(13) || chr(10), chr(10)), chr(10)) AS text_lines
    FROM report_files),
monthly_files AS (
    SELECT *, string_split(text_lines[1], ';') AS headings FROM file_texts
    WHERE regexp_full_match(file_name, {MONTHLY_NAME})),
file_lines AS (
    SELECT *, [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN field END
               FOR field IN string_split(raw_line, ';')] AS fields
    FROM (SELECT file_id, file_name, headings, unnest(text_lines) AS raw_line,
                 generate_subscripts(text_lines, 1) AS line_no FROM monthly_files)
    WHERE line_no > 1 AND raw_line <> '')"""

# Only parses well-formed HTML listings: closing tags are required, and only &amp; and &nbsp; are decoded.
LISTINGS = """listing_rows AS (
    SELECT page_id, page_url, fetched_at, unnest(markup) AS markup, generate_subscripts(markup, 1) AS place
    FROM (SELECT *, regexp_extract_all(
              regexp_extract(html, '(?is)<table[^>]* id=["'']?indexlist["'' >].*?</table>'),
              '(?is)<tr[ >].*?</tr>') AS markup
          FROM listing_pages)),
listing_cells AS (
    SELECT *, regexp_matches(markup, '(?i)<td[ >]') AS is_entry,
           [trim(replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&amp;', '&'),
                 ' ' || chr(9) || chr(10) || chr(13) || chr(160))
            FOR cell IN regexp_extract_all(markup, '(?is)<t[dh][ >].*?</t[dh]>')] AS cells
    FROM listing_rows),
entries AS (
    SELECT e.page_id, e.page_url, e.fetched_at,
           row_number() OVER (PARTITION BY e.page_id ORDER BY e.place)::INTEGER AS row_no,
           nullif(e.cells[list_position(h.cells, 'Name')], '') AS entry_name,
           nullif(e.cells[list_position(h.cells, 'Last modified')], '') AS last_modified
    FROM listing_cells e JOIN listing_cells h ON e.page_id = h.page_id
    WHERE e.is_entry AND NOT h.is_entry AND list_has_all(h.cells, ['Name', 'Last modified'])),
timed_entries AS (
    SELECT *, page_url || entry_name AS url, fetched_at AS dt_captura,
           CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(last_modified, '%Y-%m-%d %H:%M') END AS dt_modificacao
    FROM entries),
listed AS (SELECT * FROM timed_entries WHERE url IS NOT NULL AND dt_modificacao IS NOT NULL)"""
