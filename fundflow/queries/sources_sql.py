"""DuckDB SQL equivalents of the queries in :mod:`fundflow.queries.sources`."""

from fundflow.queries.dataset_sql import FILE_LINES, LISTINGS


def _field(name: str) -> str:
    return f"fields[list_position(headings, '{name.upper()}')]"


_NUMBER_PATTERN = "'-?[0-9]+([.][0-9]+)?'"

_VALIDATED_LINES = f"""{FILE_LINES},
checked AS (
    SELECT *, CASE WHEN len(fields) > len(headings) THEN 'surplus_fields'
                   WHEN NOT regexp_full_match({_field("vl_patrim_liq")}, {_NUMBER_PATTERN})
                     OR NOT regexp_full_match({_field("resg_dia")}, {_NUMBER_PATTERN}) THEN 'bad_number' END AS reason
    FROM file_lines)"""

SCAN_DAILY_CSV = f"""WITH {_VALIDATED_LINES}
SELECT file_id, line_no, file_name, {_field("tp_fundo")} AS tp_fundo, {_field("cnpj_fundo")} AS cnpj_fundo,
       {_field("dt_comptc")} AS dt_comptc, {_field("vl_quota")} AS vl_quota,
       try_cast({_field("vl_patrim_liq")} AS DOUBLE) AS vl_patrim_liq, {_field("captc_dia")} AS captc_dia,
       try_cast({_field("resg_dia")} AS DOUBLE) AS resg_dia, {_field("nr_cotst")} AS nr_cotst
FROM checked WHERE reason IS NULL"""

QUARANTINE_BAD_LINES = f"""WITH {_VALIDATED_LINES}
SELECT file_id, line_no, reason, raw_line FROM checked WHERE reason IS NOT NULL"""

SCAN_WITH_FILE_NAME = (
    "SELECT * FROM daily_reports WHERE file_name GLOB 'inf_diario_fi_*.csv'"
)

SCAN_REGISTER_CSV = "SELECT * EXCLUDE (snapshot_date) FROM fund_register"

SCAN_PRODUCT_DATABASE = "SELECT * FROM product_registry"

SCAN_JDBC = "SELECT DISTINCT co_prd FROM product_registry"

FACTS_OF_MONTH = (
    "SELECT * FROM stored_facts WHERE year(dt_ref) = 2023 AND month(dt_ref) = 8"
)

EXTRACT_LISTING_ROWS = (
    f"WITH {LISTINGS} SELECT page_id, row_no, entry_name, last_modified FROM entries"
)
