"""DuckDB SQL equivalents of the queries in :mod:`fundflow.queries.register`."""

from fundflow.queries.dataset_sql import (
    IS_ACTIVE,
    LINES,
    REGISTER,
    REPORTS,
    SNAPSHOT,
    UNREGISTERED,
)

_UNMATCHED = f"""{SNAPSHOT},
candidates AS (SELECT * FROM active ANTI JOIN product_registry USING (co_prd) WHERE co_prd IS NOT NULL),
orphans AS (SELECT * FROM product_registry ANTI JOIN snapshot USING (co_prd))"""


def _words(column: str) -> str:
    return f"list_distinct(regexp_extract_all(upper(replace(strip_accents({column}), 'ß', 'ss')), '[A-Z0-9]+'))"


REGISTER_PRODUCT_MATCHES = f"""WITH {SNAPSHOT}
SELECT seq, product_id, a.co_prd, denom_social, admin, product_name
FROM active a JOIN product_registry p ON a.co_prd IS NOT DISTINCT FROM p.co_prd"""

REGISTER_PRODUCT_COVERAGE = f"""WITH {SNAPSHOT},
counted AS (
    SELECT seq, admin, count(product_id) AS products
    FROM active a LEFT JOIN product_registry p ON a.co_prd IS NOT DISTINCT FROM p.co_prd GROUP BY 1, 2)
SELECT admin, count(*) AS register_rows, count(*) FILTER (products = 0) AS without_product,
       count(*) FILTER (products > 1) AS with_several, sum(greatest(products, 1))::BIGINT AS paired_rows,
       count(*) FILTER (products > 0) / count(*) AS coverage
FROM counted GROUP BY 1"""

ALERT_DIGEST = f"""WITH {UNREGISTERED}
SELECT admin, count(*) AS fund_count, count(*) || ' fundo(s) não cadastrado(s) na rotina diária' AS subject,
       string_agg(line, chr(10) ORDER BY line) AS body
FROM (SELECT admin, concat(co_prd, ' ', denom_social) AS line FROM unregistered) GROUP BY 1"""

STALE_PRODUCTS = f"""WITH {SNAPSHOT}
SELECT * FROM (
    SELECT *, CASE WHEN co_prd IS NULL THEN 'no_key'
                   WHEN NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.co_prd = p.co_prd) THEN 'unknown'
                   WHEN NOT EXISTS (SELECT 1 FROM active a WHERE a.co_prd = p.co_prd) THEN 'inactive'
              END AS reason
    FROM product_registry p)
WHERE reason IS NOT NULL"""

PRODUCT_KEY_SUGGESTIONS = f"""WITH {_UNMATCHED}
SELECT DISTINCT c.co_prd, product_id, o.co_prd AS product_key
FROM candidates c JOIN orphans o ON levenshtein(c.co_prd, o.co_prd) = 1"""

PRODUCT_NAME_MATCHES = f"""WITH {_UNMATCHED},
fund_words AS (
    SELECT seq, co_prd, len(words) AS fund_size, unnest(words) AS word
    FROM (SELECT *, {_words("denom_social")} AS words FROM candidates)),
product_words AS (
    SELECT product_id, len(words) AS product_size, unnest(words) AS word
    FROM (SELECT *, {_words("product_name")} AS words FROM orphans))
SELECT seq, product_id, co_prd, count(*) / (fund_size + product_size - count(*)) AS similarity
FROM fund_words JOIN product_words USING (word) GROUP BY seq, product_id, co_prd, fund_size, product_size
HAVING 5 * count(*) >= 4 * (fund_size + product_size - count(*))"""

UNREGISTERED_FUND_ASSETS = f"""WITH {REPORTS}, {REGISTER},
funds AS (
    SELECT co_prd, arg_max_null(admin, seq) AS admin FROM register ANTI JOIN product_registry USING (co_prd)
    WHERE file_name = (SELECT max(file_name) FROM fund_register) AND {IS_ACTIVE} GROUP BY 1)
SELECT co_prd, admin, count(dt_ref) AS report_count, max(dt_ref) AS last_date,
       arg_max_null(vl_patrim_liq, dt_ref) AS last_assets, sum(resg_dia) AS total_resg
FROM funds LEFT JOIN reports USING (co_prd) GROUP BY 1, 2"""

REGISTER_REPORT_MISMATCHES = f"""WITH {LINES}, {REGISTER},
as_of AS (SELECT max(snapshot_date) FROM fund_register),
listed AS (
    SELECT co_prd, count(*) FILTER ({IS_ACTIVE}) > 0 AS is_active
    FROM register WHERE snapshot_date = (FROM as_of) GROUP BY 1),
heard AS (
    SELECT co_prd, max(dt_ref) AS last_date, (FROM as_of) - max(dt_ref) < 30 AS reporting
    FROM lines WHERE co_prd IS NOT NULL AND dt_ref <= (FROM as_of) GROUP BY 1)
SELECT co_prd, CASE WHEN is_active AND reporting IS NOT TRUE THEN 'silent'
                    WHEN reporting AND NOT is_active THEN 'not_active'
                    WHEN reporting AND is_active IS NULL THEN 'not_listed' END AS finding, last_date
FROM listed FULL JOIN heard USING (co_prd) WHERE finding IS NOT NULL"""

REGISTER_SNAPSHOT_DIFFERENCE = """
SELECT * EXCLUDE (snapshot_date) FROM fund_register
WHERE file_name IN (SELECT DISTINCT file_name FROM fund_register ORDER BY 1 DESC LIMIT 2)
QUALIFY count(*) OVER (PARTITION BY cnpj_fundo, denom_social, sit, admin, classe, dt_reg) = 1"""

REGISTER_HISTORY = f"""WITH {REGISTER},
snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS place,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM fund_register)),
entries AS (SELECT * FROM register QUALIFY seq = max(seq) OVER (PARTITION BY co_prd, snapshot_date)),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY co_prd, denom_social, sit, admin ORDER BY place) AS run
    FROM entries JOIN snapshots USING (snapshot_date))
SELECT co_prd, min(snapshot_date) AS valid_from, arg_max_null(next_date, place) AS valid_to,
       denom_social, sit, admin
FROM runs GROUP BY co_prd, denom_social, sit, admin, run"""

FUND_IDENTITY_GROUPS = f"""WITH RECURSIVE {REGISTER},
named AS (SELECT DISTINCT co_prd, denom_social FROM register),
links AS (SELECT DISTINCT a.co_prd, b.co_prd AS other FROM named a JOIN named b USING (denom_social)),
reached(co_prd, other) AS (
    SELECT co_prd, co_prd FROM named
    UNION SELECT r.co_prd, l.other FROM reached r JOIN links l ON r.other = l.co_prd)
SELECT co_prd, min(other) AS group_key, count(*) AS group_size FROM reached GROUP BY 1"""
