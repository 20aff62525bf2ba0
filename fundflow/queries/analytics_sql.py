"""DuckDB SQL reference queries for :mod:`fundflow.queries.analytics`."""

from fundflow.queries.dataset_sql import (
    BY_DATE,
    REGISTER,
    REPORTS,
    month_of,
    pad_key_sql,
)

_POSITIVE_BASE_REPORTS = f"{REPORTS}, weighable AS (SELECT * FROM rated WHERE resg_dia IS NOT NULL AND base > 0)"

_IS_BUSINESS_DAY = "isodow(business_day) <= 5 AND business_day NOT IN (SELECT holiday FROM bank_holidays)"

MONTHLY_FUND_SUMMARY = f"""WITH {REPORTS}
SELECT co_prd, {month_of("dt_ref")} AS ref_month, count(*) AS report_count, sum(resg_dia) AS total_resg,
       arg_max_null(vl_patrim_liq, dt_ref) AS closing_assets, avg(finite_ratio) AS mean_ratio,
       max(finite_ratio) AS max_ratio
FROM rated GROUP BY 1, 2"""

ROLLING_REDEMPTIONS = f"""WITH {REPORTS}
SELECT co_prd, dt_ref, count(*) OVER span AS report_count, sum(resg_dia) OVER span AS total_resg,
       avg(finite_ratio) OVER span AS mean_ratio, max(finite_ratio) OVER span AS max_ratio
FROM rated WINDOW span AS ({BY_DATE} RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

REDEMPTION_SPIKES = f"""WITH {REPORTS}
SELECT co_prd, dt_ref, pc_resg, avg(pc_resg) OVER history AS history_mean,
       stddev_samp(pc_resg) OVER history AS history_sd
FROM rated WHERE finite_ratio IS NOT NULL
WINDOW history AS ({BY_DATE} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history >= 20 AND min(pc_resg) OVER history < max(pc_resg) OVER history
    AND pc_resg - history_mean > 3 * history_sd"""

OUTFLOW_STREAKS = f"""WITH {REPORTS},
placed AS (
    SELECT *, row_number() OVER ({BY_DATE}) AS place, max(dt_ref) OVER (PARTITION BY co_prd) AS final_date
    FROM reports),
outflows AS (SELECT *, place - row_number() OVER ({BY_DATE}) AS run FROM placed WHERE resg_dia > captc_dia)
SELECT co_prd, min(dt_ref) AS first_date, max(dt_ref) AS last_date, count(*) AS report_count,
       sum(resg_dia - captc_dia) AS net_outflow, max(dt_ref) = max(final_date) AS ongoing
FROM outflows GROUP BY co_prd, run HAVING count(*) >= 3"""

NET_ASSET_DRAWDOWN = f"""WITH {REPORTS},
peaked AS (SELECT *, max(vl_patrim_liq) OVER ({BY_DATE}) AS peak FROM reports WHERE vl_patrim_liq > 0),
troughs AS (
    SELECT co_prd, peak, 1 - vl_patrim_liq / peak AS max_fall, dt_ref AS trough_date FROM peaked
    QUALIFY row_number() OVER (PARTITION BY co_prd ORDER BY max_fall DESC, dt_ref) = 1),
falls AS (
    SELECT co_prd, max_fall, min(dt_ref) AS peak_date, trough_date
    FROM troughs JOIN reports USING (co_prd) WHERE vl_patrim_liq = peak GROUP BY ALL)
SELECT falls.*,
       coalesce(sum(resg_dia) FILTER (dt_ref > peak_date AND dt_ref <= trough_date), 0) AS total_resg
FROM falls JOIN peaked USING (co_prd) GROUP BY ALL"""

PRODUCT_HISTORIES = f"""WITH {REPORTS}
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY dt_ref DESC)::INTEGER AS recency,
       r.co_prd, dt_ref, vl_patrim_liq, resg_dia, pc_resg
FROM product_registry p JOIN rated r ON {pad_key_sql("p.co_prd")} = r.co_prd QUALIFY recency <= 20"""

CLIPPED_RATIO_LIMITS = """WITH RECURSIVE clipped(co_prd, ratio_count, rounds, kept) AS (
    SELECT co_prd, count(*), 0, list(pc_resg) FROM stored_facts
    WHERE co_prd IS NOT NULL AND isfinite(pc_resg) AND pc_resg > 0 GROUP BY 1 HAVING count(*) >= 5
    UNION ALL
    SELECT co_prd, ratio_count, rounds + 1, [x FOR x IN kept IF x <= upper_limit]
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS upper_limit FROM clipped)
    WHERE list_max(kept) > greatest(upper_limit, list_min(kept)))
SELECT co_prd, ratio_count, len(kept) AS kept_count, rounds, list_avg(kept) AS kept_mean,
       list_avg(kept) + 3 * list_stddev_samp(kept) AS upper_limit
FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY co_prd)"""

REPORTING_GAPS = f"""WITH {REPORTS},
days AS (
    SELECT *, unnest(range(previous_date + 1, dt_ref, INTERVAL 1 DAY))::DATE AS business_day
    FROM (SELECT co_prd, dt_ref, lag(dt_ref) OVER ({BY_DATE}) AS previous_date FROM reports))
SELECT co_prd, dt_ref, previous_date, count(*)::INTEGER AS missing_days, min(business_day) AS first_missing,
       max(business_day) AS last_missing
FROM days WHERE {_IS_BUSINESS_DAY} GROUP BY 1, 2, 3"""

BUSINESS_DAY_PANEL = f"""WITH {REPORTS},
days AS (
    SELECT co_prd, unnest(generate_series(min(dt_ref), max(dt_ref), INTERVAL 1 DAY))::DATE AS business_day
    FROM reports GROUP BY 1),
valued AS (SELECT * FROM reports WHERE vl_patrim_liq IS NOT NULL)
SELECT d.co_prd, business_day, r.seq IS NOT NULL AS reported, r.resg_dia, v.vl_patrim_liq AS net_assets,
       v.dt_ref AS assets_date
FROM days d LEFT JOIN reports r ON d.co_prd = r.co_prd AND business_day = r.dt_ref
ASOF LEFT JOIN valued v ON d.co_prd = v.co_prd AND business_day >= v.dt_ref
WHERE {_IS_BUSINESS_DAY}"""

MARKET_DAILY_REDEMPTIONS = f"""WITH {_POSITIVE_BASE_REPORTS}
SELECT dt_ref, count(*) AS funds, sum(resg_dia) AS total_resg, sum(resg_dia) / sum(base) AS market_ratio,
       quantile_cont(pc_resg, 0.5) AS median_ratio, quantile_cont(pc_resg, 0.95) AS p95_ratio
FROM weighable GROUP BY 1"""

ADMINISTRATOR_DAILY_REDEMPTIONS = f"""WITH {_POSITIVE_BASE_REPORTS}, {REGISTER},
entries AS (SELECT * FROM register QUALIFY seq = max(seq) OVER (PARTITION BY co_prd, snapshot_date))
SELECT admin, dt_ref, count(*) AS funds, sum(resg_dia) AS total_resg, sum(base) AS total_base,
       sum(resg_dia) / sum(base) AS weighted_ratio
FROM weighable w ASOF LEFT JOIN entries e ON w.co_prd = e.co_prd AND dt_ref >= snapshot_date GROUP BY 1, 2"""

REDEMPTION_ROLLUP = f"""WITH {REGISTER},
facts AS (
    SELECT co_prd, {month_of("dt_ref")} AS ref_month, classe, admin, resg_dia
    FROM stored_facts LEFT JOIN latest_entries USING (co_prd) WHERE dt_ref IS NOT NULL)
SELECT (3 - grouping(ref_month) - grouping(classe) - grouping(admin))::INTEGER AS depth, ref_month, classe,
       admin, count(*) AS fact_rows, count(DISTINCT co_prd) AS funds, sum(resg_dia) AS total_resg
FROM facts GROUP BY ROLLUP (ref_month, classe, admin) HAVING count(*) > 0"""

TOP_DAILY_REDEMPTIONS = f"""WITH {REPORTS}, {REGISTER}
SELECT dt_ref, row_number() OVER (PARTITION BY dt_ref ORDER BY pc_resg DESC, co_prd)::INTEGER AS place,
       co_prd, denom_social, resg_dia, pc_resg
FROM rated LEFT JOIN latest_entries USING (co_prd) WHERE finite_ratio > 0 QUALIFY place <= 10"""

PRODUCT_PEER_RANK = f"""WITH {REGISTER},
peers AS (
    SELECT co_prd, dt_ref, classe, max(pc_resg) AS pc_resg
    FROM stored_facts JOIN latest_entries USING (co_prd)
    WHERE dt_ref IS NOT NULL AND isfinite(pc_resg) AND classe IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (
    SELECT *, count(*) OVER same AS peer_count, rank() OVER (same ORDER BY pc_resg DESC) AS peer_rank,
           avg(pc_resg) OVER same AS peer_mean
    FROM peers WINDOW same AS (PARTITION BY classe, dt_ref))
SELECT * FROM ranked SEMI JOIN product_registry USING (co_prd)"""

MARKET_SENSITIVITY = f"""WITH {_POSITIVE_BASE_REPORTS},
market AS (SELECT dt_ref, sum(resg_dia) / sum(base) AS market_ratio FROM weighable GROUP BY 1)
SELECT co_prd, count(*) AS report_count, regr_slope(pc_resg, market_ratio) AS slope,
       regr_intercept(pc_resg, market_ratio) AS intercept
FROM weighable JOIN market USING (dt_ref)
GROUP BY 1 HAVING count(*) >= 20 AND min(market_ratio) < max(market_ratio)"""

LIQUIDITY_HORIZONS = f"""WITH {REPORTS}, {REGISTER},
calendar AS (
    SELECT business_day AS dt_ref, row_number() OVER (ORDER BY business_day) AS day_no
    FROM (SELECT unnest(generate_series(min(dt_ref), max(dt_ref), INTERVAL 1 DAY))::DATE AS business_day FROM reports)
    WHERE {_IS_BUSINESS_DAY}),
numbered AS (SELECT * FROM reports JOIN calendar USING (dt_ref)),
periods AS (
    SELECT s.co_prd, horizon, sum(d.resg_dia) / s.vl_patrim_liq AS share
    FROM (SELECT *, unnest([1, 5, 21, 63]) AS horizon FROM numbered WHERE vl_patrim_liq > 0) s
    JOIN numbered d ON d.co_prd = s.co_prd AND d.day_no BETWEEN s.day_no + 1 AND s.day_no + horizon
    GROUP BY s.co_prd, s.day_no, s.vl_patrim_liq, horizon HAVING count(d.resg_dia) = horizon)
SELECT classe, horizon, count(*) AS period_count, avg(share) AS mean_share,
       quantile_cont(share, 0.95) AS p95_share, quantile_cont(share, 0.99) AS p99_share
FROM periods LEFT JOIN latest_entries USING (co_prd) GROUP BY 1, 2"""
