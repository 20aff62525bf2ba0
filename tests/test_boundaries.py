"""Boundary tests for each check and analysis, using a few synthetic rows and hand-calculated results.

Day 1 is Monday, 1 January 2024. Fund keys are sequential numbers zero-padded to 14 digits.
"""

import datetime
import math

import pytest

from fundflow.queries.catalog import find_queries
from fundflow.register.snapshots import ACTIVE_STATUS
from fundflow.schemas import TABLE_SCHEMAS
from tests.compare import assert_rows_equal
from tests.datasets import write_dataset

A, B, C, D = (str(number).zfill(14) for number in (1, 2, 3, 4))
REPORT_FILE_NAME = "inf_diario_fi_202401.csv"
MAIN = "http://data.example.com/daily/"
MIRROR = "http://mirror.example.org/daily/"
ROW_ID_COLUMNS = ("seq", "file_id", "product_id")


def day(day_number):
    return (
        datetime.date(2023, 12, 31) + datetime.timedelta(day_number)
        if isinstance(day_number, int)
        else day_number
    )


def at(day_number, seconds=0):
    return datetime.datetime(2023, 12, 31) + datetime.timedelta(day_number, seconds)


def line(
    fund, date, assets=100.0, out=0.0, inflow=0.0, price=1.0, file=REPORT_FILE_NAME
):
    return (
        file,
        fund,
        None if date is None else str(day(date)),
        price,
        assets,
        inflow,
        out,
        1,
    )


def captured(capture_day, *values):
    return at(capture_day), *line(*values)


def make_fact_row(fund, date, ratio=None, assets=100.0, out=1.0):
    return fund, day(date), None, None, assets, None, out, None, ratio


def make_register_row(
    fund, snapshot=31, name=None, status=ACTIVE_STATUS, admin="X", kind=None
):
    return (
        f"register_{snapshot:02d}.csv",
        day(snapshot),
        fund,
        name,
        status,
        admin,
        kind,
        None,
    )


@pytest.fixture
def check(spark, tmp_path):
    """Provide a factory that writes tables, with row IDs from 1, and returns a function to assert query results."""

    def set_up_tables(**tables):
        for name, rows in tables.items():
            if TABLE_SCHEMAS[name].names[0] in ROW_ID_COLUMNS:
                tables[name] = [(row_id, *row) for row_id, row in enumerate(rows, 1)]
        data_dir = write_dataset(tmp_path, tables)
        return lambda query, *rows, **options: assert_rows_equal(
            find_queries()[query](spark, data_dir, **options), rows
        )

    return set_up_tables


class TestFunds:
    def test_null_closing_assets_and_thirty_day_window_boundary(self, check):
        lines = [
            line(A, 1, 100, 8),
            line(A, 30, 200, 10),
            line(A, 31, None, 60),
            line(A, 32, 5, None),
        ]
        expect = check(daily_reports=lines)
        expect(
            "monthly_fund_summary",
            (A, 202401, 3, 78, None, 0.2, 0.3),
            (A, 202402, 1, None, 5, None, None),
        )
        expect(
            "rolling_redemptions",
            (A, day(1), 1, 8, None, None),
            (A, day(30), 2, 18, 0.1, 0.1),
            (A, day(31), 2, 70, 0.2, 0.3),
            (A, day(32), 3, 70, 0.2, 0.3),
        )

    def test_spike_requires_ratio_above_threshold_and_nonzero_variance(self, check):
        ratios = {
            A: [0, 0, 1, 2, 4],
            B: [0, 0, 1, 2, 4.5],
            C: [0, 1, 1, 1, 9],
            D: [0, 0, 1, 99],
        }
        lines = [
            line(fund, n, 1, outflow)
            for fund in ratios
            for n, outflow in enumerate(ratios[fund], 1)
        ]
        expect = check(daily_reports=lines)
        expect(
            "redemption_spikes", (B, day(5), 4.5, 1.0, 1.0), history=3, least_history=3
        )

    def test_streak_ends_on_zero_or_null_net_flow_but_not_on_date_gap(self, check):
        inflows = {1: 1, 2: 1, 9: 4, 10: 5, 11: 0, 12: 0, 13: None, 14: 0, 15: 0, 16: 0}
        expect = check(
            daily_reports=[line(A, n, 100, 5, inflow) for n, inflow in inflows.items()]
        )
        expect(
            "outflow_streaks",
            (A, day(1), day(9), 3, 9, False),
            (A, day(14), day(16), 3, 15, True),
        )

    def test_drawdown_breaks_peak_and_trough_ties_by_earliest_date(self, check):
        reports = [
            line(A, n, assets, n)
            for n, assets in enumerate([50, 100, 100, 0, 25, 200, 50], 1)
        ]
        expect = check(
            daily_reports=[*reports, line(B, 1, -1), line(B, 2, 5), line(B, 3, 6)]
        )
        expect(
            "net_asset_drawdown",
            (A, 0.75, day(2), day(5), 8),
            (B, 0, day(2), day(2), 0),
        )

    def test_first_ratio_in_history_uses_earlier_report(self, check):
        products = [("1", "p"), (A, "q"), (None, "r"), (B, "s")]
        expect = check(
            daily_reports=[line(A, 1, 0), line(A, 2, 7, 3)], product_registry=products
        )
        expect(
            "product_histories",
            *((product_id, 1, A, day(2), 7, 3, math.inf) for product_id in (1, 2)),
            reports=1,
        )

    def test_clipping_requires_five_positive_ratios(self, check):
        ratios = {
            A: [0.5] * 20 + [9.0],
            B: [1.0, 1.0, 3.0, 5.0, 5.0],
            C: [1.0] * 4 + [0.0, math.inf],
        }
        expect = check(
            stored_facts=[
                make_fact_row(fund, None, ratio)
                for fund in ratios
                for ratio in ratios[fund]
            ]
        )
        expect("clipped_ratio_limits", (A, 21, 20, 1, 0.5, 0.5), (B, 5, 5, 0, 3.0, 9.0))


class TestCalendar:
    def test_gaps_bounded_by_holidays_or_spanning_centuries(self, check):
        reports = [
            line(A, 4),
            line(A, 9),
            line(B, 4),
            line(B, 14),
            line(C, "1624-01-01"),
            line(C, 1),
        ]
        expect = check(
            daily_reports=reports, bank_holidays=[(day(n),) for n in (5, 6, 8, 12)]
        )
        # Four hundred years are exactly 20,871 weeks.
        first_report_date = datetime.date(1624, 1, 1)
        expect(
            "reporting_gaps",
            (B, day(14), day(4), 3, day(9), day(11)),
            (
                C,
                day(1),
                first_report_date,
                20_871 * 5 - 1,
                first_report_date.replace(day=2),
                day(-2),
            ),
        )

    def test_forward_fills_weekend_assets_but_not_redemptions(self, check):
        lines = [line(A, 5, None, 1), line(A, 6, 0, 2), line(A, 10, None, 3)]
        expect = check(daily_reports=lines, bank_holidays=[(day(8),)])
        expect(
            "business_day_panel",
            (A, day(5), True, 1, None, None),
            (A, day(9), False, None, 0, day(6)),
            (A, day(10), True, 3, 0, day(6)),
        )

    def test_horizon_spans_holidays_but_not_missing_reports(self, check):
        reports = [
            line(A, 4),
            line(A, 5, 50, 10),
            line(A, 6, 1, 99),
            line(A, 9, 10, 15),
            line(A, 11, 10, 1),
        ]
        expect = check(daily_reports=reports, bank_holidays=[(day(8),)])
        expect(
            "liquidity_horizons",
            (None, 1, 2, 0.2, 0.29, 0.298),
            (None, 2, 1, 0.25, 0.25, 0.25),
            horizons=(1, 2, 3),
        )


class TestMarket:
    def test_weights_quantiles_ties_and_same_day_administrator_change(self, check):
        reports = [
            line(fund, 1, assets)
            for fund, assets in ((A, 100), (B, 200), (C, 700), (D, 0))
        ]
        reports += [
            line(fund, 2, 1, outflow)
            for fund, outflow in ((A, 50), (B, 100), (C, 0), (D, 9))
        ]
        register = [
            make_register_row(A, 1, admin="X"),
            make_register_row(A, 2, admin="Y"),
            make_register_row(A, 3, "newest", admin="Z"),
            make_register_row(B, 3),
        ]
        expect = check(daily_reports=reports, fund_register=register)
        expect("market_daily_redemptions", (day(2), 3, 150, 0.15, 0.5, 0.5))
        expect(
            "administrator_daily_redemptions",
            ("Y", day(2), 1, 50, 100, 0.5),
            (None, day(2), 2, 100, 900, 1 / 9),
        )
        expect(
            "top_daily_redemptions",
            (day(2), 1, A, "newest", 50, 0.5),
            (day(2), 2, B, None, 100, 0.5),
        )

    def test_rollup_distinguishes_subtotal_from_null_class(self, check):
        fact_rows = [
            make_fact_row(A, 1),
            make_fact_row(A, 1),
            make_fact_row(None, 2, out=None),
            make_fact_row(B, None),
        ]
        check(stored_facts=fact_rows, fund_register=[make_register_row("1", kind="K")])(
            "redemption_rollup",
            (3, 202401, "K", "X", 2, 1, 2),
            (3, 202401, None, None, 1, 0, None),
            (2, 202401, "K", None, 2, 1, 2),
            (2, 202401, None, None, 1, 0, None),
            (1, 202401, None, None, 3, 1, 2),
            (0, None, None, None, 3, 1, 2),
        )

    def test_tied_peers_share_a_rank(self, check):
        fact_rows = [
            make_fact_row(A, 1, 0.1),
            make_fact_row(A, 1, 0.5),
            make_fact_row(B, 1, 0.5),
            make_fact_row(C, 1, 0.2),
            make_fact_row(D, 1, math.inf),
        ]
        register = [make_register_row(fund, kind="K") for fund in (A, B, C, D)]
        products = [(fund, "p") for fund in (A, A, C, D)]
        expect = check(
            stored_facts=fact_rows, fund_register=register, product_registry=products
        )
        expect(
            "product_peer_rank",
            (A, day(1), "K", 0.5, 3, 1, 0.4),
            (C, day(1), "K", 0.2, 3, 3, 0.4),
        )

    def test_sensitivity_is_two_for_sole_redeeming_fund_with_half_of_market_assets(
        self, check
    ):
        expect = check(
            daily_reports=[
                line(fund, n, 1, n * (fund == A)) for fund in (A, B) for n in (1, 2, 4)
            ]
        )
        expect(
            "market_sensitivity", (A, 2, 2.0, 0.0), (B, 2, 0.0, 0.0), least_reports=2
        )
        expect("market_sensitivity", least_reports=3)


class TestMonitoring:
    def test_gap_of_exactly_one_and_a_half_intervals_counts_as_missed_run(self, check):
        runs = [at(1, seconds) for seconds in (0, 35_999.5, 71_999.5, 131_999.5)]
        expect = check(
            file_manifest=[("f/a.csv", at(1), run) for run in runs]
            + [("f/a.txt", at(1), at(1, 50_000))]
        )
        expect(
            "missed_captures",
            ("f/", *runs[1:3], 36_000, 1),
            ("f/", *runs[2:], 60_000, 2),
        )

    def test_detects_added_removed_and_modified_files(self, check):
        entries = [("a", 1, 10), ("b", 1, 10), ("a", 1, 11), ("a", 2, 11), ("c", 3, 11)]
        manifest = [
            (f"f/{name}.csv", at(modified), at(run)) for name, modified, run in entries
        ]
        expect = check(
            file_manifest=manifest,
            landed_files=[(name, at(1)) for name in ("A.csv", "b.csv", "c.csv")],
        )
        expect("files_not_landed", ("f/a.csv", "a.csv", at(2), at(10)))
        expect(
            "listing_changes",
            ("f/a.csv", at(11), "modified", at(1), at(2)),
            ("f/b.csv", at(11), "removed", at(1), None),
            ("f/c.csv", at(11), "added", None, at(3)),
        )

    def test_refresh_window_excludes_january_from_march_third(self, check):
        entries = [("f", 1, 40), ("f", 2, 62), ("f", 3, 63), ("g", 1, 90)]
        expect = check(
            file_manifest=[
                (f"{folder}/{REPORT_FILE_NAME}", at(modified), at(run))
                for folder, modified, run in entries
            ]
        )
        expect("months_to_backfill", (f"f/{REPORT_FILE_NAME}", 202401, 1, at(3)))

    def test_mirror_lag_handles_skipped_early_and_unreplicated_versions(self, check):
        manifest = [
            (f"{MAIN}a.csv", at(version), at(10 + version)) for version in range(5)
        ]
        mirror_entries = [(0, at(11)), (2, at(12, -0.5)), (0, at(13))]
        manifest += [
            (f"{MIRROR}a.csv", at(version), run) for version, run in mirror_entries
        ]
        check(mirror_manifest=manifest)(
            "mirror_lag",
            (MIRROR, "a.csv", at(1), at(11), at(12, -0.5), 86_399),
            (MIRROR, "a.csv", at(2), at(12), at(12, -0.5), -1),
            (MIRROR, "a.csv", at(3), at(13), None, None),
        )

    def test_tracks_changed_withdrawn_and_restored_report(self, check):
        lines = [
            captured(10, A, 5, 1, None),
            captured(10, A, -40),
            captured(11, A, 5, 2, None),
        ]
        lines += [captured(12, None, 5), captured(13, A, 5, 1, None)]
        expect = check(captured_reports=lines)
        expect(
            "report_corrections",
            (at(11), A, day(5), "changed", 1, 2, None, None),
            (at(12), A, day(5), "withdrawn", 2, None, None, None),
            (at(13), A, day(5), "added", None, 1, None, None),
        )
        expect(
            "report_versions",
            (A, day(-40), 1, at(10), None, 100, 0),
            (A, day(5), 1, at(10), at(11), 1, None),
            (A, day(5), 2, at(11), at(13), 2, None),
            (A, day(5), 3, at(13), None, 1, None),
        )
        as_of_rows = [
            (A, day(-40), at(10), 100, 0, None),
            (A, day(5), at(11), 2, None, None),
        ]
        expect("reports_as_known_at", *as_of_rows, moment=str(at(11)))

    def test_report_is_late_if_dated_at_least_two_days_before_previous_capture(
        self, check
    ):
        expect = check(
            captured_reports=[
                captured(10, A, 1),
                *(captured(12, A, date) for date in (1, 8, 9, 13)),
            ]
        )
        expect("publication_delay", (A, 3, 1, 2.0, 4))


class TestRegister:
    def test_join_keys_are_null_safe_and_not_padded(self, check):
        register = [
            make_register_row("1", name="a"),
            make_register_row(None, name="b"),
            make_register_row("02", name="z"),
            make_register_row("02", name="Z"),
        ]
        register += [
            make_register_row("3", status="x"),
            make_register_row("4", 1),
            make_register_row("5"),
            make_register_row("5"),
        ]
        products = [
            ("1", "p"),
            ("1", "q"),
            (None, "r"),
            ("2", "s"),
            ("3", "t"),
            ("4", "u"),
        ]
        expect = check(fund_register=register, product_registry=products)
        pairs = [
            (1, 1, "1", "a", "X", "p"),
            (1, 2, "1", "a", "X", "q"),
            (2, 3, None, "b", "X", "r"),
        ]
        expect("register_product_matches", *pairs)
        expect("register_product_coverage", ("X", 6, 4, 1, 7, 1 / 3))
        expect(
            "alert_digest",
            ("X", 2, "2 fundo(s) não cadastrado(s) na rotina diária", "02 Z\n02 z"),
        )
        expect(
            "stale_products",
            (3, None, "r", "no_key"),
            (4, "2", "s", "unknown"),
            (5, "3", "t", "inactive"),
            (6, "4", "u", "unknown"),
        )

    def test_fuzzy_matches_at_edit_distance_and_word_similarity_thresholds(self, check):
        register = [
            make_register_row("1234", name="Ação b c d"),
            make_register_row("1239", status="x"),
        ]
        products = [("234", "D, C, B, ACAO, e"), ("12344", "acao b c"), ("1x34", None)]
        products += [("2134", "*"), ("1239", "acao b c d")]
        expect = check(fund_register=register, product_registry=products)
        expect(
            "product_key_suggestions",
            ("1234", 1, "234"),
            ("1234", 2, "12344"),
            ("1234", 3, "1x34"),
        )
        expect("product_name_matches", (1, 1, "1234", 0.8))

    def test_flags_fund_after_exactly_thirty_days_without_reports(self, check):
        reports = [
            line(A, 1, 5, 2),
            line(A, 32, None, 3),
            line(B, 2),
            line(C, 31),
            line(D, 2),
        ]
        register = [
            make_register_row(A),
            make_register_row(A, admin="Y"),
            make_register_row(B),
            make_register_row(C, status="x"),
        ]
        expect = check(
            daily_reports=reports,
            fund_register=register,
            product_registry=[("1", "p"), (B, "q")],
        )
        mismatches = [
            (A, "silent", day(1)),
            (C, "not_active", day(31)),
            (D, "not_listed", day(2)),
        ]
        expect("register_report_mismatches", *mismatches)
        expect("unregistered_fund_assets", (A, "Y", 2, day(32), None, 5))

    def test_absence_closes_validity_interval_and_shared_names_link_funds(self, check):
        register = [
            make_register_row(A, 1, "n"),
            make_register_row(B, 1, "m"),
            make_register_row(B, 2, "n"),
            make_register_row(A, 3, "n"),
            make_register_row(B, 3, "n"),
        ]
        register += [
            make_register_row(C, 3, "m"),
            make_register_row(C, 3, "m"),
            make_register_row(D, 1, "N"),
        ]
        expect = check(fund_register=register)
        intervals = [
            (A, 1, 2, "n"),
            (A, 3, None, "n"),
            (B, 1, 2, "m"),
            (B, 2, None, "n"),
            (C, 3, None, "m"),
            (D, 1, 2, "N"),
        ]
        history = [
            (fund, day(start), day(end), name, ACTIVE_STATUS, "X")
            for fund, start, end, name in intervals
        ]
        expect("register_history", *history)
        expect(
            "register_snapshot_difference",
            (4, "register_03.csv", A, "n", ACTIVE_STATUS, "X", None, None),
        )
        expect("fund_identity_groups", (A, A, 3), (B, A, 3), (C, A, 3), (D, D, 1))


class TestQuality:
    def test_empty_files_and_schema_drift(self, check):
        contents = [
            b"A;B;C\r\n1;1.5;NA\r\n\r\n-2;3\r\n;;;;\r\n",
            b"",
            b"B;A;D\n1,5;\xe9; 7",
        ]
        expect = check(
            report_files=[("f", REPORT_FILE_NAME, content) for content in contents]
            + [("f", REPORT_FILE_NAME.upper(), b"X")]
        )
        expect(
            "report_file_inventory",
            (1, REPORT_FILE_NAME, True, 2024, 1, 31, 3, True),
            (2, REPORT_FILE_NAME, True, 2024, 1, 0, 0, True),
            (3, REPORT_FILE_NAME, True, 2024, 1, 14, 1, False),
            (4, REPORT_FILE_NAME.upper(), False, None, None, 1, 0, True),
        )
        expect("header_drift", (3, 1, "D", "C", True, False))
        expect(
            "infer_column_types",
            (1, 1, "A", 2, 0, "integer"),
            (1, 2, "B", 2, 0, "decimal"),
            (1, 3, "C", 0, 2, "empty"),
            *(
                (3, position, column_name, 1, 0, "text")
                for position, column_name in enumerate("BAD", 1)
            ),
        )

    def test_each_rejection_reason(self, check):
        lines = [
            line(None, None),
            line(A, "2024-02-30"),
            line(None, 0),
            line(A, "2024-1-1", 7, file="other.csv"),
        ]
        lines += [line("1", 1, None), line(A, 2, 0), line(A, 3, 0), line(A, 4, 1, -5)]
        expect = check(daily_reports=lines)
        reasons = "missing_date bad_date missing_fund superseded first_report missing_amount zero_over_zero".split()
        rejected = [
            (n, row[0], row[1] and A, row[2], reason)
            for n, (row, reason) in enumerate(zip(lines, reasons), 1)
        ]
        expect("rejected_reports", *rejected)
        expect(
            "stage_counts",
            ("read", 8, day(0), day(4)),
            ("dated", 6, day(0), day(4)),
            ("deduplicated", 5, day(0), day(4)),
            ("with_ratio", 1, day(4), day(4)),
        )
        files = [
            (REPORT_FILE_NAME, 7, 1, 1, 1, 2, "2024-02-30", False),
            ("other.csv", 1, 0, 0, 1, None, None, True),
        ]
        expect("backfill_date_check", *files)
        expect("repeated_reports", (A, day(1), 2, 2, 2, 4, 5, 7, None))
        order = [
            (4, A, 1),
            (5, A, 1),
            (6, A, 2),
            (7, A, 3),
            (8, A, 4),
            (2, A, None),
            (3, None, 0),
            (1, None, None),
        ]
        expect(
            "sorted_reports",
            *(
                (seq, rank, fund, day(date))
                for rank, (seq, fund, date) in enumerate(order, 1)
            ),
        )

    def test_tied_tax_id_spellings_and_frequency_at_threshold(self, check):
        expect = check(
            daily_reports=[
                line(fund, 1) for fund in ("1", "0.1", "01", "2 ", B, B, None)
            ]
        )
        expect(
            "tax_id_spellings",
            (A, True, 3, 2, 3, "0.1"),
            ("2 ".zfill(14), False, 1, 1, 1, "2 "),
        )
        expect("frequent_tax_ids", (A, 3, 6), share=0.5)

    def test_load_rules_differ_on_out_of_order_and_duplicate_reports(self, check):
        expect = check(
            daily_reports=[
                line(A, 2, 50, 10),
                line(A, 1, 100, 5),
                line(A, 3, 1, 1),
                line(A, 3, 1, 20),
            ]
        )
        expect(
            "load_rule_comparison",
            (1, True, 0.1, True, None, True, None),
            (2, False, None, True, 0.1, True, 0.1),
            (3, False, None, False, None, False, None),
            (4, True, 0.4, False, None, True, 0.2),
        )
        expect(
            "out_of_order_reports",
            (A, day(1), None, day(2), None, 50),
            (A, day(2), day(1), None, 100, None),
            (A, day(3), day(2), day(1), 50, 100),
        )

    def test_misdated_reports_cause_data_loss_on_and_after_cutoff(self, check):
        lines = [
            line(A, -9, out=30),
            line(A, -5),
            line(A, 0),
            line(A, 1),
            line(A, None),
        ]
        fact_rows = [
            make_fact_row(A, -20, assets=10),
            make_fact_row(A, -20, assets=60),
            make_fact_row(A, -9),
            make_fact_row(A, -5),
            make_fact_row(B, -6),
            make_fact_row(B, -5),
        ]
        fact_rows += [make_fact_row(None, 0), make_fact_row(B, None)]
        expect = check(
            daily_reports=lines,
            stored_facts=fact_rows,
            landed_files=[(REPORT_FILE_NAME, at(1))],
        )
        expect(
            "incremental_load_losses",
            (B, day(-5), 100, 1, day(-5)),
            (None, day(0), 100, 1, day(-5)),
        )
        expect("cutoff_outliers", (day(-5), 2, A, 3), (day(0), 3, A, 1))
        expect(
            "backfill_rerun_duplicates",
            (1, A, day(-9)),
            (2, A, day(-5)),
            (3, A, day(0)),
            (5, A, None),
        )
        expect("boundary_ratios", (A, day(-9), 30, day(-20), 60, 0.5))
        unmatched_keys = [
            (A, -20),
            (A, 0),
            (A, 1),
            (B, -6),
            (B, -5),
            (B, None),
            (None, 0),
        ]
        expect(
            "symmetric_difference",
            *((fund, day(date)) for fund, date in unmatched_keys),
        )

    def test_differences_within_tolerance_are_not_flagged(self, check):
        ratios = [9.0, 0.01 * (1 + 5e-10), 0.01 * (1 + 2e-9), math.inf]
        lines = [
            line(A, 1, 100),
            line(A, 2, 200, 6, 5, 2),
            line(A, 3, 202.5, price=2),
            line(A, 4, 1, price=None),
        ]
        expect = check(
            stored_facts=[
                make_fact_row(A, n, ratio) for n, ratio in enumerate(ratios, 1)
            ],
            daily_reports=lines,
        )
        expect("stored_ratio_audit", (A, day(3), day(2), ratios[2], 0.01))
        expect("net_asset_breaks", (A, day(3), day(2), 202.5, 200.0))
