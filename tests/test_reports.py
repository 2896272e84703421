"""Every report on one small set of captures made up for the tests, against values worked out by hand."""

import datetime as dt

import pytest

from gridlake.operators import composition
from gridlake.plans import jobs
from tests.test_html_grids import FOOT, SOURCES, page, row

CAPS = "capture_id long, source string, captured_at timestamp, received_at timestamp, html string"
D6, D7, D8 = (dt.date(2026, 1, day) for day in (6, 7, 8))


def at(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


def table(*cells):
    return page("".join(row(code, name, "ON", qty, part) for code, name, qty, part in cells) + FOOT)


A, B = ("AAAA3", "Alfa", "100", "60,0"), ("BBBB4", "Beta", "200", "40,0")
SECOND = table(("AAAA3", "Alfa", "150", "70,0"), ("AAAA4", "Alfa", "10", "30,0"))
CAPTURES = [
    (1, "X", at(6, 9), at(6, 9), table(A)),
    (2, "X", at(6, 9, 5), at(6, 9, 5), table(A, B)),
    (2, "X", at(6, 9, 5), at(6, 9, 5), table(A, B)),
    (3, "X", at(7, 9), at(7, 9), SECOND),
    (4, "X", at(8, 9), at(8, 9), "<html>maintenance</html>"),
    (5, "X", at(8, 8), at(8, 12), table(("AAAA3", "Alfa", "150", "70,0"), ("BBBB4", "Beta", "200", "-"))),
    (6, "Y", at(6, 9), at(6, 9), table(("AAAA3", "Alfa", "5", "100,0"))),
]

EXPECTED = {
    "row_counts": ("capture_id rows_seen rows_kept", [
        (1, 3, 1), (2, 4, 2), (3, 4, 2), (4, None, None), (5, 4, 2), (6, 3, 1)]),
    "typed_records": ("capture_id row_pos code name theoretical_qty weight_pct", [
        (1, 0, "AAAA3", "Alfa", 100.0, 60.0), (2, 0, "AAAA3", "Alfa", 100.0, 60.0),
        (2, 1, "BBBB4", "Beta", 200.0, 40.0), (3, 0, "AAAA3", "Alfa", 150.0, 70.0),
        (3, 1, "AAAA4", "Alfa", 10.0, 30.0), (5, 0, "AAAA3", "Alfa", 150.0, 70.0),
        (5, 1, "BBBB4", "Beta", 200.0, 0.0), (6, 0, "AAAA3", "Alfa", 5.0, 100.0)]),
    "header_layouts": ("source captures first_seen last_seen", [
        ("X", 4, at(6, 9), at(8, 8)), ("Y", 1, at(6, 9), at(6, 9))]),
    "latest_per_day": ("source snapshot_date winner_id good_captures all_captures", [
        ("X", D6, 2, 2, 2), ("X", D7, 3, 1, 1), ("X", D8, 5, 1, 2), ("Y", D6, 6, 1, 1)]),
    "dated_keys": ("capture_id source snapshot_date", [
        (1, "X", D6), (2, "X", D6), (3, "X", D7), (4, "X", D8), (5, "X", D8), (6, "Y", D6)]),
    "error_rates_daily": ("source snapshot_date captures good no_table", [
        ("X", D6, 2, 2, 0), ("X", D7, 1, 1, 0), ("X", D8, 2, 1, 1), ("Y", D6, 1, 1, 0)]),
    "intraday_versions": ("source snapshot_date good_captures versions switches last_switch_at", [
        ("X", D6, 2, 2, 1, at(6, 9, 5)), ("X", D7, 1, 1, 0, None), ("X", D8, 1, 1, 0, None),
        ("Y", D6, 1, 1, 0, None)]),
    "capture_gaps": ("capture_id prev_capture_id gap_s", [(3, 2, 86100.0), (5, 3, 82800.0)]),
    "schema_drift": ("source capture_id", []),
    "ingest_status": ("capture_id status_code error_code is_winner", [
        (1, 200, None, False), (2, 200, None, True), (3, 200, None, True), (4, 500, "no_table", False),
        (5, 200, None, True), (6, 200, None, True)]),
    "ingest_report": ("source deliveries captures rejected rows_seen rows_kept days_stored rows_stored", [
        ("X", 6, 5, 1, 15, 7, 3, 6), ("Y", 1, 1, 0, 3, 1, 1, 1)]),
    "snapshot_history": ("capture_id row_pos version is_latest", [
        (1, 0, 1, False), (2, 0, 2, True), (2, 1, 2, True), (3, 0, 1, True), (3, 1, 1, True),
        (5, 0, 1, True), (5, 1, 1, True), (6, 0, 1, True)]),
    "json_grid_dump": ("capture_id source snapshot_date", [
        (1, "X", D6), (2, "X", D6), (3, "X", D7), (5, "X", D8), (6, "Y", D6)]),
    "share_type_summary": ("source snapshot_date share_type holdings total_qty", [
        ("X", D6, "ON", 2, 300.0), ("X", D7, "ON", 2, 160.0), ("X", D8, "ON", 2, 350.0),
        ("Y", D6, "ON", 1, 5.0)]),
    "daily_weight_totals": ("source snapshot_date holdings weight_sum zero_weight_rows", [
        ("X", D6, 2, 100.0, 0), ("X", D7, 2, 100.0, 0), ("X", D8, 2, 70.0, 1), ("Y", D6, 1, 100.0, 0)]),
    "membership_changes": ("snapshot_date code change prev_date", [
        (D7, "AAAA4", "added", D6), (D7, "BBBB4", "removed", D6),
        (D8, "AAAA4", "removed", D7), (D8, "BBBB4", "added", D7)]),
    "weight_changes": ("snapshot_date code weight_pct prev_weight_pct delta", [
        (D7, "AAAA3", 70.0, 60.0, 10.0), (D8, "AAAA3", 70.0, 70.0, 0.0)]),
    "weight_drift_by_issuer": (
        "source snapshot_date group_code n_codes weight_sum prev_date prev_weight_sum delta", [
            ("X", D6, "AAAA3", 1, 60.0, None, None, None), ("X", D6, "BBBB4", 1, 40.0, None, None, None),
            ("X", D7, "AAAA3", 2, 100.0, D6, 60.0, 40.0), ("X", D8, "AAAA3", 1, 70.0, D7, 100.0, -30.0),
            ("X", D8, "BBBB4", 1, 0.0, D7, None, None), ("Y", D6, "AAAA3", 1, 100.0, None, None, None)]),
    "composition_periods": ("source code first_capture_id valid_from valid_to captures", [
        ("X", "AAAA3", 1, at(6, 9), at(7, 9), 2), ("X", "AAAA3", 3, at(7, 9), None, 2),
        ("X", "AAAA4", 3, at(7, 9), at(8, 8), 1), ("X", "BBBB4", 2, at(6, 9, 5), at(7, 9), 1),
        ("X", "BBBB4", 5, at(8, 8), None, 1), ("Y", "AAAA3", 6, at(6, 9), None, 1)]),
    "qty_rebalances": ("snapshot_date code qty prev_qty ratio", [(D7, "AAAA3", 150.0, 100.0, 1.5)]),
    "top_weights": ("source snapshot_date rank code", [
        ("X", D6, 1, "AAAA3"), ("X", D6, 2, "BBBB4"), ("X", D7, 1, "AAAA3"), ("X", D7, 2, "AAAA4"),
        ("X", D8, 1, "AAAA3"), ("X", D8, 2, "BBBB4"), ("Y", D6, 1, "AAAA3")]),
    "concentration": ("source snapshot_date holdings top5_share", [
        ("X", D6, 2, 1.0), ("X", D7, 2, 1.0), ("X", D8, 2, 1.0), ("Y", D6, 1, 1.0)]),
    "membership_spells": ("source code spell_start spell_end days is_open", [
        ("X", "AAAA3", D6, D8, 3, True), ("X", "AAAA4", D7, D7, 1, False), ("X", "BBBB4", D6, D6, 1, False),
        ("X", "BBBB4", D8, D8, 1, True), ("Y", "AAAA3", D6, D6, 1, True)]),
    "cross_index_membership": ("snapshot_date code n_sources weight_sum", [
        (D6, "AAAA3", 2, 160.0), (D6, "BBBB4", 1, 40.0), (D7, "AAAA3", 1, 70.0), (D7, "AAAA4", 1, 30.0),
        (D8, "AAAA3", 1, 70.0), (D8, "BBBB4", 1, 0.0)]),
    "issuer_classes": ("source snapshot_date root n_classes weight_sum", [
        ("X", D6, "AAAA", 1, 60.0), ("X", D6, "BBBB", 1, 40.0), ("X", D7, "AAAA", 2, 100.0),
        ("X", D8, "AAAA", 1, 70.0), ("X", D8, "BBBB", 1, 0.0), ("Y", D6, "AAAA", 1, 100.0)]),
    "current_composition": ("source snapshot_date code", [
        ("X", D8, "AAAA3"), ("X", D8, "BBBB4"), ("Y", D6, "AAAA3")]),
    "ticker_dimension_scd2": ("code valid_from valid_to is_current", [
        ("AAAA3", D6, None, True), ("AAAA4", D7, None, True), ("BBBB4", D6, None, True)]),
    "replayed_captures": ("capture_id", [(2,)]),
    "approx_distinct_tickers": ("source approx_codes", [("X", 3.0), ("Y", 1.0)]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reports"))
    spark.createDataFrame(CAPTURES, CAPS).write.parquet(f"{root}/captures.parquet")
    texts = ["Código", "Ação", "Tipo"]
    spark.createDataFrame([(s, "u", "n", "UTC", 2, None, texts, s.lower()) for s in "XY"],
                          SOURCES).write.parquet(f"{root}/page_sources.parquet")
    return root


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    columns, rows = EXPECTED[name]
    found = getattr(jobs, name)(spark, folder).select(*columns.split()).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(rows, key=repr)


def test_backfill_returns_only_the_chosen_days(spark, folder):
    rows = jobs.backfill_days(spark, folder, "2026-01-07", "2026-01-07").collect()
    assert sorted((r.capture_id, r.code) for r in rows) == [(3, "AAAA3"), (3, "AAAA4")]


def test_weight_changes_split_into_price_and_share_effects(spark):
    # A doubles both its price and its share count; C has no share count on the second day.
    rows = [("X", D6, 0, "A", 50.0, 10.0), ("X", D6, 1, "B", 50.0, 10.0), ("X", D6, 2, "C", 1.0, 1.0),
            ("X", D7, 0, "A", 80.0, 20.0), ("X", D7, 1, "B", 20.0, 10.0), ("X", D7, 2, "C", 1.0, 0.0)]
    snaps = spark.createDataFrame(rows, "source string, snapshot_date date, row_pos int, code string, "
                                        "weight_pct double, theoretical_qty double")
    found = {r.code: (r.held_weight, r.price_effect, r.share_effect)
             for r in composition.weight_attribution(snaps).collect()}
    assert found.keys() == {"A", "B"}
    assert found["A"] == pytest.approx((200 / 3, 50 / 3, 40 / 3))
    assert found["B"] == pytest.approx((100 / 3, -50 / 3, -40 / 3))
