"""Jobs over all captures against plain Python on the given pages."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridlake.functions.numbers import parse_number
from gridlake.operators import grids as G
from gridlake.operators.periods import VALUES
from gridlake.operators.records import RECORD_COLUMNS
from gridlake.plans import jobs
from gridlake.session import cut_lineage
from gridlake.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def grids(spark, folder):
    """Every distinct capture with its grid."""
    return cut_lineage(G.distinct_captures(jobs._grids(spark, folder)))


@pytest.fixture(scope="module")
def good(grids):
    return [r for r in grids.collect() if r.error is None]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_store_as_known_at_any_moment(spark, folder, good):
    shown = defaultdict(dict)
    for r in sorted(jobs.typed_records(spark, folder).collect(), key=lambda r: r.row_pos):
        if r.code is not None:
            shown[r.capture_id].setdefault(r.code, tuple(r[v] for v in VALUES))
    days = defaultdict(list)
    for r in good:
        days[r.source, r.snapshot_date].append((r.received_at, r.captured_at, r.capture_id))
    expected = []
    for day, landed in days.items():
        moments, spans = sorted({x[0] for x in landed}), {}
        for moment in moments:
            held = shown[max((at, i) for received, at, i in landed if received <= moment)[1]]
            for code in set(spans) | set(held):
                if code in spans and held.get(code) != spans[code][1]:
                    expected.append((*day, code, spans[code][0], moment, *spans.pop(code)[1]))
                if code in held and code not in spans:
                    spans[code] = moment, held[code]
        expected += [(*day, code, start, None, *held) for code, (start, held) in spans.items()]
    assert rows(jobs.snapshot_as_known(spark, folder)) == sorted(expected, key=repr)


def test_renamed_headers_are_known_by_their_values(spark, folder, good):
    known, values, together = {h for _, h, _ in RECORD_COLUMNS}, defaultdict(set), defaultdict(set)
    for r in good:
        for at, header in enumerate(r.headers):
            values[r.source, header] |= set()
            together[r.source, header] |= set(r.headers)
            if header not in r.headers[at + 1:]:
                values[r.source, header] |= {cells[at] for cells in r.rows} - {""}
    expected = []
    for (source, header), mine in values.items():
        if header not in known:
            shared = [(-len(mine & values[source, k]), k) for k in known - together[source, header]
                      if (source, k) in values and mine & values[source, k]]
            n, best = min(shared, default=(0, None))
            expected.append((source, header, best, len(mine), -n, -n / len(mine) if mine else None))
    found = jobs.header_matches(spark, folder)
    assert expected and rows(found) == sorted(expected, key=repr)


def test_summary_rows_are_known_by_their_sums(spark, folder):
    sizes = {r.source: r.footer_rows for r in tables.read_page_sources(spark, folder).collect()}
    numbers = jobs.extract_grids(spark, folder).filter("has_table and not has_nested").withColumn(
        "rows", F.transform("rows", lambda cells: F.transform(cells, lambda x: parse_number(x)))).collect()
    expected = []
    for r in numbers:
        found, width = None, max((len(cells) for cells in r.rows), default=0)
        for at in range(2, len(r.rows)):
            sums = [sum(cells[c] for cells in r.rows[:at] if c < len(cells)) for c in range(width)]
            if any(0 < x < math.inf and any(math.isclose(x, s, rel_tol=1e-9) for s in sums) for x in r.rows[at]):
                found = at
        size = None if found is None else len(r.rows) - found
        expected.append((r.capture_id, r.source, found, size, sizes[r.source],
                         None if size is None else size == sizes[r.source]))
    result = rows(jobs.footer_detection(spark, folder))
    assert result == sorted(expected, key=repr) and any(r[2] for r in result)


def test_calendar_weighs_changes_of_all_sources(spark, folder, good):
    shown = defaultdict(list)
    for r in sorted(good, key=lambda r: (r.captured_at, r.capture_id)):
        shown[r.source].append((r.snapshot_date, (r.headers, r.rows)))
    dates = [date for pages in shown.values() for date, _ in pages]
    expected, date = [], min(dates)
    while date <= max(dates):
        changed = unchanged = 0
        for pages in shown.values():
            within = [content for d, content in pages if d == date]
            before, after = ([c for d, c in pages if d < date], [c for d, c in pages if d > date])
            differs = any(content != within[0] for content in within)
            changed += differs
            unchanged += not differs and bool(before and after) and before[-1] == after[0]
        expected.append((date, changed, unchanged, None if changed == unchanged else changed > unchanged))
        date += dt.timedelta(days=1)
    assert rows(jobs.trading_calendar(spark, folder)) == sorted(expected, key=repr)


def test_tables_stand_under_their_trading_day(spark, folder, good):
    open_on = {r.calendar_date: r.is_trading_day for r in jobs.trading_calendar(spark, folder).collect()}
    pages = defaultdict(list)
    for r in sorted(good, key=lambda r: (r.captured_at, r.capture_id)):
        pages[r.source].append(r)
    expected = []
    for source, shown in pages.items():
        def other_table(page):
            return any((r.headers, r.rows) != (page.headers, page.rows)
                       for r in shown if r.snapshot_date == page.snapshot_date)

        for day in (d for d, is_open in open_on.items() if is_open):
            following = day + dt.timedelta(days=1)
            while open_on.get(following) is False:
                following += dt.timedelta(days=1)
            a = next((r for r in reversed(shown) if r.snapshot_date <= day), None)
            b = next((r for r in shown if r.snapshot_date > day), None)
            table = None
            if a and b and (a.headers, a.rows) == (b.headers, b.rows) or a and a.snapshot_date == day and other_table(a):
                table = a
            elif b and (b.snapshot_date < following or b.snapshot_date == following and other_table(b)):
                table = b
            if table:
                expected += [(source, day, table.capture_id, i) for i in range(len(table.rows))]
    history = jobs.trading_day_history(spark, folder)
    assert expected and rows(history.select("source", "trading_date", "capture_id", "row_pos")) == sorted(
        expected, key=repr)
    typed = jobs.typed_records(spark, folder).select("capture_id", "row_pos", *[n for n, _, _ in RECORD_COLUMNS])
    assert history.select(typed.columns).exceptAll(
        typed.join(history.select("capture_id", "row_pos"), ["capture_id", "row_pos"])).count() == 0


def test_lost_weights_are_estimated_from_an_earlier_day(spark, folder):
    lost_cells = {(r.capture_id, r.row_pos) for r in jobs.parse_number_cells(spark, folder).filter(
        "header = 'Part. (%)' and is_fallback").collect()}
    days = defaultdict(dict)
    for r in sorted(jobs.ingest_captures(spark, folder).collect(), key=lambda r: r.row_pos):
        if r.code is not None:
            days[r.source, r.snapshot_date].setdefault(r.code, r)

    def known(r):
        return r is not None and all(x is not None and 0 < x < math.inf for x in (r.weight_pct, r.theoretical_qty))

    expected = {}
    for (source, day), codes in days.items():
        for code, r in codes.items():
            if r.weight_pct != 0 or (r.capture_id, r.row_pos) not in lost_cells:
                continue
            base = max((d for s, d in days if s == source and d < day and known(days[s, d].get(code))), default=None)
            value = None
            if base and r.theoretical_qty and 0 < r.theoretical_qty < math.inf:
                then = days[source, base]
                both = [(x, then[c]) for c, x in codes.items() if known(x) and known(then.get(c))]
                at_old_price = [x.theoretical_qty * y.weight_pct / y.theoretical_qty for x, y in both]
                if both:
                    value = (r.theoretical_qty * then[code].weight_pct / then[code].theoretical_qty
                             * sum(x.weight_pct for x, _ in both) / sum(at_old_price))
            expected[source, day, code] = base, value
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.restore_lost_weights(spark, folder).collect()}
    assert expected and found.keys() == expected.keys()
    for key, (base, value) in expected.items():
        assert found[key] == (base, pytest.approx(value) if value is not None else None)
