"""Plan shape: no Python evaluation, one page parse, pruned and pushed-down scans."""

import re

from gridlake.operators import grids as G
from gridlake.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_good_grids_parse_each_page_once(spark, small_dir):
    good = G.good(jobs._grids(spark, small_dir)).select("capture_id", "headers", "rows")
    text = plan_text(good)
    assert "EvalPython" not in text
    assert text.count("!--.*?-->") == 1  # the comment/script/style clean-up pattern


def test_key_reports_never_read_pages(spark, small_dir):
    schemas = re.findall(r"ReadSchema: struct<[^>]*>", plan_text(jobs.arrival_lag(spark, small_dir)))
    assert schemas and all("html" not in s for s in schemas)


def test_reports_shuffle_no_grids(spark, small_dir):
    for report in (jobs.intraday_versions, jobs.approx_distinct_tickers):
        exchanges = re.findall(r"Exchange hashpartitioning\([^\n]*", plan_text(report(spark, small_dir)))
        assert exchanges and all("rows" not in e for e in exchanges)


def test_replays_are_removed_with_one_sort(spark, small_dir):
    for job in (jobs.typed_records, jobs.extract_grids, jobs.limit_rows):
        text = plan_text(job(spark, small_dir))
        assert len(re.findall(r"\bSort \[", text)) == 1
        assert len(re.findall(r"Exchange hashpartitioning\(capture_id", text)) == 1
