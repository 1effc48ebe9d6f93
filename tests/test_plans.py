"""Physical plans stay JVM-side, prune columns at the scan and avoid
single-partition work over fact-sized data."""

import inspect
import re

import pytest

from ledgerline.plans import reports

REPORTS = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction) if f.__module__ == reports.__name__)


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, sf001, name, capsys):
    text = plan_text(getattr(reports, name)(spark, sf001), capsys)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", text)


def test_line_scan_reads_only_needed_columns(spark, sf001, capsys):
    text = plan_text(reports.monthly_revenue(spark, sf001), capsys)
    schemas = re.findall(r"ReadSchema: (struct<.*?>)\n", text)
    assert schemas == ["struct<order_id:string,order_date:string,status:string,order_total:double,"
                       "_tmp_metadata_row_index:bigint>"]


def test_dedup_limits_rows_before_the_shuffle(spark, sf001, capsys):
    text = plan_text(reports.fact_order_items(spark, sf001), capsys)
    assert "WindowGroupLimit" in text and ", Partial" in text


def single_partition_subtrees(text: str) -> list[list[str]]:
    """Operator lines below each exchange that moves everything to one partition."""
    tree = text.split("\n\n")[0].splitlines()[1:]
    single = set(re.findall(r"\((\d+)\) Exchange\s*\nInput.*\nArguments: SinglePartition", text))
    subtrees = []
    for i, line in enumerate(tree):
        m = re.search(r"Exchange \((\d+)\)", line)
        if m and m.group(1) in single:
            indent = len(line) - len(line.lstrip(" :+-"))
            below = []
            for nxt in tree[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= indent:
                    break
                below.append(nxt.strip(" :+-"))
            subtrees.append(below)
    return subtrees


@pytest.mark.parametrize("name", REPORTS)
def test_single_partition_work_only_over_aggregates(spark, sf001, name, capsys):
    for below in single_partition_subtrees(plan_text(getattr(reports, name)(spark, sf001), capsys)):
        assert any(op.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate", "LocalTableScan",
                                  "TakeOrderedAndProject")) for op in below), below
