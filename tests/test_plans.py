"""Check physical plans for regressions that would be expensive at scale."""

import re

import pytest

from pleamar.jobs import discover_jobs


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(job_name: str) -> str:
        discover_jobs()[job_name](session, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(node: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("decode_payloads", 1),
        ("align_series", 2),
        ("incomplete_dates", 1),
        ("panel_as_of", 2),
        ("daily_changes", 2),
        ("rolling_statistics", 1),
        ("frozen_values", 2),
        ("period_summary", 2),
        ("series_correlations", 2),
        ("series_forecast", 2),
        ("max_drawdown", 2),
        ("forward_filled_panel", 3),
        ("aggregates_in_dollars", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_or_python_udfs(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, n_shuffles)
    assert not re.search("Join|Python|Arrow|SinglePartition", plan)


def test_payload_json_is_parsed_once(plan_of):
    assert plan_of("decode_payloads").count("from_json") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(r"PushedFilters: .*LessThan\(fetched_at", plan_of("panel_as_of"))
    assert "EqualTo(serie,dolar_oficial)" in plan_of("outer_join_on_date")
    pruned_schema = (
        "struct<feed_id:bigint,fecha:date,brecha_dolar_oficial_paralelo:double>"
    )
    assert f"ReadSchema: {pruned_schema}" in plan_of("exchange_gap_episodes")
