"""Offline tests for API downloads. All tokens, URLs and responses are synthetic."""

import io
import json
import time
import urllib.error
import urllib.response
from pathlib import Path

import pytest

from pleamar.catalog import STANDARD_CATALOG
from pleamar.execution import register_module_by_value
from pleamar.maintenance.queries import add_series_column
from pleamar.plans import queries
from pleamar.plans.download import download_runs
from pleamar.plans.live import get_or_create_runs
from pleamar.schemas import FEEDS, LANDED_RESPONSES, LOAD_RUNS
from pleamar.sources.api import ApiSettings, fetch, http_get
from pleamar.sources.tables import ParquetTable
from tests.made_up import ABC_CATALOG, make_df, march, collect_sorted, write_data_dir

register_module_by_value(__name__)

TOKEN = "BEARER made-up-token"
TOKENS = {"https://uno.example": TOKEN}
RUNS = "feed_id bigint, run_id bigint, run_date date, base_url string"


def make_feeds(spark, *hosts):
    rows = [
        (n, host, f"https://{host}.example/", None, None, None)
        for n, host in enumerate(hosts)
    ]
    return make_df(spark, FEEDS, rows)


def echo(request, headers, timeout):
    if request["code"] in ("code_b", "usd"):
        raise TimeoutError
    return 200, json.dumps(
        [request["url"], headers == {"Authorization": TOKEN}, timeout]
    )


def test_requests_include_token_and_fail_independently(spark, capsys):
    settings = ApiSettings(TOKENS, echo, timeout_seconds=7, pause_seconds=0.2)
    responses_df = fetch(make_feeds(spark, "uno"), ABC_CATALOG, settings)
    first, second, third = responses_df.collect()
    assert json.loads(first.body) == ["https://uno.example/code_a", True, 7]
    assert (second.http_status, second.body, third.http_status) == (None, None, 200)
    assert (third.fetched_at - first.fetched_at).total_seconds() >= 0.4
    responses_df.explain(extended=True)
    assert TOKEN not in capsys.readouterr().out + repr(settings) + repr(first)


def test_fetch_series_accepts_custom_transport(spark, awkward_dir):
    settings = ApiSettings(TOKENS, echo, pause_seconds=0)
    responses_df = queries.fetch_series(spark, awkward_dir, settings=settings)
    assert collect_sorted(responses_df.groupBy("ok").count()) == [
        (False, 3),
        (True, 51),
    ]


def test_http_get_returns_http_errors_as_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.unredirected_hdrs, request.headers, timeout) == (
            {"Authorization": TOKEN},
            {},
            5,
        )
        if request.full_url.endswith("closed"):
            raise urllib.error.HTTPError(
                request.full_url, 403, "", {}, io.BytesIO(b"no")
            )
        return urllib.response.addinfourl(
            io.BytesIO("día".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    headers = {"Authorization": TOKEN}
    assert http_get({"url": "https://uno.example/open"}, headers, 5) == (200, "día")
    assert http_get({"url": "https://uno.example/closed"}, headers, 5) == (403, "no")
    with pytest.raises(ValueError):
        http_get({"url": "file:///etc/hosts"}, headers, 5)


def test_later_days_get_higher_run_ids(spark, home):
    load_runs = ParquetTable(home, LOAD_RUNS)
    feeds_df = make_feeds(spark, "uno", "dos")
    get_or_create_runs(march(1), feeds_df, load_runs)
    second_day_df = get_or_create_runs(march(2), feeds_df, load_runs)
    assert collect_sorted(second_day_df.select("feed_id", "run_id")) == [(0, 3), (1, 4)]


def test_token_is_sent_only_to_matching_base_url(spark):
    def echo_auth_header(request, headers, timeout):
        return 200, headers.get("Authorization")

    expected_tokens = {
        "https://uno.example": TOKEN,
        "https://uno.example/other": "made-up-too",
        "http://uno.example": None,
        "https://uno.example.net": None,
    }
    feeds_df = make_df(
        spark, "feed_id bigint, base_url string", list(enumerate(expected_tokens))
    )
    tokens = {base_url: token for base_url, token in expected_tokens.items() if token}
    settings = ApiSettings(tokens, echo_auth_header, pause_seconds=0)
    responses_df = (
        fetch(feeds_df, ABC_CATALOG, settings).select("feed_id", "body").distinct()
    )
    assert collect_sorted(responses_df) == list(enumerate(expected_tokens.values()))


def test_daily_quota_is_enforced_across_runs_and_restarts(spark, home, tmp_path):
    def fail_last_series(request, headers, timeout):
        Path(tmp_path, f"call.{time.time_ns()}").touch()
        return 200, "[]" if request["code"] == "merval_usd" else '[{"d":null,"v":1}]'

    runs = [(1, n, march(1 + n // 4), "https://uno.example") for n in range(1, 5)]
    landing_table = ParquetTable(home, LANDED_RESPONSES)
    settings = ApiSettings(
        {}, fail_last_series, pause_seconds=0, attempts=3, retry_seconds=0
    )
    for batch in (runs[:1], runs[1:], runs):
        summary_df = download_runs(
            make_df(spark, RUNS, batch), STANDARD_CATALOG, landing_table, settings
        )
    assert [row[2:] for row in collect_sorted(summary_df)] == [
        (3, 54, "failed"),
        (3, 46, "out_of_quota"),
        (0, 0, "out_of_quota"),
        (3, 54, "failed"),
    ]
    n_ids = landing_table.read().select("payload_id").distinct().count()
    assert n_ids == len(list(tmp_path.glob("call.*"))) == 154


def test_large_attempt_limit_is_respected(spark, home):
    runs_df = make_df(spark, RUNS, [(1, 1, march(1), "https://uno.example")])
    settings = ApiSettings(
        {}, echo, pause_seconds=0, attempts=150, retry_seconds=0, allowance=999
    )
    summary_df = download_runs(
        runs_df, ABC_CATALOG, ParquetTable(home, LANDED_RESPONSES), settings
    )
    assert collect_sorted(summary_df) == [(1, 1, 150, 150, "failed")]


def test_fetch_includes_newly_added_series(spark, awkward_dir, home):
    queries.fetch_series(spark, awkward_dir, home.path)
    add_series_column(spark, awkward_dir, home.path)
    responses_df = queries.fetch_series(spark, awkward_dir, home.path)
    assert (
        responses_df.count()
        == responses_df.select("feed_id", "code").distinct().count()
        == 3 * 19
    )
