"""Tests for load job output, failure recovery and idempotency."""

from contextlib import contextmanager

import pytest

from pleamar import schemas
from pleamar.plans import queries
from pleamar.plans.daily import ReportSources
from pleamar.quality.queries import target_audit
from pleamar.sources.tables import ParquetTable
from pleamar.sources.targets import MetastoreTable, PanelTable
from tests.comparison import assert_matches_definition
from tests.made_up import (
    ABC_CATALOG,
    NOON,
    make_df,
    march,
    responses,
    collect_sorted,
    write_data_dir,
)

# Five runs of one feed; the error bodies are synthetic.
LANDED = [
    *responses(1, 1, [2, 1]),
    *responses(1, 2, [1, 2, 3], b='{"error":"quota"}'),
    *responses(1, 3, [9], attempt=1, c="[]"),
    *responses(1, 3, [1, 2, 3, 4], attempt=2),
    *responses(1, 4, [4]),
    *responses(1, 5, [5])[:2],
]
OUTCOMES = [
    (1, 1, None, 2, "initial"),
    (1, 2, march(2), 0, "failed"),
    (1, 3, march(2), 2, "incremental"),
    (1, 4, march(4), 0, "noop"),
    (1, 5, march(4), 0, "failed"),
]
FAILED_RUNS = [(1, 2, "b", "not_records"), (1, 5, "c", "no_response")]
FILES = [
    (1, 1, NOON, "c,fecha\n3,2024-03-02\n3,2024-03-02\n"),
    (2, 1, NOON, "fecha,a\n2024-03-03,1\n2024-03-04,s/d\n"),
    (3, 1, NOON, "\n"),
]


@pytest.fixture
def target(home):
    return PanelTable(home / "target", ABC_CATALOG.names)


@contextmanager
def failing_writes_to(table_name: str):
    """Make every write to ``table_name`` fail and assert that the block raises the error."""
    original_write_files = ParquetTable.write_files

    def write_or_fail(table, df, path):
        if table.folder.path.endswith(f"/{table_name}"):
            raise OSError("disk full")
        return original_write_files(table, df, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="disk full"
    ):
        patch.setattr(ParquetTable, "write_files", write_or_fail)
        yield


def make_report_sources(spark) -> ReportSources:
    runs_df = make_df(
        spark,
        schemas.LOAD_RUNS,
        [(n, 1, march(n), NOON, "scheduled") for n in range(9)],
    )
    feed = (
        1,
        "uno",
        "https://uno.example",
        "from@uno.example",
        "to@uno.example",
        "Carga",
    )
    return ReportSources(runs_df, make_df(spark, schemas.FEEDS, [feed]))


def test_retry_completes_partial_append_to_metastore_table(spark):
    table = MetastoreTable(spark, "torn_panel", ABC_CATALOG.names)
    assert table.create_if_missing() and not table.create_if_missing()
    rows = [(1, march(day), 1.0, 2.0, 3.0) for day in (1, 2, 2)]
    for batch in (rows[2:], rows, rows):
        table.append(
            make_df(spark, schemas.panel_schema(ABC_CATALOG.names), batch), "monday"
        )
    assert collect_sorted(spark.sql("SELECT * EXCEPT (batch) FROM torn_panel")) == rows
    assert collect_sorted(table.marks()) == [(1, march(2))]


def test_every_response_is_accepted_or_quarantined_unchanged(spark, awkward_dir, home):
    queries.quarantine_payloads(spark, awkward_dir, home.path)
    accepted_df, quarantined_df = (
        ParquetTable(home / name, schemas.PAYLOADS).read()
        for name in ("accepted", "quarantine")
    )
    payloads_df = spark.read.parquet(f"{awkward_dir}/payloads.parquet")
    assert collect_sorted(accepted_df.union(quarantined_df)) == collect_sorted(
        payloads_df.distinct()
    )


@pytest.mark.parametrize("job", [queries.run_report, queries.fetch_series])
def test_job_is_idempotent(spark, awkward_dir, home, job):
    job(spark, awkward_dir, home.path)
    assert_matches_definition(job, spark, awkward_dir, home=home.path)
