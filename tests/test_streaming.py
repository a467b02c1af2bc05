"""Test that streaming results match batch results when input is split, delayed or replayed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pleamar.operators.observations import snapshot_sizes
from pleamar.schemas import OBSERVATIONS
from pleamar.sources.targets import PanelTable
from pleamar.streaming import queries
from pleamar.streaming.load import SnapshotStream
from pleamar.streaming.monitors import DAILY_USAGE
from pleamar.streaming.sinks import UpsertTable, run_available_now
from tests.comparison import assert_matches_definition
from tests.made_up import (
    ABC_CATALOG,
    NOON,
    SCHEMAS,
    arrow_table,
    generate_edge_case_tables,
    make_df,
    make_snapshot,
    collect_sorted,
)


class FileStreamSource:
    """A data directory in which one table is delivered incrementally as Parquet files."""

    def __init__(self, data_dir: Path, source_dir: str, table: str):
        self.data_dir = str(data_dir)
        self._schema = SCHEMAS[table]
        self.inbox = data_dir / f"{table}.parquet"
        self.inbox.mkdir(parents=True)
        for static_table in SCHEMAS.keys() - {table}:
            (data_dir / f"{static_table}.parquet").symlink_to(
                Path(source_dir, f"{static_table}.parquet")
            )

    def deliver(self, rows: list[tuple]) -> None:
        filename = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(arrow_table(self._schema, rows), self.inbox / filename)


def simulate_crash_before_commit(home: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the micro-batch was written."""
    (commits_dir,) = Path(home).rglob("commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, table",
    [
        (queries.stream_payload_ingest, "payloads"),
        (queries.stream_request_quota, "payloads"),
        (queries.stream_date_completion, "observations"),
        (queries.stream_revision_alerts, "observations"),
        (queries.stream_dollar_gap, "observations"),
    ],
)
def test_stream_matches_batch_after_out_of_order_delivery_and_crash(
    spark, awkward_dir, tmp_path, job, table
):
    rows = generate_edge_case_tables()[table]
    home = str(tmp_path / "home")
    source = FileStreamSource(tmp_path / "data", awkward_dir, table)
    source.deliver(rows[0::2])
    job(spark, source.data_dir, home)
    simulate_crash_before_commit(home)
    source.deliver(rows[1::2] + rows[0::6])
    assert_matches_definition(job, spark, source.data_dir, home=home, files_per_batch=1)


def test_quota_usage_is_flagged_only_above_limit_and_preserved_by_compaction(
    spark, awkward_dir, tmp_path, home
):
    source = FileStreamSource(tmp_path / "data", awkward_dir, "payloads")
    requests = [(n, n % 2, 1, "usd", 1, NOON, 200, None) for n in range(201)]
    source.deliver(requests[:50])
    source.deliver(requests[40:])
    usage = queries.stream_request_quota(
        spark, source.data_dir, home.path, files_per_batch=1
    )
    expected = [(0, NOON.date(), 101, 0, 0, True), (1, NOON.date(), 100, 0, 0, False)]
    assert collect_sorted(usage) == expected
    table = UpsertTable(
        home / "request_quota", "daily_usage", DAILY_USAGE, usage.columns[:2]
    )
    table.compact()
    assert collect_sorted(table.read()) == expected


def test_load_stream_matches_batch_when_snapshots_span_files(
    spark, awkward_dir, tmp_path
):
    rows = generate_edge_case_tables()["observations"]
    source = FileStreamSource(tmp_path / "data", awkward_dir, "observations")
    manifest = snapshot_sizes(make_df(spark, OBSERVATIONS, rows))
    manifest.write.parquet(f"{source.data_dir}/snapshot_manifest.parquet")
    source.deliver(rows[20:])
    source.deliver(rows[:20])
    job = queries.daily_load_stream
    assert_matches_definition(job, spark, source.data_dir, files_per_batch=1)


def test_snapshots_are_buffered_until_complete_and_loaded_in_run_order(
    spark, awkward_dir, tmp_path, home
):
    first_run = make_snapshot(1, 1, [1, 2])
    second_run = make_snapshot(1, 2, [1, 2, 3])
    other_feed = make_snapshot(2, 3, [5])
    not_in_manifest = make_snapshot(3, 4, [6])
    source = FileStreamSource(tmp_path / "data", awkward_dir, "observations")
    target = PanelTable(home / "target", ABC_CATALOG.names)

    def restart_stream() -> SnapshotStream:
        stream = SnapshotStream(home, ABC_CATALOG, target)
        stream.gate.announce(
            snapshot_sizes(
                make_df(spark, OBSERVATIONS, first_run + second_run + other_feed)
            )
        )
        run_available_now(
            stream.writer(
                spark.readStream.schema(OBSERVATIONS).parquet(str(source.inbox))
            )
        )
        return stream

    def read_target_rows() -> list[tuple]:
        return [
            (feed_id, fecha.day, a)
            for feed_id, fecha, a, _, _ in collect_sorted(target.read())
        ]

    # The first run's later date is complete here, but loading it now would skip the earlier date.
    source.deliver(first_run[1::2] + second_run + other_feed + not_in_manifest)
    restart_stream()
    assert read_target_rows() == [(2, 5, 3.0)]

    simulate_crash_before_commit(home.path)
    source.deliver(first_run[0::2])
    stream = restart_stream()
    assert read_target_rows() == [(1, 1, 1.0), (1, 2, 1.0), (1, 3, 2.0), (2, 5, 3.0)]
    assert [row[1] for row in collect_sorted(stream.appended.read())] == [1, 1, 2, 3]
    assert collect_sorted(stream.gate.waiting.read()) == not_in_manifest


class SnapshotStreamHarness:
    """Test harness for a three-series snapshot stream that restarts for each delivery."""

    def __init__(self, spark, source: FileStreamSource, home):
        self._spark, self._deliveries = spark, source
        self.target = PanelTable(home / "target", ABC_CATALOG.names)
        self.stream = SnapshotStream(home, ABC_CATALOG, self.target)

    def after(self, *files: list[tuple]) -> list[tuple]:
        """Process the given files and return a (day, run ID) pair for each row in the target."""
        for rows in files:
            self._deliveries.deliver(rows)
        reader = self._spark.readStream.schema(OBSERVATIONS).option(
            "maxFilesPerTrigger", 1
        )
        run_available_now(
            self.stream.writer(reader.parquet(str(self._deliveries.inbox)))
        )
        loaded = [(row[1].day, row[2]) for row in collect_sorted(self.target.read())]
        appended = self.stream.appended.read().collect()
        assert sorted((row.fecha.day, row.run_id) for row in appended) == loaded
        return loaded


@pytest.fixture
def small_load(spark, awkward_dir, tmp_path, home):
    return SnapshotStreamHarness(
        spark, FileStreamSource(tmp_path / "data", awkward_dir, "observations"), home
    )


def test_redelivered_file_does_not_complete_snapshot(spark, small_load):
    manifest = snapshot_sizes(make_df(spark, OBSERVATIONS, make_snapshot(1, 1, [1, 2])))
    small_load.stream.gate.announce(manifest)
    assert small_load.after(make_snapshot(1, 1, [2]), make_snapshot(1, 1, [2])) == []
    assert small_load.after(make_snapshot(1, 1, [1]), make_snapshot(1, 1, [2])) == [
        (1, 1),
        (2, 1),
    ]


def test_late_rows_and_earlier_runs_correct_target_without_manifest(small_load, home):
    assert small_load.after(make_snapshot(1, 5, [2, 4])) == [(2, 5), (4, 5)]
    assert small_load.after(make_snapshot(1, 5, [1])) == [(1, 5), (2, 5), (4, 5)]
    assert small_load.after(make_snapshot(1, 3, [2, 3])) == [(2, 3), (3, 3), (4, 5)]
    simulate_crash_before_commit(home.path)
    assert small_load.after(make_snapshot(1, 6, [1, 5])) == [
        (2, 3),
        (3, 3),
        (4, 5),
        (5, 6),
    ]


def test_high_water_marks_are_read_from_target_once_per_start(small_load, monkeypatch):
    reads = []
    original_marks = small_load.target.marks
    monkeypatch.setattr(
        small_load.target, "marks", lambda: reads.append(1) or original_marks()
    )
    assert small_load.after(make_snapshot(1, 1, [1]), make_snapshot(1, 2, [1, 2])) == [
        (1, 1),
        (2, 2),
    ]
    assert len(reads) == 1


def test_load_stream_matches_batch_with_late_arriving_data(
    spark, awkward_dir, tmp_path
):
    rows = generate_edge_case_tables()["observations"]
    home = str(tmp_path / "home")
    source = FileStreamSource(tmp_path / "data", awkward_dir, "observations")
    on_time_rows = [row for index, row in enumerate(rows) if index % 50 and row[1] % 3]
    source.deliver(on_time_rows)
    assert not queries.daily_load_stream(spark, source.data_dir, home).isEmpty()
    source.deliver(
        [row for index, row in enumerate(rows) if not (index % 50 and row[1] % 3)]
    )
    assert_matches_definition(
        queries.daily_load_stream, spark, source.data_dir, home=home
    )
