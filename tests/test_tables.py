"""Test table storage, scratch space and file layout."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from pleamar.folders import Folder
from pleamar.operators.ordering import with_previous_run
from pleamar.plans import queries
from pleamar.plans.layout import find_unordered_files, require_date_order
from pleamar.scratch import SHARED_FOLDER_SETTING, materialize
from pleamar.sources.tables import CsvTable, ParquetTable
from pleamar.workspace import Workspace
from tests.comparison import assert_same_rows
from tests.made_up import arrow_table, make_df, march, collect_sorted

SCHEMA = "id bigint, label string"
DATED_SCHEMA = "fecha date, a double"


@pytest.fixture
def table(home):
    return ParquetTable(home / "table", SCHEMA)


def make_labelled_df(spark, label: str, n_rows: int = 1):
    return spark.range(n_rows).withColumn("label", lit(label))


def make_failing_df(spark):
    return spark.range(8).selectExpr(
        "id", "if(id < 7, 'broken', raise_error('stop')) AS label"
    )


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, table):
    assert table.read().dtypes == [("id", "bigint"), ("label", "string")]
    write_result = table.append(
        make_df(spark, "extra int, label string, id string", [(0, "x", "7")])
    )
    assert (write_result.n_rows, collect_sorted(table.read())) == (1, [(7, "x")])


def test_table_initializes_from_existing_data_without_modifying_source(
    spark, table, tmp_path
):
    source_path = tmp_path / "origin.parquet"
    pq.write_table(arrow_table(SCHEMA, [(5, "old")]), source_path)
    assert table.create_if_missing(starting_from=str(source_path))
    assert not table.create_if_missing()
    table.append(make_labelled_df(spark, "new"))
    assert collect_sorted(ParquetTable(table.folder, SCHEMA).read()) == [
        (0, "new"),
        (5, "old"),
    ]
    table.overwrite(make_labelled_df(spark, "only"))
    assert collect_sorted(table.read()) == [(0, "only")]
    assert pq.read_table(source_path).num_rows == 1


@pytest.mark.parametrize("write", [ParquetTable.append, ParquetTable.overwrite])
def test_failed_write_raises_and_leaves_table_unchanged(spark, table, write):
    table.append(make_labelled_df(spark, "kept"))
    with pytest.raises(PySparkException):
        write(table, make_failing_df(spark), "second")
    assert collect_sorted(table.read()) == [(0, "kept")]
    assert write(table, make_labelled_df(spark, "retried", 2), "second").n_rows == 2


def test_read_ignores_writes_without_success_marker(spark, table):
    table.append(make_labelled_df(spark, "superseded"))
    table.overwrite(make_labelled_df(spark, "kept"))
    table.append(make_labelled_df(spark, "torn"))
    Path(table.folder.path, "00000003-append", "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == [(0, "kept")]
    unused = [Path(path).name for path in table.unused_folders()]
    assert unused == ["00000001-append", "00000003-append"]


def test_named_write_is_idempotent(spark, table):
    table.append(make_labelled_df(spark, "first", 2), "monday")
    retry_result = table.append(make_labelled_df(spark, "second", 3), "monday")
    assert retry_result.n_rows == 2
    assert (
        collect_sorted(retry_result.rows)
        == collect_sorted(table.read())
        == [(0, "first"), (1, "first")]
    )


def test_read_is_isolated_from_later_writes(spark, table):
    table.append(make_labelled_df(spark, "first"))
    snapshot = table.read()
    table.append(make_labelled_df(spark, "second"))
    assert collect_sorted(snapshot) == [(0, "first")]


def test_read_checks_only_writes_since_last_summary(spark, table, monkeypatch):
    for version in range(1, 301):
        mode = "overwrite" if version == 298 else "append"
        write_dir = Path(table.folder.path, f"{version:08d}-{mode}")
        write_dir.mkdir(parents=True)
        pq.write_table(
            arrow_table(SCHEMA, [(version, "old")]), write_dir / "part.parquet"
        )
        if version != 299:
            (write_dir / "_SUCCESS").touch()
    table.append(make_labelled_df(spark, "new"))
    calls, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder, "has", lambda *args: calls.append(args) or original_has(*args)
    )
    assert (
        collect_sorted(table.read()) == [(0, "new"), (298, "old"), (300, "old")]
        and len(calls) == 1
    )


def test_remove_rewrites_only_affected_files(spark, table):
    table.append(spark.range(0, 6, numPartitions=3).withColumn("label", lit("x")))
    original_files = set(table.read().inputFiles())
    table.remove(spark.range(2, 3))
    assert [row[0] for row in collect_sorted(table.read())] == [0, 1, 3, 4, 5]
    assert (
        len(original_files & set(table.read().inputFiles())) == 2
        and not table.unused_folders()
    )


def test_compaction_merges_small_files_atomically(spark, table, monkeypatch):
    large_write = table.append(
        spark.range(5000, numPartitions=1).selectExpr("id", "uuid() AS label")
    )
    for label in "abc":
        table.append(make_labelled_df(spark, label, 3))
    rows = collect_sorted(table.read())

    def interrupt_write(folder, name, text):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "write_text", interrupt_write)
        table.compact(file_bytes=100_000)
    assert collect_sorted(table.read()) == rows
    table.compact(file_bytes=100_000)
    files = table.read().inputFiles()
    version = table.version()
    assert (
        collect_sorted(table.read()) == rows
        and len(files) == 2
        and large_write.rows.inputFiles()[0] in files
    )
    table.compact(file_bytes=100_000)
    assert table.version() == version and len(table.unused_folders()) == 4
    table.append(make_labelled_df(spark, "later"))
    assert table.read().count() == len(rows) + 1


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b"
    names = [",", "x,file y", "{é}"]
    folder.mkdir()
    assert Folder(spark, str(folder)).names() == []
    for name in names:
        (folder / name).touch()
    assert Folder(spark, str(folder)).names() == names


def test_scratch_data_is_written_to_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    files = materialize(session.range(3), "numbers").rows.inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_csv_overwrite_replaces_rows_and_preserves_precision(spark, home):
    rows = [
        (date(1, 1, 1), 5e-324),
        (date(1582, 10, 10), 0.1 + 0.2),
        (march(1), 1.7976931e308),
    ]
    table = CsvTable(home, DATED_SCHEMA)
    table.overwrite(make_df(spark, DATED_SCHEMA, [(march(9), 9.0)]))
    table.overwrite(make_df(spark, DATED_SCHEMA, rows))
    assert collect_sorted(table.read()) == rows


# Synthetic malformed files: a non-numeric value and a mismatched header.
@pytest.mark.parametrize(
    "text", ["fecha,a\n2024-03-01,s/d\n", "fecha,b\n2024-03-01,1\n"]
)
def test_csv_read_raises_on_schema_mismatch(home, text):
    home.write_text("part.csv", text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvTable(home, DATED_SCHEMA).read_files([home.path]).collect()


def test_rows_are_numbered_in_date_order(spark, awkward_dir):
    numbered = queries.sort_by_date(spark, awkward_dir).toArrow().sort_by("row_no")
    dates = [day or date.max for day in numbered["fecha"].to_pylist()]
    assert numbered["row_no"].to_pylist() == list(range(1, numbered.num_rows + 1))
    assert dates == sorted(dates) and dates[-1] == date.max
    panel = Workspace(spark, awkward_dir).panel().toArrow()
    assert_same_rows(numbered.drop_columns("row_no"), panel)


def test_previous_run_is_computed_per_feed(spark):
    runs = make_df(
        spark,
        "feed_id bigint, run_id bigint",
        [(1, 9), (1, -4), (1, 2), (2, 3), (3, 1)],
    )
    assert collect_sorted(with_previous_run(runs)) == [(1, 2, -4), (1, 9, 2)]


def test_clustered_write_produces_sorted_non_overlapping_files(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    queries.date_clustered_write(session, awkward_dir, str(tmp_path))
    files = sorted(tmp_path.rglob("part-*.parquet"))
    dates = [
        day or date.max
        for file in files
        for day in pq.read_table(file)["fecha"].to_pylist()
    ]
    assert len(files) > 1 and dates == sorted(dates)


def test_layout_check_detects_unsorted_and_overlapping_files(spark, tmp_path):
    days_by_file = {
        "a": [1, 3],
        "b": [3, 3],
        "c": [3, 6],
        "overlap": [5, 7],
        "unsorted": [8, None, 9],
    }
    for name, days in days_by_file.items():
        rows = [(day and march(day),) for day in days]
        pq.write_table(arrow_table("fecha date", rows), tmp_path / f"{name}.parquet")
    df = spark.read.parquet(str(tmp_path))
    assert [Path(file).stem for file, in collect_sorted(find_unordered_files(df))] == [
        "overlap",
        "unsorted",
    ]
    with pytest.raises(RuntimeError, match="date order"):
        require_date_order(df)
