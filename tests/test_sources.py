from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.rows import Stop, make_dataframe, write_landing_file, march, stop
from watchlake.schemas import DATE, INT, STRING, build_schema
from watchlake.sources import landing, scratch
from watchlake.sources.marks import Watermark
from watchlake.sources.outputs import publish
from watchlake.sources.tables import LoadTable, Table

DATED_SCHEMA = build_schema(day=DATE, value=INT)
ONE, TWO = date(2025, 3, 1), date(2025, 3, 2)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), DATED_SCHEMA, "day")
    table.append(make_dataframe(spark, DATED_SCHEMA, [(ONE, 1), (TWO, 2), (None, 3)]))
    return table


def test_arbitrary_strings_round_trip_as_partition_values(spark, tmp_path):
    schema = build_schema(value=INT, batch=STRING)
    partition_values = [
        None,
        "",
        " ",
        "007",
        "a/b=c%20",
        "夜",
        "x" * 999,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    input_rows = list(enumerate([*partition_values, "2025-03-01T06:00:00+05:30"]))
    table = Table(spark, str(tmp_path / "table"), schema, "batch")
    assert table.replace(make_dataframe(spark, schema, input_rows)) == len(input_rows)
    assert collect_sorted_rows(table.read()) == input_rows


def test_replace_drops_existing_partitions_even_in_dynamic_overwrite_mode(
    spark, table, configure
):
    configure({"sources.partitionOverwriteMode": "dynamic"})
    table.replace(make_dataframe(spark, DATED_SCHEMA, [(ONE, 9)]))
    assert collect_sorted_rows(table.read()) == [(ONE, 9)]


def test_rewrite_preserves_other_partitions_and_leaves_no_staging_files(table):
    unaffected_files = set(Path(table.path).glob(f"day={TWO}/*"))
    table.rewrite(
        table.read().filter(F.col("day") == ONE).withColumn("value", F.lit(9))
    )
    assert collect_sorted_rows(table.read()) == [(ONE, 9), (TWO, 2), (None, 3)]
    assert set(Path(table.path).glob(f"day={TWO}/*")) == unaffected_files
    assert len(list(Path(table.path).parent.rglob("*.parquet"))) == 3


def test_rewrite_interrupted_between_partitions_is_recovered_once(spark, table):
    # Simulate a crash mid-commit: one partition is deleted while its new rows are still staged.
    staging_path = f"{table.path}/.spark-staging-killed"
    table.replace(make_dataframe(spark, DATED_SCHEMA, [(TWO, 2), (None, 3)]))
    make_dataframe(spark, DATED_SCHEMA, [(ONE, 10), (TWO, 20)]).write.parquet(
        staging_path, partitionBy="day"
    )
    with pytest.raises(RuntimeError, match="unfinished"):
        table.require_whole()

    table.finish_rewrites()
    table.append(make_dataframe(spark, DATED_SCHEMA, [(ONE, 4)]))
    table.finish_rewrites()
    assert collect_sorted_rows(table.read()) == [
        (ONE, 4),
        (ONE, 10),
        (TWO, 20),
        (None, 3),
    ]


def test_recovery_raises_when_failed_swap_loses_partition(spark, table, monkeypatch):
    def drop_partitions_then_fail(self, *_):
        make_dataframe(spark, DATED_SCHEMA, [(TWO, 2)]).write.parquet(
            self.path, "overwrite", "day"
        )
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_write", drop_partitions_then_fail)
        table.rewrite(table.read())
    with pytest.raises(RuntimeError, match=f"Restore the partitions .*{ONE}"):
        table.finish_rewrites()


def test_rewrite_interrupted_after_truncation_is_recovered_once(
    spark, table, monkeypatch
):
    def truncate_then_fail(self, staged):
        make_dataframe(spark, DATED_SCHEMA, []).write.parquet(
            self.path, mode="overwrite", partitionBy="day"
        )
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_publish", truncate_then_fail)
        table.rewrite_whole(table.read().filter("value > 1"))
    assert collect_sorted_rows(table.read()) == []

    table.finish_rewrites()
    table.append(make_dataframe(spark, DATED_SCHEMA, [(ONE, 4)]))
    table.finish_rewrites()
    assert collect_sorted_rows(table.read()) == [(ONE, 4), (TWO, 2), (None, 3)]


def test_rewrite_recovery_does_not_undo_later_replace(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_publish", stop)
        table.rewrite_whole(table.read())
    table.replace(make_dataframe(spark, DATED_SCHEMA, [(ONE, 9)]))
    table.finish_rewrites()
    assert collect_sorted_rows(table.read()) == [(ONE, 9)]


def test_append_does_not_commit_task_output_from_killed_job(spark, table):
    orphaned_task_path = f"{table.path}/_temporary/0/task_0_0000_m_000007"
    make_dataframe(spark, DATED_SCHEMA, [(ONE, 4)]).write.parquet(
        orphaned_task_path, partitionBy="day"
    )
    table.append(make_dataframe(spark, DATED_SCHEMA, [(ONE, 4)]))
    assert collect_sorted_rows(table.read()) == [
        (ONE, 1),
        (ONE, 4),
        (TWO, 2),
        (None, 3),
    ]


def test_load_is_idempotent_and_invisible_until_committed(spark, tmp_path):
    load_table = LoadTable(spark, str(tmp_path / "loads"), DATED_SCHEMA)
    assert load_table.read().count() == 0
    assert (
        load_table.append_once(make_dataframe(spark, DATED_SCHEMA, [(ONE, 1)]), 1) == 1
    )
    assert (
        load_table.append_once(
            make_dataframe(spark, DATED_SCHEMA, [(ONE, 7), (ONE, 8)]), 1
        )
        == 1
    )

    uncommitted_writer = make_dataframe(spark, DATED_SCHEMA, [(TWO, 0)]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(load_table.load(2).path)
    assert collect_sorted_rows(load_table.read()) == [(ONE, 1, 1)]
    load_table.append_once(make_dataframe(spark, DATED_SCHEMA, [(TWO, 2)]), 2)
    assert collect_sorted_rows(load_table.read()) == [(ONE, 1, 1), (TWO, 2, 2)]


def test_publish_overwrites_table_but_rejects_non_table_directory(spark, tmp_path):
    for day in (ONE, TWO):
        published_df = publish(
            make_dataframe(spark, DATED_SCHEMA, [(day, 1)]),
            str(tmp_path / "table"),
            "day",
        )
    with pytest.raises(ValueError, match="other than a table"):
        publish(make_dataframe(spark, DATED_SCHEMA, []), str(tmp_path))
    assert collect_sorted_rows(published_df) == [(TWO, 1)]


def test_watermarks_are_stored_per_job_with_microsecond_precision(lake):
    assert lake.marks.get("a") == Watermark()
    latest = Watermark(march(9, 2, 30, 0, 1), 2)
    for job, watermark in [
        ("a", Watermark(march(1), 1)),
        ("a", latest),
        ("b", Watermark(march(20), 7)),
    ]:
        lake.marks.save(job, watermark)
    assert (lake.marks.get("a"), lake.marks.get("b")) == (
        latest,
        Watermark(march(20), 7),
    )


@pytest.mark.parametrize("pattern", ["", "/", "/*.json"])
def test_landing_reads_single_files_and_part_file_directories(
    spark, landing_dir, pattern
):
    for name in [
        "a b+c%.json",
        "part-0.json",
        "big.json/part-0",
        "big.json/part-1",
        "_upload",
    ]:
        write_landing_file(landing_dir / name, {})
    file_names = collect_sorted_rows(
        landing.read_lines(spark, f"{landing_dir}{pattern}"), "file_name"
    )
    assert file_names == [
        ("a b+c%.json",),
        ("big.json",),
        ("big.json",),
        ("part-0.json",),
    ]


def test_workspace_cleans_up_only_its_own_files(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    earlier_dir = get_data_dir(scratch.materialize(spark.range(3)))
    with scratch.workspace(spark):
        outer_dir = get_data_dir(scratch.materialize(spark.range(3)))
        with scratch.workspace(spark):
            inner_dir = get_data_dir(scratch.materialize(spark.range(3)))
        assert outer_dir.exists() and not inner_dir.exists()
    later_dir = get_data_dir(scratch.materialize(spark.range(3)))
    assert earlier_dir.exists() and later_dir.exists() and not outer_dir.exists()


def test_append_missing_preserves_input_duplicates_and_skips_existing_rows(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "table"), DATED_SCHEMA)
    assert (
        table.append_missing(make_dataframe(spark, DATED_SCHEMA, [(ONE, 1), (ONE, 1)]))
        == 2
    )
    assert (
        table.append_missing(
            make_dataframe(spark, DATED_SCHEMA, [(ONE, 1), (ONE, 1), (None, 2)])
        )
        == 1
    )
    assert collect_sorted_rows(table.read()) == [(ONE, 1), (ONE, 1), (None, 2)]


def test_scratch_path_uses_configured_directory_without_local_fallback_on_cluster():
    mock_spark = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": "hdfs:/shared/"}
    )
    assert scratch.new_scratch_path(mock_spark, "rows").startswith("hdfs:/shared/rows-")

    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "rows")
