"""Tests for file sources, catalog tables and the shared folder. All malformed lines are synthetic."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyfit.operators import lines
from tallyfit.sources import catalog, files, storage
from tallyfit.sources.batches import BatchFolder
from tallyfit.sources.tables import LINE_SCHEMA, read_table, create_small_df
from tests.support import assert_rows, physical_plan


def write_text_file(folder, name, contents):
    (folder / name).write_text(contents, encoding="utf-8")
    return str(folder / name)


def make_stub_session(master, checkpoint_dir):
    """Return a stub SparkSession that has not checkpointed yet."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda key, default: checkpoint_dir),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        storage.shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_stub_session("yarn", None))


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    batches = BatchFolder(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="made-up failure"):
        batches.write(
            0,
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "made-up failure").isNull()
            ),
        )
    assert batches.numbers() == [] and batches.read().isEmpty()
    batches.write(0, spark.range(3))
    batches.write(0, spark.range(50))
    assert_rows(batches.read(), [(0,), (1,), (2,)])


def test_read_csv_infers_schema_and_unescapes_quotes(spark, tmp_path):
    source = write_text_file(tmp_path, "in.csv", 'Review,Rating\n"a ""b"", c\\",5\n,\n')
    csv_df = files.read_csv(spark, source)
    assert csv_df.dtypes == [("Review", "string"), ("Rating", "int")]
    files.ingest_files(spark, source, str(tmp_path / "landed"))
    files.copy_dataset(spark, str(tmp_path / "landed"), str(tmp_path / "copy"))
    for df in (
        csv_df,
        spark.read.parquet(str(tmp_path / "landed")),
        spark.read.parquet(str(tmp_path / "copy")),
    ):
        assert_rows(df, [('a "b", c\\', 5), (None, None)])


def test_read_numeric_csv_rejects_non_numeric_values(spark, tmp_path):
    assert_rows(
        files.read_numeric_csv(
            spark, write_text_file(tmp_path, "good.csv", "x,y\n1,2e1\n"), ["x", "y"]
        ),
        [(1, 20)],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        files.read_numeric_csv(
            spark, write_text_file(tmp_path, "bad.csv", "x,y\n1,yes\n"), ["x", "y"]
        ).collect()


def test_read_delimited_keeps_malformed_lines(spark, tmp_path):
    source = write_text_file(tmp_path, "in.txt", 'name|n\n"a|b"|3\n\\N|4.9|extra\n\n')
    df = files.read_delimited(spark, source, "name string, n int", sep="|")
    assert_rows(df, [("name", None), ('"a', None), (None, 4), ("", None)])


def test_line_order_is_preserved_across_file_splits(spark, change_settings, tmp_path):
    change_settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    contents = [str(i * 37 % 400) for i in range(400)]
    write_text_file(tmp_path, "a.txt", "\n".join(contents[:350]))
    write_text_file(tmp_path, "b.txt", "\r\n".join(contents[350:]))
    assert_rows(
        files.read_numbered_lines(spark, str(tmp_path)).select("line_id", "line"),
        enumerate(contents),
    )


def test_file_tail_handles_blank_lines_and_partial_long_line(spark):
    contents = (
        [("blank", "")] * 1100
        + [("short", "x")] * 600
        + [("long", "a"), ("long", "é" * 600)]
    )
    df = create_small_df(
        spark, [(i, *line) for i, line in enumerate(contents)], LINE_SCHEMA
    )
    head_tail_df = lines.get_file_head_tail(df.repartition(5))
    tail_stats_df = (
        head_tail_df.filter("side = 'tail'")
        .groupBy("file_name")
        .agg(F.min("line_no"), F.count("*"))
    )
    assert_rows(
        tail_stats_df, [("blank", 77, 1024), ("short", 89, 512), ("long", 2, 1)]
    )


def test_file_head_tail_uses_one_scan_and_one_shuffle(spark, sample):
    plan = physical_plan(
        lines.get_file_head_tail(read_table(spark, sample.folder, "review_lines"))
    )
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Sort ")] == [1, 1, 1]


def test_quoted_newline_requires_multi_line_option(spark, tmp_path):
    source = write_text_file(
        tmp_path, "in.csv", 'Review,Rating\n"first ""line""\nsecond",5\n'
    )
    with pytest.raises(ValueError, match="multi-line"):
        files.read_dataset(spark, source)
    assert_rows(
        files.read_dataset(spark, source, multi_line=True),
        [('first "line"\nsecond', 5)],
    )
    single_line_source = write_text_file(
        tmp_path, "fine.csv", 'Review,Rating\na 5" screen,4\n"a ""b"", c",5\n'
    )
    assert files.read_dataset(spark, single_line_source).count() == 2


def test_catalog_loads_match_columns_by_name(spark, tmp_path):
    database = catalog.create_database(spark, str(tmp_path / "it's here"))
    table = f"{database}.pairs"
    catalog.create_table(spark, table, "foo int, bar string")
    assert catalog.list_tables(spark, database) == ["pairs"]
    for _ in range(2):
        catalog.load_append(
            create_small_df(spark, [("earlier", 1)], "bar string, foo int"), table
        )
    assert_rows(catalog.scan_table(spark, table), [(1, "earlier")] * 2)
    catalog.load_overwrite(
        create_small_df(spark, [("", None), (None, 2)], "bar string, foo int"), table
    )
    assert_rows(
        catalog.scan_table(spark, table, alias="p").select("p.foo", "p.bar"),
        [(None, ""), (2, None)],
    )
    assert [folder.name for folder in tmp_path.iterdir()] == ["it's here"]


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = f"{catalog.create_database(spark, str(tmp_path))}.numbers"
    catalog.create_table(spark, table, "id bigint")
    catalog.load_overwrite(spark.range(2), table)
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        catalog.load_overwrite(failing_df, table)
    catalog.load_append(spark.range(1), table)
    assert_rows(catalog.scan_table(spark, table), [(0,), (0,), (1,)])


@pytest.mark.parametrize(
    "layout",
    ["csv", "parquet PARTITIONED BY (day)", "parquet CLUSTERED BY (id) INTO 2 BUCKETS"],
)
def test_overwrite_requires_plain_parquet_table(spark, tmp_path, layout):
    table = f"{catalog.create_database(spark, str(tmp_path))}.numbers"
    spark.sql(f"CREATE TABLE {table} (id bigint, day int) USING {layout}")
    with pytest.raises(ValueError, match="not a plain Parquet table"):
        catalog.load_overwrite(spark.table(table), table)


def test_append_resumes_when_batch_was_written_but_not_registered(spark, tmp_path):
    table = f"{catalog.create_database(spark, str(tmp_path / 'warehouse'))}.numbers"
    df = spark.range(9).withColumn("batch_no", F.col("id") % 3)

    def open_table():
        return catalog.AppendOnceTable(
            spark, table, "id bigint", str(tmp_path / "loads")
        )

    next(open_table().batches.write_each(df, "batch_no"))
    assert open_table().scan().isEmpty()
    for _ in range(2):
        open_table().append(-1, spark.range(1))
        open_table().append_batches(df, "batch_no")
        assert_rows(open_table().scan(), zip([0, *range(9)]))
