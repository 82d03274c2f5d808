"""Tests for published tables, incremental tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from broadsheet.session import CHECKPOINT_SETTING, ensure_checkpoint_dir
from broadsheet.sources.folders import Folder
from broadsheet.sources.incremental import AppendTable, UpsertTable, read_batches
from broadsheet.sources.output import Output
from tests.helpers import assert_same_rows

FIELDS = {"key": "string", "value": "int"}
SCHEMA = "key string, value int"


def test_failed_write_leaves_table_intact(spark, output):
    output.publish("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.publish(
            "numbers", spark.range(9).filter(raise_error("stopped").isNull())
        )
    assert output.read("numbers").count() == 3
    assert (
        output.publish("numbers", output.read("numbers").filter("id > 0")).count() == 2
    )


def test_result_is_reused_only_when_tag_matches(spark, output):
    table = output.table("numbers")
    assert table.reuse("a", lambda: spark.range(1)).count() == 1
    assert table.reuse("a", lambda: spark.range(2)).count() == 1
    assert table.reuse("b", lambda: spark.range(3)).count() == 3


def test_reading_unpublished_table_raises(output):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        output.read("absent")


def test_append_is_idempotent_per_batch_id(frame, output):
    table = AppendTable(output.table("log"), FIELDS)
    for batch_id in ("first", "first", "second"):
        table.write(frame(SCHEMA, [("a", 1)]), batch_id)
    assert table.read().count() == 2


def test_appended_batches_use_tiered_compaction(frame, output):
    rows, dir_counts = [], []
    for i in range(7):
        table = AppendTable(output.table("log"), FIELDS, max_batches=2)
        batch = [("a", i), (None, None)]
        assert_same_rows(table.write(frame(SCHEMA, batch), f"batch-{i}"), batch)
        rows += batch
        stored_df = read_batches(output.table("log"))
        assert_same_rows(stored_df, rows)
        dir_counts.append(
            len({file.rsplit("/", 1)[0] for file in stored_df.inputFiles()})
        )
    assert dir_counts == [1, 1, 2, 1, 2, 2, 3]
    table.write(frame(SCHEMA, rows), "batch-0")
    assert_same_rows(table.read(), rows)


def test_failed_compaction_does_not_lose_or_duplicate_rows(frame, output, monkeypatch):
    table = AppendTable(output.table("log"), FIELDS, max_batches=2)
    original_save = AppendTable._save

    def fail_on_compaction(self, df, tag):
        is_compaction = tag.startswith("merged")
        return original_save(
            self,
            df.filter(raise_error("stopped").isNull()) if is_compaction else df,
            tag,
        )

    table.write(frame(SCHEMA, [("a", 1)]))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(AppendTable, "_save", fail_on_compaction)
        table.write(frame(SCHEMA, [("a", 2)]))
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])
    table.write(frame(SCHEMA, [("a", 3)]))
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("a", 3)])
    assert len(table.read().inputFiles()) == 1


def test_upserts_replace_by_key_before_and_after_compaction(frame, output):
    table = UpsertTable(output.table("state"), FIELDS, ["key"], max_batches=3)
    expected = {"a": 0, None: 0, "untouched": 0}
    table.seed(frame(SCHEMA, expected.items()))
    for changes in [{"a": 1}, {"a": None, None: 2}, {"b": 3}, {None: 4}]:
        table.write(frame(SCHEMA, changes.items()))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 2


@pytest.mark.parametrize(("keys", "n_rows"), [(None, 3), (["key"], 2)])
def test_incremental_table_requires_read_batches(frame, output, keys, n_rows):
    backing_table = output.table("state")
    table = (
        UpsertTable(backing_table, FIELDS, keys)
        if keys
        else AppendTable(backing_table, FIELDS)
    )
    table.write(frame(SCHEMA, [("a", 1), ("b", 1)]))
    table.write(frame(SCHEMA, [("a", 2)]))
    assert read_batches(output.table("state")).count() == n_rows
    with pytest.raises(ValueError, match="read_batches"):
        output.read("state")


def test_writer_caches_version_listing(frame, output, monkeypatch):
    table = UpsertTable(output.table("state"), FIELDS, ["key"])
    table.write(frame(SCHEMA, [("a", 1)]), "first")
    monkeypatch.delattr(Folder, "names")
    table.write(frame(SCHEMA, [("a", 2)]), "second")
    assert table.has("first") and not table.has("third")
    assert_same_rows(table.read(), [("a", 2)])


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    assert Output(session).path.startswith(ensure_checkpoint_dir(session))
    assert Output(session).path != Output(session).path


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
