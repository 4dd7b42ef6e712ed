import pytest

from tests.support import frame, to_sorted_tuples
from wickline.sources.tables import AppendTable, SnapshotTable, PartitionedTable

SCHEMA = "name string, value int"


def test_append_is_idempotent_per_batch(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    assert table.read().isEmpty()
    for batch_id, value in [(1, 10), (1, 99), (2, 20)]:
        table.append(frame(spark, [("a", value)], SCHEMA), batch_id)
    assert to_sorted_tuples(table.read()) == [("a", 10), ("a", 20)]
    assert to_sorted_tuples(spark.read.parquet(output), "batch", "value") == [
        (1, 10),
        (2, 20),
    ]


def test_arbitrary_strings_round_trip_as_partition_values(spark, output):
    rows = [
        (name, 1)
        for name in [None, "", "..", "1d", "A ", "A_", "Z" * 400, "a/b=c*", "Ö"]
    ]
    table = PartitionedTable(spark, output, SCHEMA, split_by=["name"])
    table.replace_splits(frame(spark, rows, SCHEMA))
    assert to_sorted_tuples(table.read()) == rows


def test_interrupted_write_preserves_previous_version(spark, output, stop_before_write):
    table = SnapshotTable(spark, output, SCHEMA)
    table.replace(frame(spark, [("a", 1)], SCHEMA))
    stop_before_write(1)
    with pytest.raises(OSError, match="stopped"):
        table.replace(frame(spark, [("a", 2)], SCHEMA))
    assert to_sorted_tuples(table.read()) == [("a", 1)]


def test_removes_only_old_versions_from_same_run(spark, output):
    SnapshotTable(spark, output, SCHEMA).replace(frame(spark, [("a", 0)], SCHEMA))
    table = SnapshotTable(spark, output, SCHEMA)
    for value in range(1, 5):
        table.replace(frame(spark, [("a", value)], SCHEMA))
    assert table.numbers() == [0, 3, 4]
    assert to_sorted_tuples(table.read(before=4)) == [("a", 3)]


def test_rejects_out_of_order_version(spark, output):
    table = SnapshotTable(spark, output, SCHEMA)
    table.replace(frame(spark, [], SCHEMA), 5)
    with pytest.raises(ValueError, match="later than number 4"):
        table.replace(frame(spark, [], SCHEMA), 4)


def test_revision_overwrites_or_clears_only_affected_partitions(
    spark, output, tmp_path
):
    table = PartitionedTable(spark, output, SCHEMA, split_by=["name"])
    table.replace_splits(frame(spark, [("a", 0), ("b", 0), ("c", 0)], SCHEMA))
    table.replace_splits(frame(spark, [("a", 1)], SCHEMA), splits=[("b",)])
    for value in (2, 3, 4):
        table.replace_splits(frame(spark, [("a", value)], SCHEMA))
    assert to_sorted_tuples(table.read()) == [("a", 4), ("c", 0)]
    assert to_sorted_tuples(table.read(before=4, splits=[("a",), ("z",)])) == [("a", 3)]
    assert len(list(tmp_path.glob("output/*/name_dir=a"))) == 2
