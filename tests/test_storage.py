"""Tests for input tables, versioned folders, the upsert table and the shared working folder."""

import shutil
from itertools import permutations
from unittest.mock import Mock

import pytest

from docketry.plans.current_table import UpsertTable
from docketry.plans.deliveries import write_review_records, read_review_records
from docketry.session import get_shared_folder, create_small_dataframe
from docketry.sources.folder import Folder, encode_path_segment
from docketry.sources.tables import estimate_repartition_count
from tests.support import assert_same_rows

UPSERT_BATCHES = (
    [("a", 1, 1, "red"), ("b", 5, 2, "red"), (None, 1, 3, "red")],
    [("a", 2, 4, None), ("b", 4, 5, "blue"), ("c", None, 6, "green")],
    [("c", None, 7, "red"), (None, 1, 8, "red")],
)
EXPECTED_CURRENT_ROWS = [("a", 2, 4, None), ("b", 5, 2, "red"), ("c", None, 7, "red")]


def make_batch_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "id string, changed_at int, row_id bigint, colour string"
    )


@pytest.mark.parametrize("order", list(permutations(UPSERT_BATCHES))[::5])
def test_merge_is_order_independent_and_idempotent(spark, folder, order):
    table = UpsertTable(
        folder, "id", "changed_at", count_by=("colour",), snapshot_every=2
    )
    for rows in (*order, order[0]):
        table.merge(make_batch_df(spark, rows))
    assert_same_rows(table.read().collect(), EXPECTED_CURRENT_ROWS)
    assert_same_rows(
        table.set_aside().collect(), [(None, 1, 3, "red"), (None, 1, 8, "red")]
    )
    assert_same_rows(table.counts().collect(), [(None, 1), ("red", 2)])
    assert (folder.latest() / "changes").read_table().isEmpty()


def test_superseded_tables_can_be_removed(spark, folder):
    table = UpsertTable(
        folder, "id", "changed_at", count_by=("colour",), snapshot_every=1
    )
    for rows in (*UPSERT_BATCHES[:2], UPSERT_BATCHES[0]):
        table.merge(make_batch_df(spark, rows))
    superseded_paths = [stale_folder.path for stale_folder in table.superseded()]
    assert sum(path.endswith("snapshot") for path in superseded_paths) == 1
    for path in superseded_paths:
        shutil.rmtree(path)
    table.merge(make_batch_df(spark, UPSERT_BATCHES[2]))
    assert_same_rows(table.read().collect(), EXPECTED_CURRENT_ROWS)
    assert_same_rows(table.counts().collect(), [(None, 1), ("red", 2)])


def test_latest_version_is_found_in_logarithmic_lookups(folder, monkeypatch):
    for number in range(70):
        with folder.publish() as version:
            version.write_json("number.json", number)
    lookups, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder, "exists", lambda self: lookups.append(self) or original_exists(self)
    )
    assert folder.latest().read_json("number.json") == 69
    assert len(lookups) <= 16


def test_temporary_folder_is_deleted_on_exception(spark):
    with pytest.raises(OSError), Folder.temporary(spark, "trial") as temp_folder:
        assert temp_folder.store(spark.range(3)).count() == 3
        raise OSError
    assert not temp_folder.exists()


def test_failed_merge_can_be_retried(spark, folder, monkeypatch):
    table = UpsertTable(folder, "id", "changed_at", count_by=("colour",))
    table.merge(make_batch_df(spark, UPSERT_BATCHES[0]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "docketry.plans.current_table.moved_counts", Mock(side_effect=OSError)
        )
        table.merge(make_batch_df(spark, UPSERT_BATCHES[1] + UPSERT_BATCHES[2]))
    assert_same_rows(table.read().collect(), UPSERT_BATCHES[0][:2])

    table.merge(make_batch_df(spark, UPSERT_BATCHES[1] + UPSERT_BATCHES[2]))
    assert_same_rows(table.read().collect(), EXPECTED_CURRENT_ROWS)
    assert_same_rows(table.counts().collect(), [(None, 1), ("red", 2)])


def test_uncommitted_version_is_never_read(folder):
    with pytest.raises(FileNotFoundError):
        folder.latest()
    with folder.publish() as version:
        version.write_json("note.json", "first")
    with pytest.raises(OSError), folder.publish() as version:
        version.write_json("note.json", "second")
        raise OSError
    assert folder.latest().read_json("note.json") == "first"


def test_encoded_path_segments_are_unique_non_hidden_and_path_safe():
    names = ["", "%", "..", ".", "_a", "%5Fa", "a/b", "a%2Fb", "a*", "{a}", "é", "a:b"]
    encoded_names = [encode_path_segment(name) for name in names]
    assert len(set(encoded_names)) == len(names)
    assert all(
        name and name[0] not in "._" and not set(name) & set("/*{}:")
        for name in encoded_names
    )


def test_incomplete_records_are_written_for_review_with_reason(spark, folder):
    texts = ["JAIL 3 DAYS", "JAIL", "3 DAYS", None]
    schema = "row_id bigint, sentence_id string, source string, text string"
    write_review_records(
        folder,
        create_small_dataframe(
            spark,
            [(row_id, "s", "a", text) for row_id, text in enumerate(texts)],
            schema,
        ),
    )
    review_rows = read_review_records(folder).select("text", "reason").collect()
    assert_same_rows(
        review_rows, [("JAIL", "type_only"), ("3 DAYS", "term_only"), (None, "neither")]
    )


@pytest.mark.parametrize(
    ("files", "megabytes", "tasks"),
    [
        (1, 0.01, None),
        (1, 50, 64),
        (40, 50, None),
        (1, 10**6, None),
        (10**6, 10**8, None),
    ],
)
def test_repartitions_only_tables_that_would_leave_cores_idle(files, megabytes, tasks):
    table = Mock(**{"files_and_bytes.return_value": (files, int(megabytes * 2**20))})
    table.spark.sparkContext.defaultParallelism = 64
    assert estimate_repartition_count(table) == tasks


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///work"
    assert get_shared_folder(mock_spark) == "hdfs:///work"
