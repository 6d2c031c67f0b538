"""Helpers for comparing results and inspecting query plans."""

import io
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from docketry.streaming.inputs import read_input_stream


class Tables(dict):
    """Lazily load the Parquet tables in a data folder as lists of dicts, keyed by table name."""

    def __init__(self, folder):
        super().__init__()
        self.folder = str(folder)

    def __missing__(self, name):
        return self.setdefault(
            name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        )

    def run_sql(self, sql):
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            return connection.execute(sql).fetchall()


def to_multiset(rows):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert expected, "nothing was expected, so the comparison shows nothing"
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]!r:.900}; missing {missing[:3]!r:.900}"


def assert_exact_split(strata_and_splits, proportion=0.9):
    pairs = list(strata_and_splits)
    assert {split for _, split in pairs} <= {"train", "test"}
    train_counts = Counter(stratum for stratum, split in pairs if split == "train")
    for stratum, size in Counter(stratum for stratum, _ in pairs).items():
        assert train_counts[stratum] == round(proportion * size), stratum


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def session_setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def _collect_job_ids(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return sc.statusTracker().getJobIdsForGroup(job_group)


def count_spark_jobs(spark, action):
    """Run an action and return the number of Spark jobs it triggers."""
    return len(_collect_job_ids(spark, action))


def get_max_stage_tasks(spark, action):
    """Run an action and return the maximum task count across its stages."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in _collect_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def write_files(folder, contents):
    """Write text files under a local ``Folder`` as UTF-8, without newline translation."""
    for name, content in contents.items():
        path = Path(folder.path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def read_files(folder):
    """Return the bytes of every file under a local ``Folder``, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(folder.path).rglob("*")
        if path.is_file()
    }


def run_with_restart(folder, tables, name, start_query):
    """Stream the second half of a table, delete the batch's commit file to force a replay, then restart with the first half."""
    table = pq.read_table(f"{tables.folder}/{name}.parquet")
    input_dir = folder / "inbox"
    output_dir = folder / "output"
    input_dir.create()
    pq.write_table(table[len(table) // 2 :], f"{input_dir.path}/later.parquet")
    start_query(read_input_stream(input_dir, name), output_dir).awaitTermination()
    (commit_file,) = Path(output_dir.path).rglob("commits/0")
    commit_file.unlink()
    commit_file.with_name(".0.crc").unlink(missing_ok=True)

    pq.write_table(table[: len(table) // 2], f"{input_dir.path}/earlier.parquet")
    restarted_query = start_query(read_input_stream(input_dir, name), output_dir)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]
    return output_dir
