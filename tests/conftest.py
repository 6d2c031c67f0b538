"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables at each scale factor."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.plans.workspace import Workspace
from docketry.session import build_session
from docketry.sources.folder import Folder
from tests.odd_rows import build_edge_case_rows
from tests.support import Tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # The tests run many short jobs, for which the JVM's optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return sample tables that are large enough to train on."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return the smallest sample tables with edge-case rows appended to each."""
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in build_edge_case_rows().items():
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
        )
        if name == "word_vectors":
            table = table.filter(
                [
                    word not in {row["word"] for row in rows}
                    for word in table["word"].to_pylist()
                ]
            )
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return Tables(folder)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def workspace(folder):
    return Workspace(folder / "workspace")
