import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from codeloom.session import build_session
    session = build_session("local[4]", app_name="codeloom-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def make_lines(spark, files):
    """list_lines rows from {list_path: [line, ...]}; line_no counts from 0."""
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "list_path string, line_no bigint, line string")


def write_tables(spark, tmp_path, **tables):
    """Write DataFrames as <name>.parquet under tmp_path and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def rows(df, *cols):
    """Sorted tuples of a DataFrame's rows (all columns when none named)."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def scale_dir(data_root, name):
    """Folder of one data scale under TEST_DATA_DIR; skips when it is missing."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} tables not present")
    return path
