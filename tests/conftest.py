from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from emberline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("emberline-tests", "local[*]", {"spark.sql.shuffle.partitions": "8"})
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch(spark):
    """A fresh folder below the session's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = base.removeprefix("file:")

    def make(label: str) -> str:
        return os.path.join(base, f"test-{label}-{uuid.uuid4().hex[:10]}")

    return make


def rows(df, *cols):
    """Result rows as sorted tuples (NULLs first), for order-free checks."""
    picked = df.select(*cols) if cols else df
    out = [tuple(r) for r in picked.collect()]
    return sorted(out, key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))
