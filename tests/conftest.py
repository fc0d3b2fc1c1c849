"""Shared fixtures: one local Spark session and a fresh work folder."""

from __future__ import annotations

import tempfile

import pytest

from ledgerframe.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(str(work / "checkpoints"))
    yield session


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="lf-test-")
