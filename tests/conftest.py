from __future__ import annotations

import os
from unittest import mock

import pytest

from linkloom import runtime
from linkloom.operators import skew, tiles
from tests.awkward_data import build_edge_case_tables
from tests.support import write_tables

DEFAULT_SCALE = "sf0.001"


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default=DEFAULT_SCALE, help="the sample under TEST_DATA_DIR"
    )
    parser.addoption("--thorough", action="store_true", help="also run the long sweeps")


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", False):
        config.hook.pytest_deselected(
            items=[item for item in items if "thorough" in item.keywords]
        )
        items[:] = [item for item in items if "thorough" not in item.keywords]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = runtime.build_session(
        "linkloom-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one that is far from UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the path to a generated encyclopedia dataset with realistic data quality issues."""
    scale = request.config.getoption("--scale", DEFAULT_SCALE)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset consisting mostly of edge cases and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture
def hot_keys(monkeypatch):
    """Lower the skew thresholds so that frequent keys in small tables trigger salting."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3)
    monkeypatch.setattr(skew, "HOT_TASK_LOAD", 0.2)
    monkeypatch.setattr(runtime, "MIN_ROWS_PER_TASK", 100)


@pytest.fixture
def on_tiles(monkeypatch):
    """Return a helper that calls a function with graph tiling forced and asserts it was used."""

    def run_tiled(func, *args, **kwargs):
        with monkeypatch.context() as patch:
            patch.setattr(tiles, "MIN_EDGES", 1)
            patch.setattr(tiles, "EDGES_PER_TILE", 100)
            original_advance = tiles.TiledGraph.advance
            with mock.patch.object(
                tiles.TiledGraph, "advance", autospec=True
            ) as advance_spy:
                advance_spy.side_effect = original_advance
                result = func(*args, **kwargs)
        assert advance_spy.called
        return result

    return run_tiled
