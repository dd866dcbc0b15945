"""Shared fixtures: one local Spark session and the small movie fixture."""

import datetime as dt
import os
import tempfile

import pytest

from marquee.schemas import MOVIES_RAW, RATING_ANSWERS, RATING_LOG, TAG_LOG
from marquee.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "marquee-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def ts(seconds):
    return None if seconds is None else dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="session")
def movies_raw(spark):
    rows = [
        (1, "The Long Road (1984)", "Drama|Crime"),
        (2, "Harbor, The (1989)", "Drama|Drama"),
        (3, "Theory of Rain (Regen) (2000) ", "Docudrama"),
        (4, "Into the Fog (1980)", "Comedy|"),
        (5, "The Long Road (1990)", "Action"),
        (6, 'Say "When", Sam (1984)', "(no genres listed)"),
        (7, "Quiet (1979)", "Drama"),
    ]
    return spark.createDataFrame(rows, MOVIES_RAW)


@pytest.fixture(scope="session")
def rating_log(spark):
    # (userid, movieid, rating, epoch seconds, load_batch); the second row
    # replaces the first, and movie 99 is not in the catalog.
    rows = [
        (1, 1, 2.0, 1000, 1),
        (1, 1, 4.5, 2000, 1),
        (1, 2, 3.5, 2000, 1),
        (1, 3, 5.0, 2000, 1),
        (2, 1, 4.0, 3000, 1),
        (2, 2, 0.5, 3000, 1),
        (3, 1, 3.5, 4000, 1),
        (3, 99, 3.0, 4000, 1),
    ]
    return spark.createDataFrame([(u, m, r, ts(t), b) for u, m, r, t, b in rows], RATING_LOG)


@pytest.fixture(scope="session")
def tag_log(spark):
    rows = [
        (1, 1, "Oscar (Best Picture)", 1000),
        (1, 1, "Oscar (Best Picture)", 1001),
        (1, 1, "slow, long", 1002),
        (2, 5, "Oscar (Best Picture)", 1000),
        (4, 2, "oscar (best picture)", 1000),
        (4, 99, "lost", 1000),
    ]
    return spark.createDataFrame([(u, m, g, ts(t)) for u, m, g, t in rows], TAG_LOG)


@pytest.fixture(scope="session")
def answers(spark):
    rows = [(0, 1, "5"), (0, 2, "0"), (0, 3, "1"), (0, 4, "7"), (0, 5, "x"), (0, 6, "3.5")]
    return spark.createDataFrame(rows, RATING_ANSWERS)
