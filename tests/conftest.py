"""Shared test fixtures, including the Spark session and a small catalog."""

import pytest

from listening_enrich import Catalog, build_session
from tests.helpers import make_catalog, track


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Tests run each plan once on a few rows, so the C2 JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def catalog(spark) -> Catalog:
    """Build a small catalog. All artists and titles in the tests are fictional."""
    return make_catalog(
        spark,
        tracks=[
            track("t1", "Harbor", "Ada", rank=2),
            track("t2", "Kiln", "Bo", "Ada"),
            track("t3", "Dont Go", "Bo"),
            track("t4", "Moss Live", "Cy"),
        ],
        features=[
            {
                "track_id": "t1",
                "valence": 0.25,
                "musical_key": 5,
                "duration_ms": 1000,
                "uri": "u",
            },
            {"track_id": "t2", "valence": 0.75, "duration_ms": 2000},
        ],
        artists=[
            ("id-Ada", ["slow folk", None, "slow folk", "dub"], 70),
            ("id-Bo", [], None),
        ],
    )
