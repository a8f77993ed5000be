"""The session helper's defaults and overrides."""

from laneflow.session import DEFAULTS, build_session


def test_defaults_enable_adaptive_execution():
    assert DEFAULTS["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULTS["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert DEFAULTS["spark.sql.streaming.stateStore.providerClass"].endswith(
        "RocksDBStateStoreProvider")


def test_build_session_applies_sql_overrides(spark):
    keys = ["spark.sql.shuffle.partitions", *DEFAULTS]
    previous = {k: spark.conf.get(k, None) for k in keys}
    try:
        session = build_session(spark_sql_shuffle_partitions="16")
        assert session.conf.get("spark.sql.shuffle.partitions") == "16"
        assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            elif spark.conf.isModifiable(key):
                spark.conf.set(key, value)
