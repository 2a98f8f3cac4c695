from pitchside.config import session_settings


def test_partitions_scale_with_input():
    small = session_settings(10 << 30)
    large = session_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 655360
    assert large["spark.sql.adaptive.enabled"] == "true"
