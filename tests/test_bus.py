import pytest

from scoreflow.sources.bus import SUBSCRIPTIONS, bus_stream


def stored(spark, root):
    return sorted((r.msg_id is None, r.msg_id or 0, bytes(r.payload)) for r in spark.read.parquet(f"{root}/messages").collect())


def test_needs_a_known_name(spark, tmp_dir):
    spark.createDataFrame([("s", "t")], SUBSCRIPTIONS).write.parquet(f"{tmp_dir}/subscriptions")
    with pytest.raises(ValueError, match="name a topic"):
        bus_stream(spark, tmp_dir)
    with pytest.raises(ValueError, match="no subscription"):
        bus_stream(spark, tmp_dir, topic="t", subscription="x")
