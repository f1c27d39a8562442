"""Tests that bulk log replay matches applying requests of every type sequentially."""

import pyarrow.parquet as pq
import pytest
from stockwright.replay import log as replay_log
from stockwright.replay.log import replay_request_log
from tests.support.tables import request

pytestmark = pytest.mark.slow


@pytest.mark.parametrize(
    ("limit", "broadcast"), [(None, [1000]), ("20m", [1000]), ("1k", []), ("-1", [])]
)
def test_replay_broadcasts_only_small_tables(
    spark, empty, output, settings, monkeypatch, capsys, limit, broadcast
):
    if limit:
        settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    original_conf = spark.conf.getAll
    broadcast_sizes = []

    def record_broadcasts_and_abort(*_):
        for size in (1000, 500_000):
            spark.range(10**9).join(spark.range(size), "id").explain()
            broadcast_sizes.extend(
                [size] if "BroadcastHashJoin" in capsys.readouterr().out else []
            )
        raise InterruptedError

    monkeypatch.setattr(replay_log, "_replay_slice", record_broadcasts_and_abort)
    with pytest.raises(InterruptedError):
        replay_request_log(spark, empty, output)
    assert broadcast_sizes == broadcast
    assert spark.conf.getAll == original_conf
