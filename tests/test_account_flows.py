"""Daily payment flows from streams that stop, restart, and deliver payments late and twice."""

from __future__ import annotations

import datetime

from weftgraph.streaming import flows

DAY = 86_400


def payment(source, target, time, amt, trade=1):
    return source, target, time, amt, "s", trade, None, None


# Made-up payments; each list is one delivery.
TRANSFERS = [[payment(1, 2, 10, 0.1), payment(1, 2, 10, 0.1), payment(3, 3, DAY, None)],
             [payment(1, 2, 10, 0.1), payment(2, 1, DAY - 1, -0.3), payment(1, 2, 10, 0.1, trade=2)]]
CARDS = [[payment(1, 2, 10, 0.1)], [payment(9, 1, -1, 5.0), payment(None, 1, 20, 2.0)]]
WANTED = {(1, 0): (3, 2, 0.3, 1.7), (2, 0): (1, 3, -0.3, 0.3), (3, 1): (1, 1, 0.0, 0.0),
          (9, -1): (1, 0, 5.0, 0.0), (1, -1): (0, 1, 0.0, 5.0)}


def found(spark, folder):
    start = datetime.date(1970, 1, 1)
    return {(r.id, (r.day - start).days): (r.sent, r.received, r.sent_amt, r.received_amt)
            for r in flows.latest_flows(spark, f"{folder}/out").collect()}


def run(spark, folder):
    tables = {name: flows.payment_stream(spark, f"{folder}/{name}", 1) for name in ("transfers", "cards")}
    flows.run_flow_stream(tables, f"{folder}/out", f"{folder}/checkpoint")


def test_flows_stay_exact_over_restarts_late_and_repeated_payments(spark, tmp_path):
    for transfers, cards in [*zip(TRANSFERS, CARDS), (TRANSFERS[0], CARDS[0])]:  # the first delivery comes again
        for name, rows in (("transfers", transfers), ("cards", cards)):
            spark.createDataFrame(rows, flows.PAYMENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        run(spark, tmp_path)
    assert found(spark, tmp_path) == WANTED
    run(spark, tmp_path)  # nothing new
    assert found(spark, tmp_path) == WANTED
