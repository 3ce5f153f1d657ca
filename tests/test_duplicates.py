"""Repeated transaction ids. The rows are made up for the test."""

import datetime as dt

from cardwatch import schemas
from cardwatch.operators.quality import duplicate_transactions

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_rows_are_counted_without_being_multiplied(spark):
    def row(trx_id, amount=None, late=0):
        return (trx_id, "A", "C", None, amount, BASE, BASE + dt.timedelta(hours=late))

    rows = [row("once"), row("repeat"), row("repeat"), row("resent"), row("resent", late=1), row("reused"), row("reused", 5.0), row("reused", 5.0)]
    found = duplicate_transactions(spark.createDataFrame(rows, schemas.CARD_TRX))
    assert sorted(map(tuple, found.collect())) == [("repeat", 2, 1, 1), ("resent", 2, 2, 1), ("reused", 3, 2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and plan.count("Repartition") == 1
