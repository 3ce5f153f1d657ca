"""Machines that a registry update moves. Machines are made up for the test."""

from cardwatch import schemas
from cardwatch.operators.alerts import alerts_at, moved_machines


def test_only_alerts_at_moved_machines_are_compared(spark):
    def registry(*places):
        return spark.createDataFrame([(a, "n", "t", "", lat, lon) for a, lat, lon in places], schemas.ATM_SITES)

    before = registry(("same", 1.0, 1.0), ("moved", 1.0, 1.0), ("gone", 2.0, 2.0), ("twice", 3.0, 3.0), ("nowhere", None, None))
    after = registry(("same", 1.0, 1.0), ("moved", 1.0, 9.0), ("twice", 3.0, 3.0), ("twice", 3.0, 3.0), ("nowhere", None, None), ("new", 4.0, 4.0))
    moved = moved_machines(before, after)
    assert sorted(r["atm_id"] for r in moved.collect()) == ["gone", "moved", "new"]
    alerts = spark.createDataFrame([(("same",), ("twice",)), (("same",), ("new",)), (("moved",), ("gone",))], "t1 struct<atm_id: string>, t2 struct<atm_id: string>")
    assert sorted((r["t1"][0], r["t2"][0]) for r in alerts_at(alerts, moved).collect()) == [("moved", "gone"), ("same", "new")]
