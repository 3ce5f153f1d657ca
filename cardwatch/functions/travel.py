"""Speed and labels of a pair of transactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def implied_speed_kmh(distance_km: Column, minutes: Column) -> Column:
    """Distance over elapsed hours, with IEEE semantics made explicit.

    Spark's ANSI mode raises on division by zero, so the zero-minute cases are spelt out:
    a positive distance in zero minutes is +Infinity (the strongest alert), zero distance in zero
    minutes is undefined (NULL), and an unknown distance stays NULL. NULL never passes a filter.
    """
    return (
        F.when(minutes > 0, distance_km / (minutes.cast("double") / F.lit(60.0)))
        .when(distance_km > 0, F.lit(float("inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def pair_label(first_id: Column, second_id: Column) -> Column:
    """``first-second`` transaction ids; a label only, since ids may repeat or contain '-'."""
    return F.concat(first_id, F.lit("-"), second_id)
