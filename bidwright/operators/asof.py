"""As-of join: match each event to the record in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, expr

from bidwright.operators.running import max_preceding, with_running_aggregates
from bidwright.sources.scratch import stage


def as_of_join(
    events: DataFrame,
    records: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    event_id_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the group's latest record at or before each event's ``time_col``.

    Timestamp ties resolve to the greatest value, and an event before all records gets null.
    Both inputs are unioned into one timeline per group, which avoids a many-to-many join.
    """
    timeline = events.unionByName(
        records.select(*group_cols, time_col, value_col), allowMissingColumns=True
    )
    record = expr(f"IF({event_id_col} IS NULL, struct({time_col}, {value_col}), NULL)")
    order_by = [time_col, asc_nulls_first(event_id_col), value_col]
    return (
        with_running_aggregates(
            stage(timeline), group_cols, order_by, {"_in_force": max_preceding(record)}
        )
        .filter(f"{event_id_col} IS NOT NULL")
        .select(*events.columns, f"_in_force.{value_col}")
    )
