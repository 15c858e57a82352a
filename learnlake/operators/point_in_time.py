"""Point-in-time joins that use only data from before each anchor row's timestamp.

Joining anchor rows directly to their history produces a Cartesian product within each key. Instead, both are
unioned and ordered by time, and running aggregates are evaluated at each anchor. The cost is that of a sort.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from learnlake.operators.frames import alias_columns, union_all, drop_null_keys
from learnlake.operators.timeline import add_running_aggregates
from learnlake.runtime.concurrency import map_concurrently


@dataclass(frozen=True)
class HistorySpec:
    """Historical rows to sum for each anchor with the same ``key`` and a timestamp strictly after their ``time``.

    Attributes:
        totals: Integer expressions to sum, keyed by output column name.
        within: Optional lookback window. Only rows at most this long before the anchor are included.
    """

    rows: DataFrame
    key: tuple[str, ...]
    time: str
    totals: Mapping[str, Column | str]
    within: timedelta | None = None

    @property
    def lags(self) -> tuple[int, ...]:
        """The offsets, in microseconds before an anchor, at which to evaluate the running totals."""
        return (
            (0,)
            if self.within is None
            else (0, self.within // timedelta(microseconds=1))
        )

    def steps(self) -> DataFrame:
        """Return each row's increments to the totals, with its timestamp as ``_at``."""
        non_null_df = drop_null_keys(self.rows, [*self.key, self.time])
        return non_null_df.select(
            *self.key, *alias_columns(_at=self.time, **self.totals)
        )


def compute_point_in_time_totals(
    anchors_df: DataFrame, time: str, histories: Sequence[HistorySpec]
) -> DataFrame:
    """Return the distinct anchors with the totals of all ``histories`` before their ``time``, defaulting to 0.

    Histories with the same key are computed together. A lookback window is the difference of two running totals.
    """

    def compute_totals_for_key(key: tuple[str, ...]) -> DataFrame:
        return _compute_lagged_totals(
            anchors_df,
            time,
            key,
            [history for history in histories if history.key == key],
        )

    keys = dict.fromkeys(history.key for history in histories)
    lagged_totals_df = union_all(
        map_concurrently(anchors_df.sparkSession, compute_totals_for_key, keys)
    )
    total_exprs = {
        name: " - ".join(
            f"coalesce(sum({name}) FILTER (WHERE _lag = {lag}), 0)"
            for lag in history.lags
        )
        for history in histories
        for name in history.totals
    }
    return lagged_totals_df.groupBy(*anchors_df.columns).agg(
        *alias_columns(**total_exprs)
    )


def as_of_join(
    anchors_df: DataFrame,
    versions_df: DataFrame,
    key: Sequence[str],
    time: str,
    columns: Sequence[str],
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns`` from the version valid at each anchor's ``time``, or nulls if there is none.

    Selects the key's version with the latest ``valid_from`` strictly before that time, breaking ties by the
    highest ``ties`` values, and uses it unless its ``valid_to`` has passed. An anchor at the exact time of
    a change therefore still gets the previous version.
    """
    version_struct = struct(
        "valid_from", *ties, "valid_to", struct(*columns).alias("content")
    )
    changes_df = drop_null_keys(versions_df, [*key, "valid_from"]).select(
        *key, *alias_columns(_at="valid_from", _version=version_struct)
    )
    latest_df = add_running_aggregates(
        anchors_df.withColumn("_at", col(time)),
        key,
        ["_at"],
        ["_version"],
        F.max,
        changes_df,
    )
    as_of_exprs = (
        f"if(_version.valid_to < _at, NULL, _version.content.{column}) AS {column}"
        for column in columns
    )
    return latest_df.selectExpr(*anchors_df.columns, *as_of_exprs)


def _compute_lagged_totals(
    anchors_df: DataFrame,
    time: str,
    key: Sequence[str],
    histories: Sequence[HistorySpec],
) -> DataFrame:
    """Return one row per anchor and ``_lag``, with the running totals as of ``time`` minus that lag."""
    lags_sql = ", ".join(
        dict.fromkeys(f"{lag}L" for history in histories for lag in history.lags)
    )
    lagged_df = anchors_df.selectExpr(
        "*", f"explode(array({lags_sql})) AS _lag"
    ).selectExpr("*", f"timestamp_micros(unix_micros({time}) - _lag) AS _at")
    measures = [name for history in histories for name in history.totals]
    return add_running_aggregates(
        lagged_df,
        key,
        ["_at"],
        measures,
        steps=union_all(history.steps() for history in histories),
    )
