"""Point-in-time snapshots of the history with lags and targets, updated incrementally to avoid repeated full shuffles."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    timestamp_seconds,
    xxhash64,
)

from dustline.domain import REPORT_KEY, SERIES_KEY
from dustline.functions.times import DAY, HOUR, shift_time
from dustline.operators.groups import MAX_BROADCAST_ROWS, join_summary
from dustline.plans.forecast.examples import HORIZON, LAGS, with_lags_and_target
from dustline.plans.history import get_latest_versions
from dustline.session import create_app_scratch_folder, save

# Maximum age at which a snapshot is reused. Older snapshots would require too much recomputation.
MAX_AGE = DAY

# Nearly every series gets updates to windows this recent, so only series with older corrections are tracked.
_RECENT_PERIOD = HOUR


class HistorySnapshot:
    """The latest version of each window published before ``end`` (epoch seconds), materialized with lags and target."""

    def __init__(self, history: DataFrame, end: int):
        self._end = end
        self._folder = create_app_scratch_folder(history.sparkSession)
        published = _filter_published_before(history, end)
        self._checksum = _checksum(published)
        self._windows = save(
            _build_lagged_windows(published), (self._folder / "rows").path
        )

    def serves(self, history: DataFrame, end: int) -> bool:
        """Return whether ``end`` is within ``MAX_AGE`` after the snapshot and its source reports are unchanged."""
        is_fresh = 0 <= end - self._end <= MAX_AGE.total_seconds()
        return (
            is_fresh
            and _checksum(_filter_published_before(history, self._end))
            == self._checksum
        )

    def advanced(self, history: DataFrame, end: int) -> DataFrame:
        """Return the snapshot rows incrementally updated to ``end``. Requires ``serves(history, end)`` to be true.

        A report affects its own window, the target of an earlier one and the lags of later ones. Each series is therefore
        recomputed from one horizon before its earliest new report, and older rows are read from the saved snapshot.
        """
        if end == self._end:
            return self._windows
        published = _filter_published_before(history, end)
        snapshot_ts = _timestamp_literal(self._end)
        start = col("window_start")
        recent_cutoff = shift_time(snapshot_ts, -_RECENT_PERIOD)
        corrections = published.filter(
            (col("publish_ts") >= snapshot_ts) & (start < recent_cutoff)
        )
        corrected_series = save(
            corrections.groupBy(*SERIES_KEY).agg(F.min(start).alias("_earliest"))
        )
        if corrected_series.count() > MAX_BROADCAST_ROWS:
            return save(_build_lagged_windows(published))

        def filter_with_corrections(df: DataFrame, condition: Column) -> DataFrame:
            return (
                join_summary(df, broadcast(corrected_series), SERIES_KEY, "left")
                .filter(condition)
                .drop("_earliest")
            )

        recompute_from = shift_time(coalesce("_earliest", recent_cutoff), -HORIZON)
        recomputed = _build_lagged_windows(
            filter_with_corrections(
                published, start >= shift_time(recompute_from, min(LAGS.values()))
            )
        )
        return filter_with_corrections(
            self._windows, start < recompute_from
        ).unionByName(
            save(filter_with_corrections(recomputed, start >= recompute_from))
        )

    def discard(self) -> None:
        self._folder.remove_if_temporary()


def _timestamp_literal(epoch_seconds: int) -> Column:
    return timestamp_seconds(lit(epoch_seconds))


def _filter_published_before(history: DataFrame, end: int) -> DataFrame:
    return history.filter(col("publish_ts") < _timestamp_literal(end))


def _build_lagged_windows(history: DataFrame) -> DataFrame:
    return with_lags_and_target(
        get_latest_versions(history).select(*REPORT_KEY, "pollution_level"), LAGS
    )


def _checksum(history: DataFrame) -> Row:
    row_hash = xxhash64("record_id", *REPORT_KEY, "pollution_level")
    return history.agg(
        count("*"), bit_xor(row_hash), F.sum(shiftright(row_hash, 40))
    ).first()
