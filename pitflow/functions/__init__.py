"""Column expressions shared by every layer.  All are built-in Spark expressions (no UDFs)."""

from pitflow.functions.columns import (ACCEPTED_MATERIALS, CYCLE_ANOMALY_MINUTES, DUMP_TYPE_KEYWORDS,
                                       STATUS_SEQUENCE, add_seconds, boundary_diff, classify_contains,
                                       clean_string, cycle_anomaly, cycle_time, deleted_flag, epoch,
                                       epoch_micros_to_ts, epoch_millis_to_ts, event_time, floor_div,
                                       hundredths_mean, round_div, round_ratio, shift_of,
                                       status_order, surrogate_key, trip_block, truncate_ts, ts_to_epoch_micros,
                                       ts_to_epoch_millis, unit_index)

__all__ = [
    "ACCEPTED_MATERIALS", "CYCLE_ANOMALY_MINUTES", "DUMP_TYPE_KEYWORDS", "STATUS_SEQUENCE", "add_seconds",
    "boundary_diff", "classify_contains", "clean_string", "cycle_anomaly", "cycle_time", "deleted_flag",
    "epoch", "epoch_micros_to_ts", "epoch_millis_to_ts", "event_time", "floor_div", "hundredths_mean",
    "round_div", "round_ratio", "shift_of", "status_order", "surrogate_key", "trip_block", "truncate_ts",
    "ts_to_epoch_micros", "ts_to_epoch_millis", "unit_index",
]
