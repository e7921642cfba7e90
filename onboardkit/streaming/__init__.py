"""Structured Streaming jobs over the transaction log.

Transactions land continuously; these jobs keep derived tables current as
rows arrive, with progress and operator state checkpointed so a stopped or
failed job resumes with no row lost or counted twice.
"""

from onboardkit.streaming.daily_activity import daily_activity_stream, run_daily_activity
from onboardkit.streaming.habit_alerts import habit_reached_stream, run_habit_alerts
from onboardkit.streaming.metrics_refresh import metrics_stream_refresh, run_metrics_refresh
from onboardkit.streaming.source import transaction_stream

__all__ = [
    "daily_activity_stream", "habit_reached_stream", "metrics_stream_refresh",
    "run_daily_activity", "run_habit_alerts", "run_metrics_refresh", "transaction_stream",
]
