"""Structured Streaming jobs that incrementally update output tables as files arrive."""

from flatsift.streaming.jobs import (
    stream_base_listings,
    stream_clean_listings,
    stream_listing_states,
    stream_quick_withdrawals,
    stream_repost_sessions,
    stream_weekly_supply,
)

__all__ = [
    "stream_base_listings",
    "stream_clean_listings",
    "stream_weekly_supply",
    "stream_repost_sessions",
    "stream_listing_states",
    "stream_quick_withdrawals",
]
