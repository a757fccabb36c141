"""Helpers for building feed events with timestamps relative to a fixed midnight."""

from datetime import UTC, datetime, timedelta

MIDNIGHT = datetime(2019, 9, 24)
MIDNIGHT_MS = int(MIDNIGHT.replace(tzinfo=UTC).timestamp()) * 1000


def minute(offset_minutes: int) -> datetime:
    return MIDNIGHT + timedelta(minutes=offset_minutes)


def make_event(
    event_id: int, offset_seconds: int, event_type: str = "show", user: int | None = 1
) -> tuple:
    ts = MIDNIGHT_MS + offset_seconds * 1000
    return (
        event_id,
        "18-25",
        event_type,
        1,
        "pets",
        "article",
        1,
        "news",
        "blog",
        ts,
        user,
    )


def make_event_at(event_id: int, ts: int) -> tuple:
    return *make_event(event_id, 0)[:-2], ts, 1


# One timestamp in 2099, two in microseconds, one before 1970, and one in nanoseconds.
OUTLIER_TIMESTAMPS = [
    4_070_908_800_000,
    MIDNIGHT_MS * 1000,
    MIDNIGHT_MS * 999,
    -(10**14),
    10**18,
]
