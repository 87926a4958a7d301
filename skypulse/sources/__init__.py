"""Readers for the feed archive, the topic stream, the API responses, the history and the lake."""

from skypulse.sources.history import load_history, read_history_csv, sanitize_columns
from skypulse.sources.lake import empty_lake, load_scored_lake
from skypulse.sources.messages import (
    parse_messages,
    read_messages,
    read_messages_stream,
    read_topic_stream,
)

__all__ = [
    "empty_lake",
    "load_history",
    "load_scored_lake",
    "parse_messages",
    "read_history_csv",
    "read_messages",
    "read_messages_stream",
    "read_topic_stream",
    "sanitize_columns",
]
