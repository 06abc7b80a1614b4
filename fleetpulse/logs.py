"""Structured logging in JSON Lines format for log collectors."""

import json
import logging
from datetime import UTC, datetime


class JsonLinesFormatter(logging.Formatter):
    """Format log records as JSON, merging `extra={"details": ...}` into the top-level fields."""

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "time": datetime.fromtimestamp(record.created, UTC).isoformat(
                timespec="milliseconds"
            ),
            "level": record.levelname,
            "logger": record.name,
            "message": record.getMessage(),
            **getattr(record, "details", {}),
        }
        if record.exc_info:
            entry["error"] = self.formatException(record.exc_info)
        return json.dumps(entry, default=str)


def configure_json_logging(level: str) -> None:
    """Write this library's log records at `level` or above to stderr as JSON."""
    handler = logging.StreamHandler()
    handler.setFormatter(JsonLinesFormatter())
    logger = logging.getLogger(__package__)
    logger.handlers = [handler]
    logger.setLevel(level)
