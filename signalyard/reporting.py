"""Structured logging of job metrics such as sizes, errors and progress."""

import json
import logging
from typing import Any

LOGGER = logging.getLogger("signalyard.reports")


def report(subject: str, **figures: Any) -> None:
    """Log ``subject`` and its JSON-encoded metrics on one line.

    Handlers can also read the raw metrics from ``record.figures``.
    """
    payload = json.dumps(figures, default=str, ensure_ascii=False)
    LOGGER.info(
        "%s %s", subject, payload, extra={"subject": subject, "figures": figures}
    )


def enable_report_logging() -> None:
    """Enable report logging, falling back to stderr if no handlers are configured."""
    LOGGER.setLevel(logging.INFO)
    if not LOGGER.hasHandlers():
        handler = logging.StreamHandler()
        handler.setFormatter(logging.Formatter("%(asctime)s %(message)s"))
        LOGGER.addHandler(handler)
