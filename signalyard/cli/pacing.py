"""Options shared by all streaming commands."""

from dataclasses import dataclass
from typing import Literal

from signalyard.streaming.runtime import StreamRun

FileFormat = Literal["parquet", "json", "text"]


@dataclass(frozen=True)
class TriggerOptions:
    """Micro-batch trigger interval; ``once`` processes the available data and then stops."""

    interval: str = "2 seconds"
    once: bool = False

    def run(
        self, checkpoint: str, output: str, watermark_delay: str | None = None
    ) -> StreamRun:
        """Create a ``StreamRun`` with these trigger options."""
        return StreamRun(
            checkpoint, output, None if self.once else self.interval, watermark_delay
        )
