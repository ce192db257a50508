"""Settings shared by the ranking jobs. All durations are in milliseconds."""

from __future__ import annotations

import math
from dataclasses import dataclass

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class Windows:
    """Half-open event-time windows of ``size_ms``, starting at every multiple of ``slide_ms``."""

    size_ms: int = 5 * MINUTE_MS
    slide_ms: int = MINUTE_MS

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError(
                f"the slide ({self.slide_ms} ms) must be positive and "
                f"no longer than the window ({self.size_ms} ms)"
            )

    @property
    def pane_ms(self) -> int:
        """The pane duration: the longest interval that evenly divides both size and slide."""
        return math.gcd(self.size_ms, self.slide_ms)

    @property
    def tumbling(self) -> Windows:
        """Tumbling (non-overlapping) windows whose size equals the slide interval."""
        return Windows(self.slide_ms, self.slide_ms)


@dataclass(frozen=True)
class Settings:
    """Windowing, ranking, deduplication and late-data settings.

    Attributes:
        windows: The event-time windows to aggregate and rank.
        top_n: The maximum rank to publish. Ties can produce more than this many entries.
        watermark_delay_ms: How far the watermark lags the maximum event time seen.
        repeat_memory_ms: The deduplication state TTL per trade, measured in arrival time.
        grace_ms: The allowed lateness after a window closes, for jobs that emit revisions.
    """

    windows: Windows = Windows()
    top_n: int = 20
    watermark_delay_ms: int = 5 * SECOND_MS
    repeat_memory_ms: int = 10 * MINUTE_MS
    grace_ms: int = 2 * MINUTE_MS

    def __post_init__(self) -> None:
        for name in ("top_n", "watermark_delay_ms", "grace_ms"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if self.repeat_memory_ms <= 0:
            raise ValueError("repeat_memory_ms must be positive")


DEFAULT_SETTINGS = Settings()
