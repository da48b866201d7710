"""Windowing and allowed-lateness policy for payment aggregation."""

from dataclasses import dataclass

from pyspark.sql import Column

from paytally.functions.times import floor_to, plus_seconds


@dataclass(frozen=True)
class WindowPolicy:
    """Size and allowed lateness of tumbling event-time windows.

    Windows are epoch-aligned, with an inclusive start and an exclusive end. A window can be revised until its
    allowed lateness has elapsed, measured from the window end rather than the event time.
    """

    window_seconds: int = 60
    lateness_seconds: int = 120

    def __post_init__(self) -> None:
        if not isinstance(self.window_seconds, int) or not isinstance(
            self.lateness_seconds, int
        ):
            raise TypeError("window_seconds and lateness_seconds must be whole numbers")
        if self.window_seconds <= 0:
            raise ValueError(
                f"window_seconds must be positive, got {self.window_seconds}"
            )
        if self.lateness_seconds < 0:
            raise ValueError(
                f"lateness_seconds must not be negative, got {self.lateness_seconds}"
            )

    def window_start(self, timestamp: Column | str = "event_time") -> Column:
        """Return the start of the window containing `timestamp`."""
        return floor_to(timestamp, self.window_seconds)

    def window_end(self, start: Column | str = "window_start") -> Column:
        """Return the end of the window beginning at `start`."""
        return plus_seconds(start, self.window_seconds)

    def deadline(self, start: Column | str = "window_start") -> Column:
        """Return the lateness cutoff (window end plus allowed lateness) for the window beginning at `start`."""
        return plus_seconds(start, self.window_seconds + self.lateness_seconds)


DEFAULT_POLICY = WindowPolicy()
