"""Time-based split into training and holdout months for forecast evaluation."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Holdout:
    """Train through the month of `cutoff`; hold out the `horizon` months after it.

    The end of the holdout is also the last month that reports treat as complete.
    """

    cutoff: date = date(2018, 5, 31)
    horizon: int = 3

    def month(self, offset: int) -> date:
        """Return the first day of the month `offset` months after the cutoff month."""
        year, month = divmod(self.cutoff.year * 12 + self.cutoff.month - 1 + offset, 12)
        return date(year, month + 1, 1)

    @property
    def last_training_month(self) -> date:
        return self.month(0)

    @property
    def first_month(self) -> date:
        return self.month(1)

    @property
    def last_month(self) -> date:
        return self.month(max(self.horizon, 0))

    @property
    def last_day(self) -> date:
        return self.month(max(self.horizon, 0) + 1) - timedelta(days=1)


DEFAULT_HOLDOUT = Holdout()
