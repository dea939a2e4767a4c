"""The bot rule: an IP is a bot when all three of its metrics exceed limits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BotRules:
    """Limits of the bot rule and the timing of detection.

    Each comparison is strict: an IP is a bot when its event count, its
    distinct category count and its views-per-click ratio all exceed the
    limits.  ``window`` and ``slide`` shape the sliding windows that the
    streaming detector profiles; ``ttl`` is how long a blacklist entry lives
    after its last write.
    """

    events_limit: int = 5
    categories_limit: int = 4
    ratio_limit: float = 3.0
    window: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=1)
    ttl: timedelta = timedelta(days=5)

    def is_bot(self, events: str = "events", categories: str = "categories",
               ratio: str = "view_click_ratio") -> Column:
        """Boolean column: the rule holds for the row's metrics.

        A null ratio (an IP without clicks) never passes.
        """
        return (
            (F.col(events) > F.lit(self.events_limit))
            & (F.col(categories) > F.lit(self.categories_limit))
            & F.coalesce(F.col(ratio) > F.lit(float(self.ratio_limit)), F.lit(False))
        )


DEFAULT_RULES = BotRules()
