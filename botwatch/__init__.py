"""botwatch: find bots in partner clickstream data with Spark.

Partners send view and click events.  The jobs in this package repair and
parse those messages, store them, profile every client IP (events, views,
clicks, distinct categories, views per click), flag the IPs whose profile
exceeds configurable limits, and keep them in a blacklist whose entries
expire.  Every job is a DataFrame plan, so the same operators serve batch
jobs and Structured Streaming.
"""

from botwatch.rules import BotRules, DEFAULT_RULES

__all__ = ["BotRules", "DEFAULT_RULES"]
