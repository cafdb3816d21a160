"""Trade surveillance for prediction markets on Spark.

Loads order fills from landed history pages and raw chain logs into one deduplicated trade store,
dates each wallet's first funding, scores wallets with weighted rules and an isolation forest, and
serves ranked lists, profiles, statistics and alerts, in batch or kept current by streams.
"""

__version__ = "0.1.0"
