"""courtline: a Spark-native daily warehouse load and analytics library for box-score data.

Dated CSV drops are landed, loaded as text into a raw layer, typed into staging tables with
hashed surrogate keys, and upserted by key into a prod star schema of teams, games, players
and per-game player statistics.  On top of that sit data-quality checks, analytics over the
current version of every box-score line, streaming variants of the loads, and a few models.

Everything is plain DataFrame / Spark SQL / Structured Streaming code; the caller owns the
SparkSession.
"""

__version__ = "0.1.0"
