"""keyflow: keyed event analytics on Spark.

Word counts and trending-word leaderboards; tumbling, sliding and session
windows; running per-key counts and histories; watchlist matching and
enrichment joins; event-time ordering with late-data handling; and throughput
and lag reports for partitioned logs.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code serves batch tables and, where Spark allows it, streams.
"""

__version__ = "0.1.0"
