"""trafficlens: network threat analytics over HTTP access logs on Spark.

The library turns landed access-event messages (a topic landed as a table, or
the topic itself as a stream) into typed events, traffic profiles, rule-based
attack labels, random-forest threat scores and an expiring blocklist that can
be queried as records, counts, bare addresses or a newest-first feed.

Layout:

* ``functions``  column expressions (JSON decoding, time parsing, formatting, rules)
* ``operators``  ``DataFrame -> DataFrame`` building blocks, usable on tables and streams
* ``sources``    readers and writers at the edges (landed tables, topics, sinks)
* ``plans``      the named batch jobs, each a function of ``(spark, data_dir, ...)``
* ``streaming``  the Structured Streaming jobs (detection, profiles, keyed state)
"""

__version__ = "0.1.0"
