"""sightline: a Spark-native warehouse for wildlife-sighting field reports.

The library turns stored report-site pages, zipped map exports and a cache of
day-weather replies into one checked analysis table.  Every step is a
DataFrame -> DataFrame operator built on Spark's public API:

* ``sources``    readers and writers: CSV, JSON lines, zip archives, KML, HTML,
                 and a versioned table store that publishes atomically.
* ``functions``  column expressions: text cleanup, weather JSON unpacking,
                 the hexagonal cell grid.
* ``operators``  generic relational building blocks: versioned merges, data
                 checks, key lookups, budgets, link extraction, crawling.
* ``plans``      the jobs of the warehouse, composed from the above.
* ``streaming``  Structured Streaming forms of the incremental merges.
"""

__version__ = "0.1.0"
