"""rightsflow: royalty and revenue analytics for music and video rights holders on Spark.

The library loads monthly statements and daily revenue estimates for many tenants
(content owners), enriches them with catalog metadata, withholds US tax, attributes
video revenue to the assets that claim it, reconciles the results against reported
totals and serves revenue, audience and settlement reports.

Every operator is a plain ``DataFrame -> DataFrame`` function; reading and writing
happen at the edges (``rightsflow.sources``). Every key that joins, groups or
partitions facts carries ``cms_id`` so tenants never mix.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
