"""headway: weekly public-transport service levels on Spark.

Loads and cleans GTFS timetables and boundary layers, weights departures by
how often each service runs, assigns stops to neighbourhoods with a
distributed point-in-polygon join, totals weekly service by stop and by area,
and checks and reconciles the results.
"""
