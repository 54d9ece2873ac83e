"""countywatch: county-by-year enforcement and wage reporting on Spark.

The package turns raw public-records feeds (air and water enforcement actions
landed as JSON snapshots, plus a wide wage sheet) into a small star-schema
warehouse and the reports built on it. Every job is a DataFrame plan:

* ``functions``  column expressions that clean text, ZIPs, dates and keys;
* ``operators``  reusable DataFrame -> DataFrame steps (first-wins dedup,
  key lookup, surrogate ids, constraint checks, graph components, sketches);
* ``sources``    readers and writers for the feed tables, the landing zone,
  CSV/JSON exports, HTTP feed fetches and JDBC databases;
* ``plans``      the load jobs and the report queries;
* ``streaming``  Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
