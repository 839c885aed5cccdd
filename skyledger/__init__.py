"""skyledger: a PySpark warehouse of geotagged sighting reports.

The package cleans raw report lines, builds a star schema (one fact, eight
dimensions) with stable surrogate keys, enriches each report with its nearest
airfield, nearest space launch, climate estimate and monthly public interest,
checks integrity and data quality, and answers questions about when and where
reports peak.

Subpackages:

* ``functions``  -- column expressions (parsing, text, geometry, rounding).
* ``operators``  -- reusable ``DataFrame -> DataFrame`` operators.
* ``sources``    -- readers of the landed raw tables and writers of outputs.
* ``plans``      -- the warehouse builders, analytic queries and checks.
* ``streaming``  -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
