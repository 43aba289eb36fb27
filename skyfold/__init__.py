"""skyfold: a flight-booking star-schema warehouse built on Spark.

The package loads a normalised booking system (airlines, airports, cabin
classes, payment methods, travellers, flights, bookings) into a star schema
(a booking fact, a flight dimension, four copied dimensions and a minute-grain
calendar), keeps it current from insert feeds with Structured Streaming,
audits its keys, rules and calendar hierarchy, lays the fact out in range,
list and range-list partitions and answers the warehouse's analytic reports.

Layout:

* ``sources``   - declared schemas and strict readers for tables and files.
* ``functions`` - column expressions: minute keys, calendar attributes,
  exact rounding, tie-aware first/last aggregates.
* ``operators`` - generic DataFrame operators: calendar generation, key
  assignment, rule and key checks, hierarchy validation, partition layouts,
  statistics, cascading deletes, feed de-duplication.
* ``plans``     - the warehouse jobs and reports built from those operators.
* ``streaming`` - incremental maintenance from insert streams.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
