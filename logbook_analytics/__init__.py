"""Analysis of historical ship-logbook observations with Spark DataFrames.

Subpackages:

* ``functions`` - column expressions for cleaning, number parsing and line splitting;
* ``sources`` - archive tables and export text lines;
* ``operators`` - DataFrame operators (counts, routes, temperature, feed, graph, ...);
* ``plans`` - complete jobs over an archive folder, including the report;
* ``streaming`` - continuous ingest of export files and of the correction feed.
"""

__version__ = "0.1.0"
