"""panelforge: Spark jobs for indicator panels.

An indicator panel is a wide table with one row per area and indicator and
one column per year, such as life expectancy or adult mortality by country.
The package lands release archives into a raw zone, cleans the panel into a
trusted zone, reduces it to one row of multi-year averages per area in a
refined zone, and answers threshold queries, measure lookups, data profiles,
series analytics and validation reports over those zones.

Layout:

* ``functions``  - column expressions (cell parsing, name handling, years)
* ``sources``    - readers and writers (tables, CSV panels, zones, archives)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - end-to-end jobs that wire tables to operators
* ``streaming``  - Structured Streaming jobs (landing, request volume, refresh)
"""

__version__ = "0.1.0"
