"""aerolag: airline on-time delay analytics on PySpark.

The package turns raw monthly on-time extracts into one typed flight table and
answers delay questions over it, on a stored table or on a stream of landed
files.  Everything is expressed as DataFrame -> DataFrame functions so that
Catalyst plans the work; the subpackages are:

* ``sources``   - readers and parsers for raw CSV lines, ZIP archives, clean
                  record text and the stored flight table;
* ``functions`` - column expressions shared by the operators (eligibility,
                  code checks, text rendering);
* ``operators`` - the analytic operators (rankings, itineraries, summaries,
                  quantiles, data quality, route network, models);
* ``sinks``     - writers for the flight table, extracts and result lines;
* ``plans``     - ready-made jobs that read a folder of tables and run one
                  operator end to end;
* ``streaming`` - Structured Streaming jobs over a folder of landed files.
"""

__version__ = "0.1.0"
