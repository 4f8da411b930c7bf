"""Smart-meter energy analytics on Spark.

Batch and streaming DataFrame operators that turn raw household meter exports,
daily weather, a holiday calendar, replayed daily observations and live sensor
lines into daily modelling tables, time-series diagnostics, fitted forecasters
and scored predictions with alerts.

Subpackages:

* ``sources``   - declared-schema readers and snapshot / CSV / model writers
* ``functions`` - column expressions (parsing, fallback rules, labels, formats)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``streaming`` - Structured Streaming jobs over the same expressions
* ``plans``     - end-to-end jobs that read the source tables of a data folder
"""

__version__ = "0.1.0"
