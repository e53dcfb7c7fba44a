"""leaderwatch: weekly safety-observation compliance reporting on Spark.

The package turns landed export pulls (a leader roster and two observation
feeds), organisation workbooks and the run history into the weekly compliance
report, keeps the organisation tables tidy, reconciles tables, checks data
quality and republishes recent weeks idempotently, in batch or from a stream.

Layout:

* ``functions``  column expressions (weeks and labels, case rules, JSON fields)
* ``sources``    table readers with declared schemas, manifest and workbook scans
* ``operators``  DataFrame-to-DataFrame building blocks
* ``sinks``      week replacement, history append, quarantine tables
* ``plans``      whole jobs that read a folder of tables, one per query
* ``streaming``  Structured Streaming versions of the refresh
"""

__version__ = "0.1.0"
