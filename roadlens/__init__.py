"""roadlens: road-crash record analytics on Apache Spark.

The package reads the crash extracts (units, persons, charges, endorsements,
restrictions, damages, report submissions and raw charge files) and answers
questions about fatalities, vehicles, drivers, alcohol, insurance, speeding and
report timeliness.  Every analysis is a lazy DataFrame function: it reads,
joins and aggregates through the DataFrame API so Catalyst can push filters
into the Parquet scan, prune columns and pick join strategies, and nothing is
collected on the Spark driver except bounded final answers.

Layout:

* ``sources``   -- table loading and validation, CSV source/sink, charge-file
                   parsing with quarantine
* ``functions`` -- column expressions (predicates, bands, typed readers)
* ``operators`` -- reusable DataFrame operators (ranking and top-k, fan-out
                   counts, connected components)
* ``plans``     -- the analyses, profiles, report-log analyses, estimates,
                   models and the batch job
* ``streaming`` -- Structured Streaming jobs over arriving submissions,
                   charge files and unit rows, with restart-safe sinks
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
