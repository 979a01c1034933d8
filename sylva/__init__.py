"""sylva: Spark jobs that turn published taxonomic treatments (RDF graphs) into
validated, sourced knowledge-base records, curation reports and mapping exports.

Subpackages:

- ``sources``   readers and writers (tables, Turtle, catalogue JSON, ID maps, SSSOM, edits)
- ``functions`` column expressions (identifier cleaning, time values, QID ordering)
- ``operators`` DataFrame-to-DataFrame jobs (selection, extraction, validation,
  reconciliation, statements, merge, ID maps, statistics)
- ``plans``     ready-to-run jobs over a folder of tables, one per published query
- ``streaming`` Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
