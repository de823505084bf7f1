"""starmart: a Spark-native star-schema warehouse for property-transaction exports.

The package turns text exports of registered property deals into a validated star
schema of five label dimensions and one line-item fact, and keeps it current with
insert-only refreshes:

* ``starmart.functions``: column expressions (label rules, safe parsers, hashes).
* ``starmart.operators``: DataFrame-to-DataFrame steps (cleaning, dimensions, fact,
  merges, profiling, the quality gate, reporting measures).
* ``starmart.sources``: export parsing, the typed landing table and warehouse storage.
* ``starmart.plans``: whole jobs (build, refresh, validate, replay) and the named
  queries that run them over a folder of input tables.
* ``starmart.streaming``: Structured Streaming loaders and refreshes.
"""

__version__ = "0.1.0"
