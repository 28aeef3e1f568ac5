"""crashlens: batch and streaming analytics over police road-crash records on Spark.

The package reads six related crash tables (units, persons, charges, damaged
property, licence endorsements and restrictions), cleans their numeric text,
and answers questions about fatalities, injuries, vehicles, alcohol, damage
and speeding as lazy Spark DataFrames.

- :mod:`crashlens.sources`: declared schemas, table loading, CSV scan and sink.
- :mod:`crashlens.functions`: column expressions (cleaning rules, predicates).
- :mod:`crashlens.operators`: reusable DataFrame operators (ranking, counts
  over many-to-many joins, deduplication, connected components, sketches).
- :mod:`crashlens.plans`: the analyses and batch jobs built from them.
- :mod:`crashlens.streaming`: incremental versions over arriving files.
- :mod:`crashlens.jobs`: every query as a function of (session, data folder).
"""

__version__ = "0.1.0"
