"""The analyses and jobs, as functions of lazy DataFrames.

- :mod:`.analyses`: the eight core analyses, their steps and the full tables behind them.
- :mod:`.profiles`: descriptive profiles (fatality rates, severity mixes, casualties).
- :mod:`.cleaning`: cleaning of numeric text, its audit and quarantine.
- :mod:`.quality`: load report, distinct crashes, orphans, conflicting units, deduplication.
- :mod:`.summary`: the per-crash summary table and merging later batches into it.
- :mod:`.report`: the batch report job writing eight CSV reports.
- :mod:`.approximate`, :mod:`.linkage`, :mod:`.models`: sketches, VIN-linked crash groups,
  injury models.
"""
