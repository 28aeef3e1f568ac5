"""Reusable DataFrame operators.

- :mod:`.ranking`: deterministic top-k, rank bands, best per group, global positions,
  semi joins against bounded top-k lists.
- :mod:`.crash_pairs`: counts over many-to-many pairings on the crash key, computed from
  per-crash counts instead of the pairs.
- :mod:`.sketches`: HLL distinct counts, heavy hitters, approximate quantiles.
- :mod:`.components`: connected components by iterated joins.
"""
