"""starloom: build a validated star schema from raw records with Spark DataFrames.

Layers:

- ``starloom.functions``  column expressions (durations, speeds, rounding, text times)
- ``starloom.operators``  generic DataFrame operators: cleaning rules and audits,
  surrogate keys, dimensions, lookups and integrity checks
- ``starloom.sources``    landing-zone snapshots and the typed CSV line reader
- ``starloom.plans``      the trip model, the warehouse load and the runnable jobs
- ``starloom.streaming``  the incremental cleaning audit
"""

__version__ = "0.1.0"
