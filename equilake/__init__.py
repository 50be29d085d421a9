"""Equity market-data pipeline on Spark: raw landings to bronze, silver and gold tables.

Modules:

* ``equilake.schemas`` - raw schemas and the provider field and metric maps.
* ``equilake.functions`` - scalar column expressions and the named measures.
* ``equilake.operators`` - reusable DataFrame operators (dedupe, windows,
  pivots, pair statistics, quality checks).
* ``equilake.sources`` - table readers, payload parsing and the layered store.
* ``equilake.plans`` - the models and reports built from those pieces.
* ``equilake.streaming`` - incremental loads as Structured Streaming queries.
* ``equilake.jobs`` - runnable jobs taking ``(spark, data_dir)``.
"""
