"""Daily weather-station warehouse on Spark.

The package turns raw station observations into analysis-ready daily tables:
it parses fixed-width metadata and CSV observation rows into all-string raw
tables, types and cleans them, sets aside readings that fail quality control,
converts units, pivots to one row per station and day with columns chosen by
metadata, runs data-quality checks and reports, and writes a short narrative per
station-day through a resumable batch job (a built-in template or a text model
the caller supplies).

Layout:

* ``dailywx.functions`` - column expressions (parsing, trimming, flags).
* ``dailywx.sources`` - fixed-width and CSV readers, seeds, sinks.
* ``dailywx.operators`` - DataFrame-to-DataFrame steps: staging, the daily
  pivot, checks, reports, approximate profiles and the narrative chain.
* ``dailywx.plans`` - runnable jobs that read a folder of input tables and
  compose the operators (build, load, generation, refresh, verify).
* ``dailywx.streaming`` - Structured Streaming versions of staging, the audit,
  the daily upsert and narrative generation.
"""

from dailywx.config import GenerationSettings, Window

__all__ = ["GenerationSettings", "Window"]
