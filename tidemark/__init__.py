"""tidemark: patient event tables and study cohorts from raw hospital tables,
as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions, event schema, bucket hash),
``sources`` (table readers and writers), ``operators`` (extractors, code
lookups, time-window joins, cohort tables, audits), ``plans`` (source builds
and the bucketed store), ``streaming`` (streamed lab ingest) and ``jobs``
(one ``(spark, tables_dir)`` function per job).
"""
