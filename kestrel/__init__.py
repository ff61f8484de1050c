"""kestrel: Spark-native jobs for a crawled game recommender and a loan-scoring stream.

The package is organised by role:

* ``sources``   – readers and writers: declared-schema tables, JSON lines, serving
                  tables (catalog or JDBC), topics, result tables.
* ``functions`` – column expressions (JSON decoding, loan field rules, HTML id extraction).
* ``operators`` – reusable DataFrame operators (exploding libraries, totals, ranking,
                  catalog de-duplication, dense indexing, per-page HTML parsing, remote calls).
* ``plans``     – the recommender, crawl and loan computations as DataFrame plans.
* ``streaming`` – Structured Streaming jobs with idempotent, restartable sinks.
* ``jobs``      – runnable jobs that read a folder of tables and publish their results.
"""

__version__ = "0.1.4"
