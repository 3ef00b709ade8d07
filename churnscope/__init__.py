"""churnscope: customer-churn analytics, scoring and retrieval as Spark DataFrame jobs.

The package is organised by kind of work:

* ``functions``  - column expressions (bucketing, labels, formatting, vector math).
* ``sources``    - readers and writers: stored tables, uploaded batch files, text documents.
* ``operators``  - DataFrame-to-DataFrame building blocks (aggregates, windows, scoring, retrieval).
* ``plans``      - named end-to-end jobs that read a folder of tables and return a DataFrame.
* ``streaming``  - Structured Streaming versions of the request-scoring jobs.
"""

__version__ = "0.1.0"
