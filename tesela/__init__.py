"""tesela: word counts, inverted indexes and taxi-trip analytics on Spark.

Modules:

* ``tesela.functions``: ``Column`` builders (tokenizers, trip time parsing).
* ``tesela.sources``: readers and writers (text corpora, positional Parquet,
  tab-separated tables, stored tables).
* ``tesela.operators``: reusable operators (top-k, user map/reduce,
  incremental merges, graph ranking, near-duplicate search).
* ``tesela.plans``: the batch jobs, each a function of ``(spark, data_dir)``.
* ``tesela.streaming``: the same jobs kept current over streams.
"""

__version__ = "0.1.0"
