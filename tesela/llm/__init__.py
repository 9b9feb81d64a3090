"""Operators for preparing language-model training data on Spark.

* ``maxent``: language-model scores from a hashed maximum-entropy model
* ``embeddings``: near-duplicate vectors by random-hyperplane hashing
* ``html_text``: main text of web pages by host consensus
* ``packing``: documents packed into fixed-length token sequences
* ``licences``: known licence texts and notices found by canonical digest
* ``bpe``: byte-level BPE encoding and decoding as a tree reduction
* ``quality``: importance resampling towards texts labelled good
* ``repeats``: repeated passages cut by a distributed suffix sort
* ``simhash``: near-duplicate documents by SimHash
* ``sketches``: mergeable document fingerprints
* ``divergence``: how far sources differ in their words, and by which ones
* ``url_filter``: URLs allowed or blocked by rules and a character model
* ``manifest``: one digest for a whole dataset, with a proof for every row
"""

import sys

from pyspark import cloudpickle

# Task code defined in this package is shipped with each task by value, so
# executors run it without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
