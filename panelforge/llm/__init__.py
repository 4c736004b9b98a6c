"""Operators that prepare text corpora for training language models.

Near-duplicate search over embeddings and texts, language identification,
boilerplate removal, secret scanning, page extraction, language-model scoring,
source mixing, sequence packing and mergeable document fingerprints.

Functions of this subpackage travel with the job that uses them, so executors
need numpy, pyarrow and the tokenizer libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
