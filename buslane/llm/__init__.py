"""Operators that turn a table of documents (``doc_id``, ``text``) into training data.

Cleaning
    ``quality_rules`` rejects repetitive and symbol-heavy texts, ``quality_ranker`` learns a
    quality score from preferences, ``toxicity`` scores abuse, ``licenses`` parses licence notices
    and ``language_model`` scores text likelihood.
Deduplication and decontamination
    ``line_dedup`` removes duplicate lines, ``substring_dedup`` duplicate passages, ``jaccard_join``
    near-duplicates and ``decontamination`` leaked benchmark items.
Sequence preparation
    ``tokenization`` splits texts into chunks of token ids, which ``packing`` packs into sequences.

``queries`` provides a predefined job for each operator. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
