"""LLM training data preparation: archives, filtering, deduplication, scoring, tokenization and packing.

Nothing else in the library imports this package. Its operators share these conventions:

* A document has an integer ``doc_id`` and a ``text``. Null text is treated as empty, and text is always read in full.
* A *word* is a run of characters other than ASCII whitespace.
* An operator that adds columns overwrites those of the same name and leaves all others unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
