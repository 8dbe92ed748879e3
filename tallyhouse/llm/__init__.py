"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization."""

from pyspark import cloudpickle

import tallyhouse

# Pickle UDFs and their helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(tallyhouse)
