"""Text preprocessing for language model training data.

==================  ==============================================================================
``language``        Language identification with bit-sliced Bloom filters
``quality``         A byte-level convolutional quality classifier
``main_text``       Main content extraction from web pages using tag-path ratios
``lines``           Line deduplication using a sharded minimal perfect hash
``jaccard``         Exact similarity join on word shingles using vertical partitioning
``spelling``        Spelling variant detection by joining chunks with positional n-grams
``embeddings``      Near-duplicate vector detection using NN-descent
``contamination``   Benchmark contamination detection using a positional inverted index
``pieces``          SentencePiece encoding and decoding
``packing``         Fixed-length sequence packing using best fit and swaps
``shards``          Deterministic shuffling and sharding using a Feistel permutation
``tool_calls``      Linking, ordering and validating tool calls in chats
``repair``          Minimum-cost edits that make chat turns alternate
==================  ==============================================================================

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
