"""Operators that prepare text and embeddings for training language models.

| Module            | Purpose                                                              |
|-------------------|----------------------------------------------------------------------|
| `quality`         | Score document quality, training on trusted and unlabelled text      |
| `toxicity`        | Score document toxicity while mitigating identity-term bias          |
| `urls`            | Allow or block URLs using explicit lists and mined rules             |
| `minhash`         | Cluster near-duplicate documents by word shingle overlap             |
| `embedding_dedup` | Cluster near-duplicate embeddings by cosine similarity               |
| `neighbours`      | Find each query's nearest neighbours by inner product                |
| `pii`             | Detect and mask personally identifiable information                  |
| `mixing`          | Interleave sources according to target weights                       |
| `chat`            | Render conversations with any chat template, including loss masks    |
| `bpe`             | Encode text to token ids and decode it back                          |

Nothing else in the library depends on this package. Its functions are pickled by value, so executors need
numpy, pyarrow and regex but do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
