"""Text corpus preparation for language-model training.

Operators take a DataFrame with `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as an empty string.
- Where order matters, documents are ordered by `doc_id`, nulls last.
- Duplicate rows are preserved and get the same result, unless each needs its own position.
- Extra columns may have any name. On a name collision, the output column overwrites the input.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
