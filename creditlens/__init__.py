"""creditlens: loan-default risk analytics on Spark DataFrames.

Subpackages:

- ``sources``: scans of the input tables, CSV intake parsing, stored tables and exports.
- ``functions``: column expressions for exact rates and derived segment keys.
- ``operators``: reusable DataFrame operators (cleaning, segment rates, ranks, statistics).
- ``plans``: the batch jobs, each a function of a Spark session and a data directory.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks (vectorized UDFs, grouped-map functions) are sent
# to executors by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
