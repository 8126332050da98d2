"""lexspark: Spark jobs over multilingual dictionary (LIFT lexicon) data.

The library reads XML entry fragments into typed DataFrames of entries, senses
and relations, links entries that refer to one another, audits whole corpora for
structural and referential faults, and converts between XML, CSV and JSON. Every
function takes and returns DataFrames; nothing is collected to the driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship the package's Python helpers (the few Arrow-batched UDFs) to the Python
# workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
