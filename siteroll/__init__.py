"""Spark jobs for monthly rosters and analyses of a national company registry.

A *site* is an establishment (``cnpj``), a *company* is the legal entity that owns it
(``cnpj_basico``) and a *plan* is a registry segment defined by one state and a set of cities and
activities. The API is in English; column names and labels stay in Portuguese because report
consumers depend on them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
