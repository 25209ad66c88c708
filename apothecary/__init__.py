"""apothecary: Spark jobs that turn raw drug-registry deliveries into curated, validated tables.

Three registries feed the model:

* approved drugs (``ob_``): monthly snapshot rows of products, patents and exclusivities;
* licensed biologics (``pb_``): rows of biologic product exports;
* a drug-concept service (``rxnorm_``): landed JSON answers, expanded from seed names.

Every job is a composition of DataFrame operations; see ``plans`` for the table builders,
``sources`` for file and JSON decoding, ``operators`` for conformance, relational helpers
and data-quality checks, ``functions`` for column expressions and ``streaming`` for the
incremental variants.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Python work inside Spark tasks (pandas UDFs, mapInPandas) is shipped by value, so executors
# need no installed copy of this package.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
