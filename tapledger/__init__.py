"""Fare-tap processing for bus networks on Apache Spark.

The daily job is defined in :mod:`tapledger.plans.refresh`. Run ``python -m tapledger list`` to see
all other jobs and their descriptions.
"""

__version__ = "0.1.0"
