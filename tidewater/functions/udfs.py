"""User-defined functions: a NULL-safe scalar Python UDF and its vectorised twin.

Python UDFs leave whole-stage code generation and move rows to a Python
worker, so prefer a built-in function when one exists.  A pandas UDF moves
Arrow batches instead of single rows and is the fast form of the two.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Ship these functions to Python workers by value, so the workers need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scalar_udf(fn: Callable, return_type: DataType = StringType()) -> Callable[..., Column]:
    """Wrap a one-value Python function as a row-at-a-time UDF; NULL in gives NULL out."""

    def guarded(value):
        return None if value is None else fn(value)

    return F.udf(guarded, return_type)


def vector_udf(fn: Callable[[pd.Series], pd.Series], return_type: DataType = StringType()) -> Callable[..., Column]:
    """Wrap a pandas Series function as a vectorised (Arrow batch) UDF.

    ``fn`` must map missing values to missing values, as the pandas string
    methods do.
    """
    return F.pandas_udf(fn, return_type)


def _upper_one(value: str) -> str:
    return value.upper()


def _upper_series(values: pd.Series) -> pd.Series:
    return values.str.upper()


# Upper-casing by the Unicode case mapping, in the three forms.
upper_udf = scalar_udf(_upper_one)
upper_vector = vector_udf(_upper_series)
upper_builtin = F.upper
