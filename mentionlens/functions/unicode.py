"""Unicode NFC normalisation of label columns.

Spark has no built-in NFC.  Only values with characters beyond ASCII need it, so
only those go through an Arrow function, in place: rows are neither shuffled nor
joined, however skewed the labels are.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.arrow_udf(StringType())
def _normalized(values: pa.Array) -> pa.Array:
    coded = values.dictionary_encode()  # labels repeat, so each is looked at once for many rows
    normal = [unicodedata.normalize("NFC", v) for v in coded.dictionary.to_pylist()]
    return pa.array(normal, pa.string()).take(coded.indices)


def nfc(column: Column) -> Column:
    """The NFC form of a string column (NULL stays NULL)."""
    return F.coalesce(_normalized(F.when(column.rlike(r"[^\x00-\x7F]"), column)), column)


def nfc_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named string column by its NFC form."""
    return df.withColumns({c: nfc(F.col(c)) for c in columns})
