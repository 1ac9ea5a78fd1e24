"""One form for spellings that differ only in case, outer white space or accent encoding.

Spark has no Unicode normalization, so Python does it, once for each distinct value of a batch.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def spelling_form(text: Column) -> Column:
    """Text without surrounding white space and with composed accents (Unicode NFC); null if blank."""

    @F.arrow_udf("string")
    def composed(values: pa.Array) -> pa.Array:
        distinct = values.dictionary_encode()
        forms = [normalize("NFC", value.strip()) or None for value in distinct.dictionary.to_pylist()]
        return pa.array(forms, pa.string()).take(distinct.indices)

    return composed(text)


def same_spelling(text: Column) -> Column:
    """The form that all such spellings of a text share; null if blank."""
    return F.lower(spelling_form(text))
