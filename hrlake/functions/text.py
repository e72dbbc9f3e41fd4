"""Name normal forms.

Names compare byte for byte in the reports, so 'Sales', 'sales ' and a
decomposed accent are different names. The normal form used to find such
near-duplicates is: Unicode NFC, leading and trailing white space removed,
inner white-space runs collapsed to one space, then full Unicode lower case.
Spark has no Unicode normalization built in, so this one step is a vectorized
pandas UDF; callers apply it only to the distinct names that need it.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normal_form_text(name: str | None) -> str | None:
    """Normal form of one name (plain Python, also used by tests)."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


def _make_normal_form_udf():
    # Built inside a function so the UDF is shipped to executors by value and
    # needs only the standard library there.
    def normal_forms(names):
        import unicodedata as ud

        return names.map(lambda s: " ".join(ud.normalize("NFC", s).split()).lower(), na_action="ignore")

    return pandas_udf(normal_forms, T.StringType())


_normal_form_udf = None


def normal_form(col: Column | str) -> Column:
    global _normal_form_udf
    if _normal_form_udf is None:
        _normal_form_udf = _make_normal_form_udf()
    return _normal_form_udf(F.col(col) if isinstance(col, str) else col)
