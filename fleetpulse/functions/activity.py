"""The active-vehicle test that precedes every task."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_active(isinactive: Column | str = "isinactive") -> Column:
    """True when ``isinactive`` is present and, lower-cased without trimming, is not 'true'.

    So 'true', 'TRUE' and 'True' (and JSON true) are inactive; 'false', '', ' true'
    and any other text are active; null is neither and yields false.
    """
    col = F.col(isinactive) if isinstance(isinactive, str) else isinactive
    return col.isNotNull() & (F.lower(col) != F.lit("true"))
