"""Name matching keys: Unicode NFC, case folding and white-space collapsing.

Spark has no Unicode normalisation function, so this is the one place a vectorised
Python function runs; it receives Arrow batches of names, never single rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from courtline.session import share_package_with_workers


def _normalise(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


@pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_normalise, na_action="ignore")


def name_key(first: Column | str, last: Column | str) -> Column:
    """`first last`, NFC-normalised, case-folded, trimmed, inner white space collapsed.

    NULL if either part is NULL, so case, NFD versus NFC accents and extra blanks do not
    make two spellings of one name differ.
    """
    share_package_with_workers(SparkSession.active())
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return _name_key_udf(F.concat(f, F.lit(" "), l_))
