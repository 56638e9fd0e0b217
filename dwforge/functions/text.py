"""Normalised retailer names.

``name_key`` applies Unicode NFC, strips surrounding white space, collapses inner white-space runs
to one space and applies full Unicode case folding (so ``ß`` folds to ``ss``). Spark has no NFC
or case-folding function, so this is a vectorised pandas helper; callers apply it to distinct
names only.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS_RUN = re.compile(r"\s+")


def normalise_name(name: str | None) -> str | None:
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name)
    text = _WS_RUN.sub(" ", text.strip())
    return text.casefold()


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    return names.map(normalise_name, na_action="ignore")
