"""Text normalisation for vessel names and call signs."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's Python helpers to workers by value, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nfc_series(values: pd.Series) -> pd.Series:
    def one(text):
        if text is None or text.isascii():
            return text
        return unicodedata.normalize("NFC", text)

    return values.map(one)


def nfc(text) -> Column:
    """Unicode NFC form of a string column.

    Spark has no built-in Unicode normaliser; this Arrow-batched helper only
    composes characters and leaves ASCII text untouched.
    """
    return F.pandas_udf(_nfc_series, "string")(_col(text))


def normal_name(name) -> Column:
    """Name in a form where case, ``@`` padding, spacing and Unicode form do not matter.

    Steps: Unicode NFC, upper case, trailing ``@`` removed, surrounding white
    space removed, inner runs of spaces collapsed to one. NULL stays NULL.
    """
    text = F.upper(nfc(_col(name)))
    text = F.regexp_replace(text, r"@+$", "")
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.regexp_replace(text, r" {2,}", " ")


def normal_callsign(callsign) -> Column:
    """Call sign trimmed and upper-cased."""
    return F.upper(F.trim(_col(callsign)))
