"""Column expressions for list formatting and binary article codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_prediction(items: Column | str) -> Column:
    """Join an array of ids with single spaces (the submission format)."""
    col = F.col(items) if isinstance(items, str) else items
    return F.array_join(col, " ")


def bit_width(n: Column | int) -> Column:
    """Binary digits needed to write ``n`` (at least 1)."""
    col = F.lit(n) if isinstance(n, int) else n
    return F.greatest(F.length(F.bin(col)), F.lit(1))


def binary_text(code: Column | str, width: Column | int) -> Column:
    """``code`` in binary, left-padded with zeros to ``width`` characters."""
    c = F.col(code) if isinstance(code, str) else code
    w = F.lit(width) if isinstance(width, int) else width
    return F.lpad(F.bin(c), w, "0")


def binary_digits(text: Column | str) -> Column:
    """The digits of a binary text as an integer array, most significant first."""
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(F.split(t, ""), lambda d: d.cast("int"))
