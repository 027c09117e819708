"""Deterministic per-row randomness that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.functions.text import col_of

_HEX_DIGITS = 13  # 52 bits: exactly representable in a double


def unit_hash(seed: int, salt: str, key: str | Column) -> Column:
    """A uniform value in [0, 1) from ``md5('seed:salt:key')``.

    The same seed, salt and key always give the same value, on any engine that has md5,
    so faults and samples repeat whatever the file layout or partition count.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col_of(key).cast("string"))
    head = F.substring(F.md5(text), 1, _HEX_DIGITS)
    return F.conv(head, 16, 10).cast("double") / float(16 ** _HEX_DIGITS)
