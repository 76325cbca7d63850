"""Keyed uniform coin for reproducible Bernoulli sampling.

``coin = int(first 8 hex digits of md5('<seed>|<key>'), 16) / 2**32`` is a value in
[0, 1) that depends only on the seed and the row key. Unlike ``rand(seed)``, it
does not change with partitioning, micro-batch boundaries or restarts, so a batch
sample and a streamed sample of the same rows agree, and the sample at a rate f is
contained in the sample at any larger rate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_coin(key: Column | str, seed: int = 7) -> Column:
    """Uniform [0, 1) coin of ``key`` (rendered as decimal text) under ``seed``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{int(seed)}|"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))
