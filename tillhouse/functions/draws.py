"""Deterministic pseudorandom values derived from a seed and a row ID.

Unlike `rand(seed)`, they are stable across repartitioning and task retries.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, element_at, lit, md5, pmod, xxhash64


def draw_integer(row_id: Column, seed: int, stream: str, low: int, high: int) -> Column:
    """Return a uniform random integer from `low` to `high`, inclusive. Differently named streams are independent."""
    hash_value = xxhash64(lit(seed), lit(zlib.crc32(stream.encode())), row_id)
    return pmod(hash_value, lit(high - low + 1)) + low


def random_choice(
    row_id: Column, seed: int, stream: str, options: Sequence[str]
) -> Column:
    """Choose one of the options uniformly at random."""
    position = draw_integer(row_id, seed, stream, 1, len(options)).cast("int")
    return element_at(lit(list(options)), position)


def sample_digest(row_id: Column, seed: int) -> Column:
    """Return a seeded sort key for sampling. It is a plain MD5 hex digest, so other tools can reproduce the sample."""
    return md5(concat(lit(f"{seed}:"), row_id.cast("string")))
