"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *key: str) -> Column:
    """Return a UUID-formatted hash of a row's natural key, given as SQL expressions.

    Unlike a random ID, the hash is deterministic across task retries and job reruns.
    Only the last key component may be free text, to avoid delimiter collisions.
    """
    digest = f"md5(concat_ws('|', {namespace!r}, {', '.join(key)}))"
    segments = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return F.expr(
        f"concat_ws('-', {', '.join(f'substr({digest}, {start}, {length})' for start, length in segments)})"
    )
