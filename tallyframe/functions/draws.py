"""Keyed hash draws: repeatable pseudo-random columns.

A draw is the unsigned CRC-32 of ``salt:key`` (composite keys joined by
``:``). It is a pure function of the row key, so a generated table does not
depend on partitioning, ordering or retries, and every executor computes its
share independently. Draws with different salts act as independent choices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(k) -> Column:
    return (F.col(k) if isinstance(k, str) else k).cast("string")


def draw(salt: str, *keys) -> Column:
    """Unsigned 32-bit checksum of ``salt:key[:key...]`` (a long)."""
    return F.crc32(F.concat_ws(":", F.lit(salt), *[_key(k) for k in keys]))


def draw_mod(salt: str, key, mod: int) -> Column:
    """A draw reduced to ``0 .. mod-1``."""
    return draw(salt, key) % F.lit(mod)


def below(salt: str, key, share: int, scale: int = 100) -> Column:
    """True for ``share`` out of ``scale`` keys."""
    return draw_mod(salt, key, scale) < share


def uniform(salt: str, key, low: int, count: int, step: int = 1) -> Column:
    """``low + (draw % count) * step``."""
    return F.lit(low) + draw_mod(salt, key, count) * F.lit(step)


def pick(salt: str, key, values: Sequence) -> Column:
    """An even choice among ``values``; repeating a value adds weight."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw_mod(salt, key, len(values)) + 1).cast("int"))


def weighted(salt: str, key, cuts: Sequence[tuple[int, object]], default, scale: int = 100) -> Column:
    """Cumulative thresholds on one draw: the first ``(limit, value)`` with draw < limit wins."""
    d = draw_mod(salt, key, scale)
    out = F.lit(default)
    for limit, value in reversed(list(cuts)):
        out = F.when(d < limit, F.lit(value)).otherwise(out)
    return out


def day_in(salt: str, key, start: str, days: int) -> Column:
    """A date ``start + (draw % days)`` days."""
    return F.date_add(F.lit(start).cast("date"), draw_mod(salt, key, days).cast("int"))


def nullable(salt: str, key, share: int, value: Column, scale: int = 100) -> Column:
    """``value``, set to null for ``share`` out of ``scale`` keys."""
    return F.when(below(salt, key, share, scale), F.lit(None)).otherwise(value)


def label(prefix: str, key, width: int) -> Column:
    """``prefix`` followed by the key zero-padded to ``width`` digits."""
    return F.concat(F.lit(prefix), F.lpad(_key(key), width, "0"))


def lagged_time(ts: Column, salt: str, key, low_seconds: int, count: int) -> Column:
    """A time ``low_seconds + draw % count`` seconds after ``ts``."""
    return F.timestamp_add("SECOND", uniform(salt, key, low_seconds, count), ts)


def hash_sample(df, salt: str, key, share: int, scale: int = 100):
    """Rows whose key draw falls in the first ``share`` of ``scale``."""
    return df.where(below(salt, key, share, scale))


def scaled(base: int, scale: float) -> int:
    """Row count of a table with ``base`` rows at scale 1."""
    return max(1, int(round(base * scale)))


def unit(salt: str, *keys) -> Column:
    """A draw as a double from 0 up to, but not including, 1."""
    return draw(salt, *keys) / F.lit(float(1 << 32))


def popular(salt: str, key, total: int, skew: float = 2.0) -> Column:
    """An id in ``1..total``, small ids more often: the share of ids up to ``x`` is ``(x / total) ** (1 / skew)``."""
    return F.floor(F.pow(unit(salt, key), skew) * total).cast("long") + 1


def season_day(salt: str, key, first: str, months: int, busy: Sequence[int]) -> Column:
    """A date in the ``months`` from ``first``, the first of a January; ``busy`` weighs the months of a year."""
    month_of = F.array(*[F.lit(m) for m in range(months) for _ in range(busy[m % 12])])
    month = F.element_at(month_of, (draw_mod(f"{salt}-month", key, sum(busy[m % 12] for m in range(months))) + 1).cast("int"))
    start = F.add_months(F.lit(first).cast("date"), month)
    return F.date_add(start, F.floor(unit(f"{salt}-day", key) * F.day(F.last_day(start))).cast("int"))
