"""Joins of a large fact table with a dimension-sized table.

The dimension side (ZIP income, ZIP air means, the crosswalk) is keyed on a
five-digit ZIP and a year, so it is small whatever the provider volume.  Its
size is still measured before it is broadcast: the side is checkpointed into
the shared checkpoint folder (one computation, lineage cut) and counted.
Above the limit the join is a salted shuffle join: each fact row gets one of
``SALTS`` deterministic salts and the dimension is repeated once per salt, so
a hot key (one ZIP may hold a large share of the providers) is spread over
that many tasks; adaptive execution can split hot partitions further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import checkpoint_root

# Rows a dimension may have and still be broadcast to every executor.  Five
# million short rows (key text, year, one or two doubles) are well under the
# broadcast size limit of 8 GiB and typically a few hundred MiB.
MAX_BROADCAST_ROWS = 5_000_000

# Ways a hot key is split in the shuffle join used beyond the broadcast limit.
SALTS = 16


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to the shared folder and return it with its row count."""
    checkpoint_root(df.sparkSession)
    done = df.checkpoint(eager=True)
    return done, done.count()


def _join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str, null_safe: bool):
    if not null_safe:
        return fact.join(dim, list(on), how)
    renamed = dim.select(*[F.col(c).alias(f"_dim_{c}") if c in on else F.col(c)
                           for c in dim.columns])
    cond = [fact[c].eqNullSafe(renamed[f"_dim_{c}"]) for c in on]
    return fact.join(renamed, cond, how).drop(*[f"_dim_{c}" for c in on])


def join_counted(fact: DataFrame, dim: DataFrame, rows: int, on: Sequence[str],
                 how: str = "inner", max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                 null_safe: bool = False) -> DataFrame:
    """Join with a dimension whose row count is known: broadcast it only below the limit.

    ``null_safe`` matches null keys to null keys (for groups where null is a
    group of its own).
    """
    if rows <= max_broadcast_rows:
        return _join(fact, F.broadcast(dim), on, how, null_safe)
    return salted_join(fact, dim, on, how, null_safe=null_safe)


def salted_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner",
                salts: int = SALTS, null_safe: bool = False) -> DataFrame:
    """Shuffle join that spreads every key of ``fact`` over ``salts`` tasks.

    The salt is a hash of the whole fact row, so a re-run task routes rows
    the same way.  The dimension is repeated once per salt (a generator, not
    a cross join); each fact row meets exactly one copy of its match.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts)).cast("int")
    salted_fact = fact.withColumn("_salt", salt)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return _join(salted_fact, salted_dim, [*on, "_salt"], how, null_safe).drop("_salt")


def join_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                   null_safe: bool = False) -> DataFrame:
    """Join ``fact`` with ``dim`` on ``on``, broadcasting ``dim`` when it is small."""
    dim, rows = materialize(dim)
    return join_counted(fact, dim, rows, on, how, max_broadcast_rows, null_safe)
