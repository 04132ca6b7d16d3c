"""Exact and approximate quantile cuts, and tiers from cuts.

Exact cuts never gather a group's values in one task or on the driver.  An
approximate sketch (partial per task) brackets each wanted rank; one pass
counts the values below and inside every bracket.  A bracket with more than
``MAX_BRACKET_VALUES`` distinct values is narrowed by a sketch of only the
rows inside it, and one that misses its rank moves to that side; either is
counted again before it is used.  A bracket of one value is the cut.  For the
others, the distinct values inside are brought back with their counts and
walked to the cut.  Repeated values cost nothing extra: what matters is how
many distinct ones a bracket holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
MAX_BRACKET_VALUES = 200_000


def _rank(n: int, a: int, b: int) -> int:
    """Smallest rank k with k >= n * a / b, in exact integer arithmetic."""
    return max(1, -(-n * a // b))


def _margins(share: float, accuracy: int) -> list[float]:
    """Shares on both sides of a wanted one, further off than the sketch can err."""
    return [max(0.0, share - 3.0 / accuracy), min(1.0, share + 3.0 / accuracy)]


def _bound(brackets: dict, i: int, side: str) -> Column:
    """Each row's bound of the i-th bracket of its group; null where the group has none."""
    known = [x for (g, j), s in brackets.items() if j == i for x in (F.lit(g), F.lit(s[side]))]
    return F.element_at(F.create_map(*known), F.col("g")) if known else F.lit(None)


def _inside(brackets: dict, i: int) -> Column:
    found = F.col("v").between(_bound(brackets, i, "lo"), _bound(brackets, i, "hi"))
    return F.coalesce(found, F.lit(False))


def grouped_exact_cuts(df: DataFrame, group: str | None, value: str,
                       probs: Sequence[tuple[int, int]],
                       accuracy: int = SKETCH_ACCURACY) -> tuple[dict, dict]:
    """Per group, for each probability a/b, the smallest v with #(<= v) >= n_g * a / b.

    Returns ({group: n}, {(group, i): cut}); null values are ignored and
    group values must not be null.  With ``group`` None the whole table is
    one group (key None).
    """
    g = F.col(group) if group else F.lit(0)
    vals = df.select(g.alias("g"), F.col(value).alias("v")).where(F.col("v").isNotNull())
    margins = [m for a, b in probs for m in _margins(a / b, accuracy)]
    groups = vals.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.percentile_approx("v", margins, accuracy).alias("q")).collect()
    if any(r["g"] is None for r in groups):
        raise ValueError(f"{group}: group values must not be null")
    searched = {(r["g"], i): {"k": _rank(r["n"], a, b), "min": r["min"], "max": r["max"],
                              "lo": r["q"][2 * i], "hi": r["q"][2 * i + 1]}
                for r in groups for i, (a, b) in enumerate(probs)}
    found = {}
    while searched:
        _count_brackets(vals, searched, len(probs))
        for key, s in list(searched.items()):
            if s["k"] <= s["below"]:
                s["lo"], s["hi"] = s["min"], s["lo"]
            elif s["k"] > s["below"] + s["inside"]:
                s["lo"], s["hi"] = s["hi"], s["max"]
            elif s["lo"] == s["hi"] or s["distinct"] <= MAX_BRACKET_VALUES:
                found[key] = searched.pop(key)
            else:
                _narrow(vals, key[0], s, accuracy)
    name = lambda gk: None if group is None else gk
    return ({name(r["g"]): r["n"] for r in groups},
            {(name(gk), i): cut for (gk, i), cut in _walk(vals, found, len(probs)).items()})


def _count_brackets(vals: DataFrame, brackets: dict, m: int) -> None:
    """Count the values below and inside every bracket, in one pass for all groups."""
    counts = []
    for i in range(m):
        inside = _inside(brackets, i)
        counts += [F.count_if(F.col("v") < _bound(brackets, i, "lo")).alias(f"below{i}"),
                   F.count_if(inside).alias(f"inside{i}"),
                   F.approx_count_distinct(F.when(inside, F.col("v"))).alias(f"distinct{i}")]
    for r in vals.groupBy("g").agg(*counts).collect():
        for i in range(m):
            if (r["g"], i) in brackets:
                brackets[r["g"], i].update({c: r[f"{c}{i}"] for c in ("below", "inside", "distinct")})


def _narrow(vals: DataFrame, group, s: dict, accuracy: int) -> None:
    """Replace a too wide bracket by one from a sketch of its own rows."""
    share = (s["k"] - s["below"]) / s["inside"]
    rows = vals.where((F.col("g") == F.lit(group)) & F.col("v").between(s["lo"], s["hi"]))
    s["lo"], s["hi"] = rows.agg(
        F.percentile_approx("v", _margins(share, accuracy), accuracy)).first()[0]


def _walk(vals: DataFrame, brackets: dict, m: int) -> dict:
    """The cut in each bracket, from the counts of the distinct values inside."""
    cuts = {key: s["lo"] for key, s in brackets.items() if s["lo"] == s["hi"]}
    left = {key: s for key, s in brackets.items() if key not in cuts}
    if not left:
        return cuts
    inside = [_inside(left, i) for i in range(m)]
    wanted = F.array(*inside)
    rows = (vals.where(F.exists(wanted, lambda x: x)).groupBy("g", "v").agg(F.count("*").alias("n"))
            .select("g", "v", "n", wanted.alias("inside")).orderBy("g", "v").collect())
    seen = {key: s["below"] for key, s in left.items()}
    for r in rows:
        for i in range(m):
            key = (r["g"], i)
            if r["inside"][i] and key not in cuts:
                seen[key] += r["n"]
                if seen[key] >= left[key]["k"]:
                    cuts[key] = r["v"]
    return cuts


def exact_cuts(df: DataFrame, column: str, probs: Sequence[tuple[int, int]]) -> tuple[int, list]:
    """For each probability a/b, the smallest value v with #(values <= v) >= n*a/b.

    Returns (n, cuts); nulls are ignored; cuts are None when n is 0.
    """
    sizes, cuts = grouped_exact_cuts(df, None, column, probs)
    n = sizes.get(None, 0)
    return n, [cuts.get((None, i)) for i in range(len(probs))]


def approx_cuts(df: DataFrame, column: str, probs: Sequence[float],
                accuracy: int = SKETCH_ACCURACY) -> list:
    """Approximate quantiles: each a value of the data, rank error <= n / accuracy."""
    row = df.agg(F.percentile_approx(column, list(probs), accuracy).alias("q")).first()
    return list(row["q"]) if row["q"] is not None else [None] * len(probs)


def tier_of(score: Column | str, cuts: Sequence[float]) -> Column:
    """0 below the first cut, 1 up to below the second, and so on; a value on a cut goes up."""
    s = F.col(score) if isinstance(score, str) else score
    tier = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        tier = F.when(s < F.lit(cuts[i]), F.lit(i)).otherwise(tier)
    return F.when(s.isNotNull(), tier.cast("int"))
