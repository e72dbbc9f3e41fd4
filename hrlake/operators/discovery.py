"""Find the keys and references that tables really have, since none is declared.

Column sets are tried level by level: all single columns, then all pairs, and so
on. Sets that contain a key are left out, so few large sets are ever tried. One
pass over the table estimates the distinct values of all sets of a level from
sketches, which moves no rows. Only sets that may be keys are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH = 17  # 2^17 registers: a standard error of 0.3%
MARGIN = 0.03  # estimates are taken to be off by up to ten standard errors


def _values(columns: tuple[str, ...]) -> list[Column]:
    """A row's values for hashing; a NULL differs from any value."""
    return [x for c in columns for x in (F.col(f"`{c}`"), F.isnull(f"`{c}`"))]


def _digest(columns: tuple[str, ...]) -> tuple[Column, Column]:
    """Two hashes of a row's values, 96 bits in all."""
    return F.xxhash64(*_values(columns)).alias("h1"), F.hash(*_values(columns)).alias("h2")


def _estimate(value: Column) -> Column:
    """About how many distinct values a column of hashes has, NULLs left out."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH))), F.lit(0))


def _distinct_counts(table: DataFrame, sets: list[tuple[str, ...]]) -> list[int]:
    numbered = F.array(*[F.struct(F.lit(i).alias("set"), *_digest(columns)) for i, columns in enumerate(sets)])
    counts = {r.set: r["count"] for r in table.select(F.inline(numbered)).distinct().groupBy("set").count().collect()}
    return [counts.get(i, 0) for i in range(len(sets))]


def keys_of(table: DataFrame, allowance: float = 0.05, largest: int | None = None) -> dict[tuple[str, ...], tuple[int, int]]:
    """The smallest column sets that identify a row, each with the table's distinct rows and how many of them are too many.

    `allowance` is the share of distinct rows that may repeat another's values; 0 asks for exact keys.
    `largest` is the largest number of columns to try; all by default.
    """
    columns, found = table.columns, {}
    (rows,) = _distinct_counts(table, [tuple(columns)])
    for size in range(1, (largest or len(columns)) + 1):
        sets = [s for s in combinations(columns, size) if not any(set(key) <= set(s) for key in found)]
        if not sets:
            break
        about = table.agg(*[_estimate(F.xxhash64(*_values(s))).alias(f"set{i}") for i, s in enumerate(sets)]).first()
        likely = [s for s, n in zip(sets, about) if n * (1 + MARGIN) >= (1 - allowance) * rows]
        for columns_, count in zip(likely, _distinct_counts(table, likely) if likely else []):
            if rows - count <= allowance * rows:
                found[columns_] = (rows, rows - count)
    return found


def discovered_keys(tables: Mapping[str, DataFrame], allowance: float = 0.05) -> DataFrame:
    """One row per key: table_name, column_set, distinct_rows and extra_rows."""
    rows = [(name, ",".join(key), *counts) for name, table in tables.items() for key, counts in keys_of(table, allowance).items()]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table_name string, column_set string, distinct_rows bigint, extra_rows bigint")


def discovered_references(tables: Mapping[str, DataFrame], allowance: float = 0.05) -> DataFrame:
    """Columns whose values nearly all occur in a one-column key of another table.

    Columns: from_table, from_column, to_table, to_column, filled_rows (rows with a
    value) and broken_rows (those whose value the key lacks). Pairs that fit by
    chance are listed too.

    A column with far more distinct values than the key can't refer to it: each
    value too many breaks a row. The columns of all other pairs are counted
    together, by value, in one shuffle.
    """
    columns = [(name, f.name, f.dataType.simpleString()) for name, table in tables.items() for f in table.schema]
    filled, about = [], []
    for table in tables.values():
        sizes = [(F.count(f"`{c}`"), _estimate(F.when(F.isnotnull(f"`{c}`"), F.xxhash64(f"`{c}`")))) for c in table.columns]
        row = table.agg(*[size.alias(f"size{i}") for i, size in enumerate(x for pair in sizes for x in pair)]).first()
        filled += row[::2]
        about += row[1::2]
    keys = {(name, key[0]) for name, table in tables.items() for key in keys_of(table, allowance, largest=1)}
    targets = [i for i, (name, column, _) in enumerate(columns) if (name, column) in keys]
    tried = [(a, b) for a, (name, _, kind) in enumerate(columns) for b in targets if columns[b][0] != name and columns[b][2] == kind]
    pairs = [(a, b) for a, b in tried if filled[a] and about[a] * (1 - MARGIN) <= about[b] * (1 + MARGIN) + allowance * filled[a]]
    broken = _broken_rows(tables, columns, pairs) if pairs else []
    found = [(*columns[a][:2], *columns[b][:2], filled[a], n) for (a, b), n in zip(pairs, broken) if n <= allowance * filled[a]]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, "from_table string, from_column string, to_table string, to_column string, filled_rows bigint, broken_rows bigint")


def _broken_rows(tables: Mapping[str, DataFrame], columns: list[tuple[str, str, str]], pairs: list[tuple[int, int]]) -> list[int]:
    """For each pair of column numbers, the rows of the first whose value doesn't occur in the second."""
    used = sorted({i for pair in pairs for i in pair})
    values = []
    for name, table in tables.items():
        own = [F.struct(F.lit(i).alias("column"), *_digest((columns[i][1],)), F.isnotnull(f"`{columns[i][1]}`").alias("filled")) for i in used if columns[i][0] == name]
        if own:
            values.append(table.select(F.inline(F.array(*own))).where("filled"))
    counts = reduce(DataFrame.union, values).groupBy("h1", "h2").agg(*[F.count_if(F.col("column") == i).alias(f"n{i}") for i in used])
    missing = [F.coalesce(F.sum(F.when(F.col(f"n{b}") == 0, F.col(f"n{a}"))), F.lit(0)).alias(f"broken{k}") for k, (a, b) in enumerate(pairs)]
    return list(counts.agg(*missing).first())
