"""Small helpers shared by the operators: working tables and column packing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.runtime import fresh_folder


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_once(df: DataFrame, path: str) -> None:
    """Write `df` as Parquet and let Spark drop the shuffle files of the job when it ends."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: whatever reads the result survives the loss of an
    executor without repeating the work before it.
    """
    path = fresh_folder(df.sparkSession, label)
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **named: str) -> DataFrame:
    """The named columns under their new names, all others inside the struct `rest`.

    Extra columns can then have any name without clashing with working columns.
    """
    used = {name.lower() for name in named.values()}
    rest = [df[f"`{c}`"] for c in df.columns if c.lower() not in used]
    return df.select(*[df[f"`{old}`"].alias(new) for new, old in named.items()], F.struct(F.lit(0).alias("_"), *rest).alias("rest"))


def unpacked(df: DataFrame, source: DataFrame, named: dict[str, str], added: dict[str, Column]) -> DataFrame:
    """The columns of `source` in their order, then the added ones.

    `named` gives the columns that were not packed: source name to current
    name. An added column replaces a source column of the same name.
    """
    lower = {k.lower(): v for k, v in named.items()}
    new = {name.lower() for name in added}
    old = [(F.col(lower[c.lower()]) if c.lower() in lower else F.col("rest")[c]).alias(c) for c in source.columns if c.lower() not in new]
    return df.select(*old, *[value.alias(name) for name, value in added.items()])
