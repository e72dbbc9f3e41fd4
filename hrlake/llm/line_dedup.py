"""Drop lines that many documents repeat, with a levelled index of line hashes.

The index is a set of sorted runs with an entry per distinct line: its 128-bit
hash, the number of documents that hold it and the largest document id among
them. Every batch of documents is joined with the runs. Lines that no run holds
yet become a run of their own. The others are counted in a second, much smaller
family of runs, as most lines occur once. Once a level holds `fanout` runs, they
are merged into one run of the next level, so the number of runs grows with the
logarithm of the number of batches. At the end, the counts of both families
together tell which lines of the documents are dropped.

A line is compared by its key: ASCII white space is stripped at both ends and
A-Z are lower-cased. Only keys of at least `min_chars` code points count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.levels import SortedRuns, id_ranges
from hrlake.llm.tables import packed, stored, unpacked

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    # lower() would also change letters beyond ASCII, so only pure ASCII lines use it.
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.char_length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def key_hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes of a key: the second is seeded by a constant."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


class LineRuns:
    """Levelled sorted runs of line hashes: `seen` holds every line once, `again` its later sightings."""

    def __init__(self, spark: SparkSession, min_chars: int = 40, fanout: int = 3):
        self.min_chars = min_chars
        self.seen, self.again = (SortedRuns(spark, ["h1", "h2"], {"docs": "sum", "last_doc": "max"}, fanout) for _ in range(2))

    def add(self, batch: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add the lines of a batch of documents."""
        long_lines = F.filter(lines_of(batch[text_col]), lambda line: F.char_length(line) >= self.min_chars)
        keys = F.array_distinct(F.transform(long_lines, line_key))
        entries = batch.select(batch[id_col].alias("doc"), F.explode(keys).alias("key")).where(F.char_length("key") >= self.min_chars)
        lines = entries.select("doc", *key_hashes(F.col("key"))).groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc").alias("last_doc"))
        if not self.seen.written:
            self.seen.add(lines)
            return
        # One join splits the batch, so its lines are hashed and moved once.
        known = self.seen.entries().select("h1", "h2", F.lit(True).alias("known"))
        lines = stored(lines.join(known, ["h1", "h2"], "left"), "line-batch")
        self.seen.add(lines.where("known IS NULL").drop("known"))
        self.again.add(lines.where("known").drop("known"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Entries of lines that at least `min_docs` documents hold."""
        sightings = self.seen.entries().union(self.again.entries())
        return sightings.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc")).where(F.col("docs") >= min_docs)

    def clean(self, docs: DataFrame, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Drop repeated lines from every document but the last that holds them.

        All columns stay; the text holds the remaining lines joined by a line
        feed. `n_lines` (before) and `n_dropped` are added and replace columns
        of those names. A null text is one empty line and becomes an empty
        text. A null id is smaller than any other.
        """
        rows = packed(docs, doc=id_col, text=text_col).withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
        keys = (
            rows.select("doc", "text_hash", F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
            .where(F.char_length("line") >= self.min_chars)
            .select("doc", "text_hash", "pos", line_key(F.col("line")).alias("key"))
            .where(F.char_length("key") >= self.min_chars)
            .select("doc", "text_hash", "pos", *key_hashes(F.col("key")))
        )
        drops = (
            keys.join(self.repeated(min_docs).select("h1", "h2", "last_doc"), ["h1", "h2"])
            .where(~F.col("doc").eqNullSafe(F.col("last_doc")))
            .groupBy(F.col("doc").alias("drop_doc"), F.col("text_hash").alias("drop_hash"))
            .agg(F.collect_set("pos").alias("dropped"))
        )
        split = rows.select("doc", "text_hash", "rest", lines_of(F.col("text")).alias("lines"))
        joined = split.join(drops, F.col("doc").eqNullSafe(F.col("drop_doc")) & (F.col("text_hash") == F.col("drop_hash")), "left")
        kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
        text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(F.transform(kept, lambda p: F.get(F.col("lines"), p)), "\n"))
        return unpacked(
            joined.select("doc", "rest", text.alias("text"), F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")),
            docs,
            {id_col: "doc", text_col: "text"},
            {"n_lines": F.col("n_lines"), "n_dropped": F.col("n_dropped")},
        )


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index all documents batch by batch, then clean them all; see `LineRuns.clean`."""
    runs = LineRuns(docs.sparkSession, min_chars)
    for batch in id_ranges(docs, batches, id_col):
        runs.add(batch, id_col, text_col)
    return runs.clean(docs, min_docs, id_col, text_col)


def line_dedup_digest(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many were dropped and a hash of the text that is left."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
