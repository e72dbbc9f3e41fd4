"""Write web pages as WARC files and read WARC files back, in parallel.

Writing gives one record per page. Of pages with equal payloads, the one with
the largest id is stored in full and the others refer to it.

A WARC file can be read from any position by looking for the line that begins a
record, but a payload may hold that line too. So readers only propose records:
every place where a record might begin, with the place where it says that the
next one begins. Following these links from the start of the file keeps the
true records. Stretches in which every record ends where the next begins are
followed as one step, and the steps that are left by pointer jumping, which
doubles the distance each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrlake.llm.line_dedup import key_hashes
from hrlake.llm.tables import stored
from hrlake.runtime import fresh_folder

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
RECORDS_PER_FILE = 20_000


def write_pages(pages: DataFrame, path: str, min_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record per row of `pages` under `path`.

    Payloads of at least `min_bytes` bytes that equal another page's are written
    once. Rows that repeat the largest id of such a group are all stored in
    full. Null html is an empty payload, a null url an empty one, and a line
    break in a url becomes a space.
    """
    html = F.coalesce(pages[html_col], F.lit(""))
    url = F.regexp_replace(F.coalesce(pages[url_col], F.lit("")), r"[\r\n]", " ")
    rows = pages.select(pages[id_col].cast("long").alias("page"), url.alias("url"), html.alias("html"), F.octet_length(html).cast("long").alias("bytes"), F.sha1(html.cast("binary")).alias("digest"))
    owners = rows.where(F.col("bytes") >= min_bytes).groupBy("digest", "bytes").agg(F.max("page").alias("owner"), F.count("*").alias("copies")).where("copies > 1")
    # Once stored its size is known, so Spark joins it without moving the pages if it is small.
    known = rows.join(stored(owners.drop("copies"), "warc-owners"), ["digest", "bytes"], "left")
    revisit = F.col("owner").isNotNull() & ~F.col("page").eqNullSafe(F.col("owner"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    def page_uri(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page_uri(F.col("page"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("bytes")),
        F.when(revisit, line("WARC-Refers-To", page_uri(F.col("owner")))).otherwise(F.lit("")),
        line("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
    )
    known.select(record.alias("value")).write.option("lineSep", GAP).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def texts(spark: SparkSession, path: str) -> DataFrame:
    """The text of the files, cut at every line that might begin a record, with two hashes of each piece."""
    # Spark splits the files at the first line of a record. What comes before the first is empty.
    return spark.read.option("lineSep", MAGIC).text(path).select("value", *key_hashes(F.col("value")), "_metadata")


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """What each piece of the files tells by itself; its text stays in the files.

    `head`, `begin` (where a payload begins in the piece), its declared `size`
    (null without a readable header), and its `digest` if it ends in the piece.
    """
    head = F.substring_index("value", GAP, 1)
    declared = F.regexp_extract("head", r"(?:^|\n)(?i:Content-Length): *(\d{1,18})(?:\r|$)", 1)
    size = F.when((declared != "") & (F.col("begin") <= F.col("bytes")), declared.cast("long"))
    payload = F.substring(F.col("value").cast("binary"), F.col("begin") + 1, F.col("size").cast("int"))
    cut = texts(spark, path).select("value", "h1", "h2", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("piece"), F.octet_length("value").cast("long").alias("bytes"), head.alias("head"))
    cut = cut.withColumn("begin", F.octet_length("head") + len(GAP)).withColumn("size", size)
    return stored(cut.withColumn("digest", F.when(F.col("begin") + F.col("size") <= F.col("bytes"), F.sha1(payload))).drop("value"), "warc-pieces")


def candidates(parts: DataFrame) -> DataFrame:
    """Every place in the files where a record might begin: file and piece with its positions.

    `at` is the position of the record's first line, `until` where the next
    place begins, and `next` where the record says that the next one does.
    """
    # A piece follows the record line that ends the piece before it; the positions are sums over the file.
    order = Window.partitionBy("file").orderBy("block", "piece")
    before = F.coalesce(F.sum(F.col("bytes") + len(MAGIC)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = parts.select("file", "block", "piece", "bytes", "begin", "size").withColumn("body", before).withColumn("at", F.col("body") - len(MAGIC)).where("at >= 0")
    return placed.withColumn("until", F.col("body") + F.col("bytes")).withColumn("next", F.col("body") + F.col("begin") + F.col("size") + len(GAP)).select("file", "piece", "at", "until", "next")


def true_records(found: DataFrame) -> DataFrame:
    """The candidates that a chain of records from the start of their file reaches."""
    order = Window.partitionBy("file").orderBy("at")
    # The text source drops a separator at the very end of a file, so a last record may end beyond `until`.
    linked = F.coalesce(F.col("next") == F.col("until"), F.lit(False))
    jumps = found.where(F.col("next").isNotNull() & ~linked).select("file", F.col("next").alias("at")).distinct().withColumn("target", F.lit(True))
    marked = found.withColumn("linked", linked).join(jumps, ["file", "at"], "left")
    starts = F.col("target").isNotNull() | ~F.coalesce(F.lag("linked").over(order), F.lit(False))
    runs = marked.withColumn("run", F.max(F.when(starts, F.col("at"))).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    steps = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("to"))
    reached = steps.where("run = 0").select("file", "run")
    # Only runs that something jumps to matter besides the first.
    steps = stored(steps.join(steps.select("file", F.col("run").alias("to")), ["file", "to"], "left_semi"), "warc-steps")
    left = steps.count()
    while left > 0:
        # All runs reached so far also reach what lies one jump on; then each jump is doubled.
        reached = stored(reached.union(reached.join(steps, ["file", "run"]).select("file", F.col("to").alias("run"))).distinct(), "warc-reached")
        onward = steps.select("file", F.col("run").alias("to"), F.col("to").alias("then"))
        steps = stored(steps.join(onward, ["file", "to"]).select("file", F.col("then").alias("to"), "run"), "warc-steps")
        left = steps.count()
    return runs.join(reached, ["file", "run"], "left_semi").select(found.columns)


def long_payloads(spark: SparkSession, path: str, parts: DataFrame, found: DataFrame, records: DataFrame) -> DataFrame:
    """The payloads that hold the first line of a record and so go on in later pieces, by the number of their first one."""
    order = Window.partitionBy("file").orderBy("at")
    owner = F.last("owner", True).over(order)
    owners = records.select("piece", F.struct(F.col("piece").alias("first"), "next", "begin", "size", F.col("digest").isNotNull().alias("whole")).alias("owner"))
    owned = found.select("file", "piece", "at").join(owners, "piece", "left").withColumn("owner", owner).where("NOT owner.whole AND at < owner.next")
    owned = stored(owned.select("piece", "at", "owner").join(parts.select("piece", "h1", "h2"), "piece").drop("piece"), "warc-long")
    if owned.isEmpty():  # no need to read the files again
        return spark.createDataFrame([], "piece BIGINT, payload BINARY")
    wanted = texts(spark, path).join(owned.select("h1", "h2").distinct(), ["h1", "h2"], "left_semi").dropDuplicates(["h1", "h2"])
    joined = owned.join(wanted, ["h1", "h2"]).groupBy("owner").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "value")))["value"], MAGIC).alias("text"))
    return joined.select(F.col("owner.first").alias("piece"), F.substring(F.col("text").cast("binary"), F.col("owner.begin") + 1, F.col("owner.size").cast("int")).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under `path`, without its payload.

    Columns: file, at, type, record_id, url, refers_to, payload_digest (as
    declared), and the length and SHA-1 of the payload as read: payload_bytes and
    stored_digest. A revisit holds no payload; `with_referred` looks values up
    in the response. `with_payloads` adds the payloads.
    """
    return _read(spark, path).drop("h1", "h2", "begin", "size", "long")


def with_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The records of `read_records` with their payloads, for which the files are read once more."""
    records = _read(spark, path)
    held = records.where("long IS NULL AND payload_bytes IS NOT NULL").select("h1", "h2").distinct()
    found = texts(spark, path).join(held, ["h1", "h2"], "left_semi").dropDuplicates(["h1", "h2"]).select("h1", "h2", "value")
    short = F.substring(F.col("value").cast("binary"), F.col("begin") + 1, F.col("size").cast("int"))
    payload = F.when(F.col("payload_bytes").isNotNull(), F.coalesce("long", short))
    return records.join(found, ["h1", "h2"], "left").withColumn("payload", payload).drop("h1", "h2", "begin", "size", "long", "value")


def _read(spark: SparkSession, path: str) -> DataFrame:
    head = F.concat(F.lit("\n"), F.col("head"), F.lit("\r"))

    def value(name: str) -> Column:
        found = F.regexp_extract(head, rf"\n(?i:{name}): *([^\r\n]*)\r", 1)
        return F.when(found != "", found)

    parts = pieces(spark, path)
    found = stored(candidates(parts), "warc-candidates")
    records = true_records(found).join(parts.select("piece", "h1", "h2", "head", "begin", "size", "digest"), "piece")
    records = stored(records, "warc-records")
    kind = value("WARC-Type")
    holds = ~F.coalesce(kind == "revisit", F.lit(False))
    return records.join(long_payloads(spark, path, parts, found, records), "piece", "left").select(
        "file",
        "at",
        kind.alias("type"),
        value("WARC-Record-ID").alias("record_id"),
        value("WARC-Target-URI").alias("url"),
        value("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(value("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        F.when(holds, F.coalesce(F.octet_length("payload").cast("long"), F.when(F.col("digest").isNotNull(), F.col("size")))).alias("payload_bytes"),
        F.when(holds, F.coalesce(F.sha1("payload"), "digest")).alias("stored_digest"),
        F.col("payload").alias("long"),
        "h1",
        "h2",
        "begin",
        "size",
    )


def with_referred(records: DataFrame, *columns: str) -> DataFrame:
    """`records` where revisits take the named columns from the response that they refer to."""
    # Records can share an id, so the declared digest has to agree too.
    told = records.where("type = 'response'").groupBy(F.col("record_id").alias("refers_to"), "payload_digest").agg(F.first(F.struct(*columns)).alias("told"))
    both = records.join(told, ["refers_to", "payload_digest"], "left")
    return both.select(*[F.when(F.col("type") == "revisit", F.col("told")[c]).otherwise(F.col(c)).alias(c) if c in columns else c for c in records.columns])


def warc_digest(pages: DataFrame) -> DataFrame:
    """Write all pages as WARC files, read the files back and describe each page's record."""
    path = fresh_folder(pages.sparkSession, "warc")
    write_pages(pages, path)
    read = stored(read_records(pages.sparkSession, path), "warc-read")
    read = with_referred(read, "payload_bytes", "stored_digest")

    def page(uri: str) -> Column:
        number = F.regexp_extract(uri, r"<urn:page:(-?\d+)>", 1)
        return F.when(number != "", number.cast("long"))

    return read.select(page("record_id").alias("page_id"), "payload_bytes", F.col("stored_digest").alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
