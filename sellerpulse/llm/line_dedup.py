"""Remove passages that repeat an earlier one, found as runs of whole lines.

A passage is a run of lines of `least` characters or more, line breaks included. It is removed
where the same run stands at an earlier place (smaller doc_id, then position), whatever surrounds
either; less than that stays, as short lines repeat by chance. So every line removed is still
there at an earlier place.

From every line, the shortest run of `least` characters is looked up that begins with it, and the
shortest that ends with it. These cover every longer passage from its first line to its last, so
no run is longer than it must be and no two documents are compared. Only lines that occur again
can be part of one, which leaves few to look up.

Lines are known by a hash that a comparison of the bytes has shown to stand for one text alone.
Texts cross the network twice: as distinct lines for the comparison, and to be rewritten.
Otherwise only hashes move. Everything is DataFrame functions.

A text left with nothing becomes empty; its row stays. Null texts stay null. Rows equal in doc_id
and text count as one document. All other columns come back as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.llm.tables import spare, store

LEAST = 120


def _repeating_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, place, size, hash) of all lines that occur more than once."""
    versions = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("version"))
    # The outer form: else Spark tests the array's size first, splitting every text twice.
    lines = versions.select("doc_id", "version", F.posexplode_outer(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("hash", F.xxhash64("line"))
    compared = lines.groupBy("hash", "line").agg(F.count("*").alias("n"))
    again = compared.groupBy("hash").agg(F.count("*").alias("texts"), F.sum("n").alias("n")).where("texts = 1 and n > 1")
    sized = lines.select("doc_id", "version", "place", (F.length("line") + 1).cast("long").alias("size"), "hash")
    # Stored, so that the join can divide the rows of a very common line.
    return sized.join(store(again.select("hash"), "lines"), "hash", "left_semi")


def _runs(lines: DataFrame, least: int) -> DataFrame:
    """(doc_id, version, begin, hashes): the shortest runs of `least` characters from and to each line."""
    own = Window.partitionBy("doc_id", "version")
    lines = lines.withColumn("before", F.lag("place").over(own.orderBy("place"))).where("before is null or before != place")
    # Where lines are missing, the positions leave a gap that no run can bridge.
    missing = F.col("place") + 1 - F.row_number().over(own.orderBy("place"))
    lines = lines.withColumn("stop", F.sum("size").over(own.orderBy("place")) + missing * (least + 1))
    lines = lines.withColumn("start", F.col("stop") - F.col("size"))
    onward, back = own.orderBy("start").rangeBetween(0, least), own.orderBy("stop").rangeBetween(-least, 0)
    found = lines.select(
        "doc_id",
        "version",
        "place",
        *[f.over(w).alias(n) for w, k in ((onward, "onward"), (back, "back")) for f, n in ((F.collect_list("hash"), k), (F.sum("size"), f"{k}_size"))],
    )
    both = f"""array_distinct(array(
        named_struct('begin', place, 'hashes', onward, 'size', onward_size),
        named_struct('begin', place + 1 - size(back), 'hashes', back, 'size', back_size)))"""
    return found.select("doc_id", "version", F.expr(f"inline({both})")).where(F.col("size") > least).drop("size")


def repeated_lines(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(doc_id, version, places): which lines of a text, counted from 0, lie in a passage that repeats an earlier one.

    `version` is the text's hash.
    """
    runs = store(_runs(_repeating_lines(docs), least), "runs")
    at = F.struct("doc_id", "version", "begin")
    first = runs.groupBy("hashes").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    later = runs.join(store(first.select("hashes", "first"), "first-runs"), "hashes")
    # A run that overlaps its own first place would take part of that away.
    apart = "doc_id != first.doc_id or version != first.version or begin >= first.begin + size(hashes)"
    places = F.expr("sequence(begin, begin + size(hashes) - 1)")
    return later.where(apart).groupBy("doc_id", "version").agg(F.array_distinct(F.flatten(F.collect_list(places))).alias("places"))


def drop_repeated(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """The documents, with repeated passages removed from `text`."""
    key, version, gone, lines = (spare(docs, x) for x in ("repeated_doc", "repeated_version", "repeated_places", "lines"))
    found = repeated_lines(docs, least).toDF(key, version, gone)
    marked = docs.join(found, (F.col("doc_id") == F.col(key)) & (F.xxhash64("text") == F.col(version)), "left")
    marked = marked.withColumn(lines, F.when(F.col(gone).isNotNull(), F.split("text", "\n")))
    rest = F.expr(f"array_join(transform(array_except(sequence(0, size({lines}) - 1), {gone}), k -> {lines}[k]), '\n')")
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(rest)
    return marked.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])
