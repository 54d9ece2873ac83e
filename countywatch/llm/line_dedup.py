"""Delete passages of lines that repeat an earlier place of the corpus.

A run of lines of 50 words or more that occurred before is always deleted. At
every line the shortest such run that starts there is hashed, and the shortest
that ends there; together they cover every longer run. Each is looked up on
its own, so it does not matter whether its lines also occur elsewhere, apart
or in other company.

Shorter passages are found by fingerprints, which are chosen by winnowing. The
grams of a document start at every line and reach over 25 words; of all grams
that start within 25 words, the one with the smallest hash is a fingerprint.
Each fingerprint is compared with its first occurrence in the corpus (by
``doc_id``, then place), the match is extended line by line to both sides, by
25 words' worth of lines at most, and the matched lines are deleted. A deleted
line always has an equal earlier one, so the first copy stays.

Everything is built-in functions. Only hashes of lines are shuffled, except
where a document loses lines: its text then meets their numbers once. A
fingerprint that a third of all documents share is reduced to its first
occurrence in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countywatch.operators.joins import materialize

GRAM_WORDS = 25
WINDOW_WORDS = 25
# The deleted lines' numbers are broadcast up to this size, else joined by a shuffle.
BROADCAST_BYTES = 100_000_000
_KEY = ["doc_id", "text_hash"]


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.xxhash64("text"))


def line_hashes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, hashes): the hashes of each text's lines, equal rows once."""
    keyed = _with_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).where(F.col("text").isNotNull())
    lines = F.split("text", "\n")
    return keyed.select(*_KEY, F.transform(lines, lambda x: F.struct(
        F.xxhash64(x).alias("h"), (F.length(x) - F.length(F.translate(x, " ", "")) + 1).alias("words"))).alias("lines")
    ).dropDuplicates(_KEY)


def _placed(lines: DataFrame) -> DataFrame:
    """(doc_id, text_hash, line, h, words, at): each line with the number of words before it."""
    rows = lines.select(*_KEY, F.posexplode("lines").alias("line", "x")).select(
        *_KEY, "line", F.col("x.h").alias("h"), F.col("x.words").cast("long").alias("words"))
    so_far = Window.partitionBy(*_KEY).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("at", F.sum("words").over(so_far) - F.col("words"))


def repeated_runs(lines: DataFrame, run_words: int) -> DataFrame:
    """(doc_id, text_hash, gone): the lines of each shortest run of ``run_words`` words that occurred before."""
    doc = Window.partitionBy(*_KEY)
    from_here = doc.orderBy("at").rangeBetween(0, run_words - 1)
    up_to_here = doc.orderBy("end").rangeBetween(1 - run_words, 0)

    def run(frame):
        hashes = F.collect_list("h").over(frame)
        # Two hashes, since no lines are compared afterwards.
        return F.when(F.sum("words").over(frame) >= run_words, F.struct(
            F.min("line").over(frame).alias("line"), F.size(hashes).alias("n_lines"),
            F.xxhash64(hashes).alias("run"), F.hash(hashes).alias("check")))

    rows = _placed(lines).withColumn("end", F.col("at") + F.col("words"))
    rows = rows.select(*_KEY, run(from_here).alias("x"), run(up_to_here).alias("y"))
    runs = materialize(rows.select(*_KEY, F.explode(F.array_compact(F.array_distinct(F.array("x", "y")))).alias("r"))
                       .select(*_KEY, "r.*"))
    place = F.struct(*_KEY, "line")
    first = (runs.groupBy("run", "check").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first < last").drop("last"))
    return runs.join(first, ["run", "check"]).where(place > F.col("first")).select(
        *_KEY, F.sequence("line", F.col("line") + F.col("n_lines") - 1).alias("gone"))


def fingerprints(lines: DataFrame, gram_words: int = GRAM_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_hash, line, n_lines, gram): the winnowed grams; ``line`` counts from 0."""
    rows = _placed(lines)
    doc = Window.partitionBy(*_KEY)
    grams = F.collect_list("h").over(doc.orderBy("at").rangeBetween(0, gram_words - 1))
    rows = rows.withColumn("n_lines", F.size(grams)).withColumn("gram", F.xxhash64(grams)).drop("h")
    least = F.min("gram").over(doc.orderBy("at").rangeBetween(0, window_words - 1))
    rows = rows.withColumn("least", least)
    chosen = F.max("least").over(doc.orderBy("at").rangeBetween(1 - window_words, 0)) == F.col("gram")
    # Grams at the end of a text may fall short of their words; they are no evidence of a passage.
    reach = F.sum("words").over(doc.orderBy("at").rangeBetween(0, gram_words - 1))
    return (rows.withColumn("chosen", chosen).withColumn("reach", reach)
            .where(F.col("chosen") & (F.col("reach") >= gram_words)).select(*_KEY, "line", "n_lines", "gram"))


def repeated_lines(docs: DataFrame, gram_words: int = GRAM_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_hash, gone): the numbers of the lines to delete from each text that has any."""
    lines = materialize(line_hashes(docs))
    marks = materialize(fingerprints(lines, gram_words, window_words))
    place = F.struct(*_KEY, "line")
    first = (marks.groupBy("gram").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    pairs = marks.join(first, "gram").where(place > F.col("first"))
    hashes = lines.select(*_KEY, F.transform("lines", lambda x: x["h"]).alias("here"))
    source = hashes.select(*[F.col(c).alias(f"_{c}") for c in _KEY], F.col("here").alias("there"))
    pairs = (pairs.alias("p").join(hashes.alias("h"), [F.col(f"p.{c}").eqNullSafe(F.col(f"h.{c}")) for c in _KEY])
             .select("p.*", "here")
             .join(source, [F.col(f"first.{c}").eqNullSafe(F.col(f"_{c}")) for c in _KEY]))

    def matching(here, there):
        """How many leading elements are equal."""
        equal = F.zip_with(here, there, lambda a, b: F.coalesce(a == b, F.lit(False)))
        miss = F.array_position(equal, False)
        return F.when(miss == 0, F.size(equal)).otherwise(miss - 1).cast("int")

    def before(hashes, line):
        size = F.least(line, F.lit(window_words))
        return F.reverse(F.slice(hashes, line - size + 1, size))

    line, other = F.col("line"), F.col("first.line")
    back = matching(before(F.col("here"), line), before(F.col("there"), other))
    reach = F.col("n_lines") + window_words
    ahead = matching(F.slice("here", line + 1, reach), F.slice("there", other + 1, reach))
    # A gram's hash may collide; only lines that are equal themselves go.
    gone = F.when(ahead > 0, F.sequence(line - back, line + ahead - 1)).otherwise(F.array().cast("array<int>"))
    found = pairs.select(*_KEY, gone.alias("gone")).where(F.size("gone") > 0)
    found = found.unionByName(repeated_runs(lines, gram_words + window_words))
    return found.groupBy(*_KEY).agg(F.array_distinct(F.flatten(F.collect_set("gone"))).alias("gone"))


def dedup_lines(docs: DataFrame, gram_words: int = GRAM_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with the repeated lines gone from ``text``, and ``lines_removed``.

    A text that only repeats earlier ones becomes empty; the row stays. Rows
    with equal ``doc_id`` and text count as one document and are treated
    alike. Null and empty texts stay as they are. Lines are compared as they
    are written, with their case and white space.
    """
    gone = materialize(repeated_lines(docs, gram_words, window_words))
    size = gone.agg(F.sum(F.size("gone") * 4 + 50)).first()[0] or 0
    gone = F.broadcast(gone) if size <= BROADCAST_BYTES else gone

    def own(name: str) -> Column:
        """A column of ``docs``, whose names may be any."""
        return F.col(f"d.`{name.replace('`', '``')}`")

    match = own("doc_id").cast("long").eqNullSafe(F.col("g.doc_id")) & (F.xxhash64(own("text")) == F.col("g.text_hash"))
    lost = F.col("g.gone")
    rest = F.array_join(F.filter(F.split(own("text"), "\n"), lambda x, i: ~F.array_contains(lost, i)), "\n")
    columns = [F.when(lost.isNull(), own("text")).otherwise(rest).alias("text") if c == "text" else own(c)
               for c in docs.columns if c != "lines_removed"]
    return docs.alias("d").join(gone.alias("g"), match, "left").select(
        *columns, F.coalesce(F.size(lost), F.lit(0)).cast("long").alias("lines_removed"))
