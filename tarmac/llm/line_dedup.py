"""Deletes runs of lines that already stand in an earlier document or place.

The lines with a word are a document's sequence of line ids. Prefix doubling names
the blocks of 1, 2, 4, ... lines that start at each position; equal names mean
equal blocks, and two overlapping ones name a block of any length. Suffixes that
share a block form an interval of the suffix array, of which only the first place
is needed. So every position contributes the shortest blocks of ``min_words``
words that start and that end there; each interval keeps its first place and marks
the others, and marked blocks that overlap join into the maximal repeated runs.

Documents are ordered by ``doc_id`` (null first), then by a hash of their text.
Rows with the same id and text count as one document and are treated alike.
Repeats within a document count too. An empty line goes if the lines around it
go. A null text stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.stores import stored
from tarmac.llm.text_columns import let, words

#: A repeated run is deleted if it has at least this many words.
MIN_WORDS = 50


def _blocks(lines: Column, min_words: int) -> Column:
    """The shortest blocks of ``min_words`` words from and up to each line: name, first and last line.

    ``i`` and ``j`` number them among the lines with a word, ``first`` and ``last`` among all.
    """
    levels = max(1, (min_words - 1).bit_length())

    def names(hashes: Column) -> Column:
        level, found = hashes, [hashes]
        for j in range(levels):
            step = 1 << j
            level = let(level, lambda h, step=step: F.transform(
                F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + step))
            ))
            found.append(level)
        return F.array(*found)

    def reach(i: Column, forward: bool) -> Column:
        # Every line has a word, so min_words lines are enough.
        start = i + 1 if forward else F.greatest(i + 2 - min_words, F.lit(1))
        near = F.slice(lines, start, F.lit(min_words) if forward else i + 2 - start)
        near = near if forward else F.reverse(near)
        state = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        grow = lambda s, line: F.when(s["words"] >= min_words, s).otherwise(
            F.struct((s["lines"] + 1).alias("lines"), (s["words"] + line["n"]).alias("words"))
        )
        return F.aggregate(near, state, grow, lambda s: F.when(s["words"] >= min_words, s["lines"]))

    def named(table: Column) -> Column:
        def block(first: Column, count: Column) -> Column:
            level = F.length(F.bin(count)) - 1
            width = F.pow(F.lit(2), level).cast("int")
            at = F.get(table, level)
            return F.struct(
                F.xxhash64(F.get(at, first), F.get(at, first + count - width), count).alias("name"),
                first.alias("i"), (first + count - 1).alias("j"),
                F.get(lines, first)["at"].alias("first"), F.get(lines, first + count - 1)["at"].alias("last"),
            )

        ahead = F.transform(lines, lambda _, i: let(reach(i, True), lambda n: F.when(n.isNotNull(), block(i, n))))
        behind = F.transform(lines, lambda _, i: let(reach(i, False), lambda n: F.when(n.isNotNull(), block(i + 1 - n, n))))
        return F.array_distinct(F.filter(F.concat(ahead, behind), lambda b: b.isNotNull()))

    return let(names(F.transform(lines, lambda line: line["h"])), named)


def _lines(text: Column) -> Column:
    """The lines with a word: position in the text, hash and number of words."""
    each = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("h"), F.size(words(line)).alias("n")),
    )
    return F.filter(each, lambda line: line["n"] > 0)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs to delete: one row per affected document with ``runs``, an array of first and last line.

    Rows are keyed by ``doc_id`` and ``text_hash``. Line numbers count from 0 and include empty lines.
    """
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    blocks = let(_lines(F.col("text")), lambda lines: _blocks(lines, min_words))
    table = stored(texts.select("doc_id", "text_hash", F.explode(blocks).alias("b")).select("doc_id", "text_hash", "b.*"), "line-blocks")
    place = F.struct("doc_id", "text_hash", "first")
    origins = table.groupBy("name").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("latest > origin")
    later = table.join(origins, "name").where(place > F.col("origin"))
    document = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")
    before = F.max("j").over(document.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        later.withColumn("opens", F.coalesce(F.col("i") > before + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(document.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row of ``docs`` with ``text`` rid of repeated runs, and ``deleted_lines``, their number of lines.

    A column of ``docs`` named ``deleted_lines`` is replaced.
    """
    docs = docs.drop("deleted_lines")
    runs = repeated_runs(docs, min_words).select(F.col("doc_id").alias("run_doc"), F.col("text_hash").alias("run_hash"), "runs")
    same = F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.xxhash64("text") == F.col("run_hash"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists("runs", lambda r: i.between(r["first"], r["last"])))
    deleted = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    columns = [F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(c) if c == "text" else docs[c] for c in docs.columns]
    return docs.join(runs, same, "left").select(*columns, F.coalesce(deleted, F.lit(0)).alias("deleted_lines"))
