"""Removes passages that a corpus has already shown, line by line.

Every text is cut into lines, at line breaks and at sentence ends (passages
are often pasted into the middle of a physical line) and at commas of long
sentences. The lines of the corpus form one long sequence of line ids, and a
suffix array over it tells which runs of lines occur more than once:

* Prefix doubling ranks every position by its first 1, 2, 4, ... lines. Each
  round sorts the distinct pairs of ranks, not the positions. A position
  whose prefix occurs once can share no longer run and drops out.
* Positions that agree in their first n lines are a longest-common-prefix
  interval. The intervals just deep enough to hold ``min_words`` words cover
  every maximal repeated run of at least that many words, so doubling can stop
  there. Two overlapping ranks name a prefix of any length in between.
* The first position of an interval stays. The lines of the others go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.common import document_key, stored

MIN_WORDS = 25
# A line starts after a line break, after a sentence, and after commas from 200 characters into a sentence. Sentences
# of less than eight characters are often shouted words. Only those that end in the letters A to E end a line too.
BREAK = (
    r"(?=[^\n])(?:(?<=\n)|(?<=[.!?] )(?:(?<=[^.!?\n]{8}..)|(?<=[a-eA-E]..)|(?<=[a-eA-E]...))"
    r"|(?<=, )(?<=[^.!?\n]{200}))"
)


def split_lines(text: Column) -> Column:
    """The lines of ``text`` with their separators; joined without a separator they are ``text`` again."""
    return F.split(text, r"(?<=[\n ])" + BREAK)


def _line_table(docs: DataFrame) -> DataFrame:
    """One row per line: doc, key (on first lines), pos, rank (the line's id) and words (its spaces plus one).

    ``doc`` is the number of the document's first line in the corpus, so ``doc + pos`` numbers all lines in table order.
    """
    texts = docs.where(F.length("text") > 0).select(document_key().alias("key"), "text")
    # These are the lines of ``split_lines`` less their last separator, which is faster to find as a character.
    lines = texts.select("key", F.posexplode(F.split("text", r"[\n ]" + BREAK)).alias("pos", "line"))
    line = F.trim(F.col("line"), F.lit(" \n\r\t"))
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    key = F.when(F.col("pos") == 0, F.col("key")).alias("key")
    doc = (F.monotonically_increasing_id() - F.col("pos")).alias("doc")
    return lines.select(doc, key, "pos", F.xxhash64(line).alias("rank"), (spaces + 1).alias("words"))


def _repeated_stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, in unbroken stretches of at least ``min_words`` words.

    A repeated run lies within one stretch. Blocks from a line on that would fall short of ``min_words`` words
    without their first or their last line have ``least`` to ``most`` lines. ``longest`` is the stretch's largest ``most``.
    """
    repeated = lines.groupBy("rank").count().where("count > 1").select("rank")
    # Here and below, the hinted side has few rows with distinct keys, so a hash table spares sorting the lines.
    rows = lines.drop("key").join(repeated.hint("shuffle_hash"), "rank")
    in_doc = Window.partitionBy("doc").orderBy("pos")
    rows = rows.withColumn("stretch", F.col("pos") - F.row_number().over(in_doc))
    whole = Window.partitionBy("doc", "stretch")
    so_far = whole.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("total", F.sum("words").over(whole)).where(F.col("total") >= min_words)
    rows = rows.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))

    in_order = whole.orderBy("before")
    rows = rows.withColumn("least", F.count("*").over(in_order.rangeBetween(0, min_words - 1)))
    # All lines that are left, if they have too few words.
    after_next = F.coalesce(F.lead("least").over(in_order), F.lit(0))
    left = F.col("total") - F.col("before")
    most = F.when(left - F.col("words") >= min_words, F.greatest("least", after_next)).when(left >= min_words, after_next + 1)
    rows = rows.withColumn("most", most)
    return rows.select("doc", "stretch", "pos", "rank", "least", "most", F.max("most").over(whole).alias("longest"))


def _with_next(ranks: DataFrame, width: int) -> DataFrame:
    """Ranks by the first ``width`` lines with ``next``, the rank ``width`` lines on, and the blocks they name.

    Two ranks name a block of ``width`` to ``2 * width - 1`` lines: that of its first and that of its last ``width`` lines.
    """
    in_order = Window.partitionBy("doc", "stretch").orderBy("pos")
    near = F.map_from_entries(F.collect_list(F.struct("pos", "rank")).over(in_order.rangeBetween(0, width - 1)))
    last_part = lambda n: near[(F.col("pos") + n - width).cast("int")] if width > 1 else F.col("rank")
    shortest, longest = F.greatest("least", F.lit(width)), F.least("most", F.lit(2 * width - 1))
    sizes = F.when(F.col("most").isNotNull() & (shortest <= longest), F.sequence(shortest, longest))
    blocks = F.transform(sizes, lambda n: F.struct(n.alias("size"), F.col("rank").alias("head"), last_part(n).alias("tail")))
    following = F.max("rank").over(in_order.rangeBetween(width, width))
    return ranks.withColumns({"next": following, "blocks": F.filter(blocks, lambda b: b["tail"].isNotNull())})


def _double(ranks: DataFrame, width: int) -> DataFrame:
    """Ranks by the first ``2 * width`` lines, where a block needs them; unique prefixes drop out."""
    pairs = ranks.where(F.col("next").isNotNull() & (F.col("longest") >= 2 * width)).drop("blocks")
    prefixes = pairs.groupBy("rank", "next").count().where("count > 1").select("rank", "next")
    # Ids grow along a sorted table, so they order the prefixes as the sort did.
    ordered = stored(
        prefixes.orderBy("rank", "next").withColumn("new_rank", F.monotonically_increasing_id()), "line_prefixes"
    )
    return pairs.join(ordered.hint("shuffle_hash"), ["rank", "next"]).drop("rank", "next").withColumnRenamed("new_rank", "rank")


def repeated_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Blocks of lines with an earlier copy: doc (its key), start, size (in lines)."""
    all_lines = stored(_line_table(docs), "lines")
    ranks, width, named = _repeated_stretches(all_lines, min_words), 1, None
    while width <= min_words:
        ranks = stored(_with_next(ranks, width), "line_ranks")
        blocks = ranks.select("doc", "pos", F.explode("blocks").alias("b")).select((F.col("doc") + F.col("pos")).alias("place"), "doc", F.col("pos").alias("start"), "b.*")
        named = blocks if named is None else named.unionByName(blocks)
        ranks, width = _double(ranks, width), 2 * width
    intervals = named.groupBy("size", "head", "tail").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Read back as a table, so that Spark can split a passage with very many copies between tasks in the join.
    intervals = stored(intervals, "line_intervals")
    copies = named.join(intervals.hint("shuffle_hash"), ["size", "head", "tail"]).where("place > first")
    # Rows that repeat both id and text share a key. They all get the result of the first.
    keys = all_lines.where("pos = 0").groupBy("key").agg(F.min("doc").alias("doc"))
    return copies.join(keys, "doc").select(F.col("key").alias("doc"), "start", "size")


def _kept_spans(blocks: DataFrame) -> DataFrame:
    """Per document with repeated blocks: the spans of lines between them, and how many lines go."""
    end = F.col("start") + F.col("size")
    earlier = Window.partitionBy("doc").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(end).over(earlier)
    # A span is kept ahead of each block that starts beyond all earlier ones, and after the last.
    rows = blocks.select("doc", "start", end.alias("end"), F.coalesce(reached, F.lit(0)).alias("reached"))
    gap = F.when(F.col("start") > F.col("reached"), F.struct(F.col("reached").alias("from"), (F.col("start") - F.col("reached")).alias("size")))
    removed = F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))
    return rows.groupBy("doc").agg(
        F.array_sort(F.collect_list(gap)).alias("gaps"), F.max("end").alias("rest"), F.sum(removed).alias("n_removed")
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every later copy of a repeated run of lines cut from ``text``.

    A run counts from ``min_words`` words, and its first copy in table order
    stays. Text that repeats itself back to back keeps one period.
    All input columns stay; ``n_removed_lines`` is added (replaced if present).
    A text of which nothing is left becomes empty. Null and empty texts stay
    as they are, and rows that repeat both id and text count as one document.
    """
    spans = _kept_spans(repeated_blocks(docs, min_words)).select(
        F.col("doc").alias("__doc"), F.col("gaps").alias("__gaps"), F.col("rest").alias("__rest"), F.col("n_removed").alias("__n_removed")
    )
    rows = docs.withColumn("__doc", document_key()).join(spans.hint("shuffle_hash"), "__doc", "left")
    # The array is a column of its own, so a text is split once however many spans it keeps.
    rows = rows.withColumn("__lines", F.when(F.col("__rest").isNotNull(), split_lines(F.col("text"))))
    kept = F.transform("__gaps", lambda g: F.array_join(F.slice("__lines", g["from"] + 1, g["size"]), ""))
    rest = F.array_join(F.slice("__lines", F.col("__rest") + 1, F.size("__lines")), "")
    text = F.when(F.col("__rest").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), rest))
    removed = F.coalesce("__n_removed", F.lit(0)).cast("bigint")
    return rows.withColumns({"text": text, "n_removed_lines": removed}).drop("__doc", "__gaps", "__rest", "__n_removed", "__lines")
