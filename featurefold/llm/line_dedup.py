"""Removal of line runs that stand earlier in the corpus.

The corpus is read as sequences of line hashes, blank lines left out. Every place in a sequence begins
a suffix, and suffixes are named by prefix doubling: the name of its first ``2k`` lines is made of the
names of the first ``k`` lines here and ``k`` lines on. Suffixes with the same name form an interval of
the suffix array in which the longest common prefix has at least that length, so the places in such an
interval are the copies of one line run, and the first of them stays.

Doubling ends at the length at which every run has enough words to count. A longer repeated run is made
up of the shortest runs with enough words that begin at its lines and those that end at its lines: where
too few words follow for a run to begin, as at a short last line, one that ends there holds the line. So
removing the runs of both kinds removes it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurefold.llm.columns import unused_name
from featurefold.session import scratch_path

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def line_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``(id, line, until, name)``: the shortest runs with ``min_words`` words that begin or end at each line.

    ``line`` and ``until`` are the numbers of the first and last line. Equal runs have equal names, and a
    run that is the shortest from both sides is there once. Lines after which the text has too few words
    left begin no run, and lines before which it has too few end none.
    """
    lines = docs.where("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    trimmed = F.btrim("content", F.lit(SPACES))
    # the limit stops the split as soon as the line is known to hold enough words
    words = F.size(F.split(trimmed, SPACE, min_words))
    lines = lines.where(trimmed != "").select("id", "line", F.xxhash64("content").alias("name1"), words.alias("words"))

    order = Window.partitionBy("id").orderBy("line")
    lines = lines.withColumn("total", F.sum("words").over(order))
    length = 1
    while 2 * length <= min_words:
        further = F.lead(f"name{length}", length).over(order)
        lines = lines.withColumn(f"name{2 * length}", F.when(further.isNotNull(), F.xxhash64(f"name{length}", further)))
        length *= 2
    begun, ended = [], []
    for size in range(1, min_words + 1):
        half = 1 << (size.bit_length() - 1)
        words = F.lead("total", size - 1).over(order) - F.col("total") + F.col("words")
        name = F.xxhash64(f"name{half}", F.lead(f"name{half}", size - half).over(order), F.lit(size))
        begun.append(F.when(words >= min_words, F.struct("line", F.lead("line", size - 1).over(order).alias("until"), name.alias("name"))))

        words = F.col("total") - F.lag("total", size - 1).over(order) + F.lag("words", size - 1).over(order)
        name = F.xxhash64(F.lag(f"name{half}", size - 1).over(order), F.lag(f"name{half}", half - 1).over(order), F.lit(size))
        run = F.struct(F.lag("line", size - 1).over(order).alias("line"), F.col("line").alias("until"), name.alias("name"))
        # with too few words before its last line, the run is also the shortest from its first line on
        ended.append(F.when(words >= min_words, F.struct((words - F.col("words") >= min_words).alias("new"), run.alias("run"))))
    end = F.coalesce(*ended)
    both = lines.select("id", F.coalesce(*begun).alias("begun"), F.when(end["new"], end["run"]).alias("ended"))
    return both.select("id", F.inline(F.array_compact(F.array("begun", "ended"))))


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``(id, lines)``: the numbers, from 0, of the lines of ``text`` that belong to later copies."""
    path = scratch_path(docs.sparkSession, "line-runs")
    line_runs(docs, min_words).write.parquet(path)
    runs = docs.sparkSession.read.parquet(path)
    firsts = runs.groupBy("name").agg(F.min(F.struct("id", "line", "until")).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = runs.join(firsts.where("n > 1").select("name", "first"), "name")
    later = copies.where("id > first.id or id = first.id and line > first.until")
    return later.select("id", F.explode(F.sequence("line", "until")).alias("line")).groupBy("id").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The table with every line run removed that stands earlier, be it in the same document.

    Earlier means in a document with a smaller id or further up in the same one. Runs of one or more
    lines count from ``min_words`` words on and are equal when their lines are, blank lines between them
    aside. A copy that overlaps the first one stays. Null texts stay null, a text of which nothing is
    left becomes empty, and rows with a null id are neither compared nor changed. Rows that share an id
    count as one document with one text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gone = unused_name(docs)
    found = repeated_lines(rows, min_words).select(F.col("id").alias(gone + "id"), F.col("lines").alias(gone))
    lines = F.split(text_col, "\n")
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone)))
    text = F.array_join(F.transform(left, lambda i: F.get(F.col(gone + "lines"), i)), "\n")
    both = docs.join(found, F.col(id_col) == F.col(gone + "id"), "left").withColumn(gone + "lines", F.when(F.col(gone).isNotNull(), lines))
    return both.withColumn(text_col, F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(text)).select(docs.columns)
