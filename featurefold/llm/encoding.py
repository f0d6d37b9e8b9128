"""SentencePiece encoding and decoding of whole tables.

The words that recur most are encoded once, as a relation: their substrings are joined to the piece
table, and the pieces found, the edges of a lattice from each word's start to its end, are grouped by
word and folded into its cut. The tasks that encode the texts get these cuts, at most ``table_words`` of
them, and cut each remaining word by the same rules when they first meet it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.llm.pieces import SPACE, PieceModel, load_pieces, word_portions
from featurefold.session import stable

LONGEST_WORD = 60  # in the table: its cut is a set of places held in the bits of a long
KNOWN_WORDS = 200_000  # further words whose pieces a task remembers before it starts afresh

#: Joins neighbours, the piece with the best score first, until none is left to join. ``places`` holds
#: where symbols begin and end; edges come in the order of their scores.
MERGE_FOLD = """aggregate(sequence(1, length(word)), shiftleft(2L, length(word)) - 1, (places, step) ->
    places & ~coalesce(get(filter(edges, e -> places & e.ends = e.ends and bit_count(places & e.inside) = 1), 0).inside, 0L))"""

#: Viterbi: for each place the best sum of scores up to it, with the places on that way.
VITERBI_FOLD = """element_at(aggregate(array_sort(edges, (a, b) -> a.end - b.end),
    transform(sequence(0, length(word)), i -> named_struct('cost', if(i = 0, 0D, double('inf')), 'places', 1L)),
    (best, e) -> if(best[e.start].cost + e.cost < best[e.end].cost,
        transform(best, (b, i) -> if(i = e.end, named_struct('cost', best[e.start].cost + e.cost,
            'places', best[e.start].places | shiftleft(1L, e.end)), b)), best)), -1).places"""


def recurring_words(texts: DataFrame, most: int) -> DataFrame:
    """``word``: the most frequent words of ``text``, as many whole frequency classes as fit in ``most``."""
    words = texts.select(F.explode(F.split("text", " ")).alias("word")).where(
        (F.length("word") > 0) & (F.length("word") < LONGEST_WORD) & ~F.contains("word", F.lit(SPACE)))
    counted = stable(words.groupBy("word").count().where("count > 1"))
    # distinct counts are few: k of them need k * k / 2 words
    least, total = None, 0
    for row in counted.groupBy("count").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("count")).toLocalIterator():
        total += row.words
        if total > most:
            break
        least = row["count"]
    return counted.where(F.col("count") >= least if least else F.lit(False)).select(F.concat(F.lit(SPACE), "word").alias("word"))


def cut_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """``(word, ids)``, without words that hold a character for which there is no piece."""
    table = [(piece, -model.scores[piece], at) for piece, at in model.ids.items()]
    pieces = words.sparkSession.createDataFrame(table, "piece string, cost double, id int")
    longest = max(map(len, model.ids))
    ends = words.select("word", F.explode(F.expr("sequence(1, length(word))")).alias("end"))
    parts = ends.select("word", "end", F.explode(F.expr(f"sequence(greatest(0, end - {longest}), end - 1)")).alias("start"))
    found = parts.withColumn("piece", F.expr("substring(word, start + 1, end - start)")).join(F.broadcast(pieces), "piece")
    edge = F.struct("cost", "start", "end", "id", F.expr("shiftleft(1L, start) | shiftleft(1L, end)").alias("ends"),
                    F.expr("shiftleft(1L, end) - shiftleft(2L, start)").alias("inside"))
    lattice = found.groupBy("word").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    lattice = lattice.where("size(filter(edges, e -> e.end = e.start + 1)) = length(word)")
    cut = lattice.withColumn("places", F.expr(MERGE_FOLD if model.merges else VITERBI_FOLD))
    chosen = "filter(edges, e -> places & e.ends = e.ends and places & e.inside = 0)"
    return cut.select("word", F.expr(f"transform(array_sort(transform({chosen}, e -> struct(e.start, e.id))), e -> e.id)").alias("ids"))


def encode_texts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", table_words: int = 200_000
) -> DataFrame:
    """``id, piece_ids, n_tokens, restored`` for every row, from its whole text.

    ``restored`` tells whether decoding gives the text back, which fails only where it holds the space
    mark itself. A null text has null ids, an empty one none. ``model_path`` is a model file that the
    driver can open; the cuts of ``table_words`` words reach the driver and every executor.
    """
    model = load_pieces(model_path)
    cuts = cut_words(recurring_words(docs.select(F.col(text_col).alias("text")), table_words), model).toArrow()
    ids = cuts["ids"].combine_chunks()
    values, ends = ids.flatten().to_numpy().astype("<i4").tobytes(), np.cumsum([0, *ids.value_lengths().to_numpy()]) * 4
    table = {word: values[a:b] for word, a, b in zip(cuts["word"].to_pylist(), ends.tolist(), ends[1:].tolist())}
    shared = docs.sparkSession.sparkContext.broadcast((model, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        decoding = model.decoding()
        rest: dict[str, bytes] = {}
        for batch in batches:
            first = 0
            for words in word_portions(batch["text"]):
                used = set().union(*words).difference(table)
                new = used.difference(rest)
                if len(rest) + len(new) > KNOWN_WORDS:
                    rest.clear()
                    new = used
                for word, pieces in model.cut(new):
                    rest[word] = np.array(model.number(pieces), "<i4").tobytes()
                ids = [np.frombuffer(b"".join([table.get(w) or rest[w] for w in text]), "<i4") for text in words]
                rows = batch.slice(first, len(words))
                first += len(words)
                restored = [decode(i.tolist(), decoding) == (t.as_py() or b"") for i, t in zip(ids, rows["text"])]
                offsets = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *ids])), mask=rows["text"].is_null())
                yield pa.RecordBatch.from_arrays([rows["id"], lists, pa.array(restored, pa.bool_())], ["id", "piece_ids", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    encoded = rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, piece_ids array<int>, restored boolean")
    return encoded.select(F.col("id").alias(id_col), "piece_ids", F.size("piece_ids").alias("n_tokens"), "restored")


def decode(ids: list[int], decoding: list[bytes]) -> bytes:
    """The UTF-8 text of some piece ids, without the space that encoding puts before it."""
    return b"".join([decoding[i] for i in ids])[1:]


def decoder(spark: SparkSession, model_path: str) -> Callable[[str | Column], Column]:
    """A column function from piece ids back to texts. Null gives null."""
    shared = spark.sparkContext.broadcast(load_pieces(model_path).decoding())

    def run(rows: pa.Array) -> pa.Array:
        texts = (decode(row.values.to_pylist(), shared.value) if row.is_valid else None for row in rows)
        return pa.array([t if t is None else t.decode("utf-8", "replace") for t in texts], pa.string())

    return F.arrow_udf(run, "string")
