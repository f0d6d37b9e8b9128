"""Token counts of texts under a SentencePiece model.

Counting needs no token lists: the distinct words of some texts are put in order, which lines them up as
the paths of a trie, and each path is scored on from the prefix it shares with the one before. What
remains of a word is the number of pieces at its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurefold.llm.pieces import load_pieces, word_portions

KNOWN_WORDS = 1_000_000  # whose counts a task remembers before it starts afresh


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens`` for every row: how many pieces its whole text is encoded into.

    Null and empty texts have none. ``model_path`` is a model file that the driver can open.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.value, {}

        for batch in batches:
            found = []
            for words in word_portions(batch["text"]):
                new = set().union(*words).difference(counts)
                if len(counts) + len(new) > KNOWN_WORDS:
                    counts.clear()
                    new = set().union(*words)
                for word, pieces in model.cut(new):
                    counts[word] = sum(1 if p in model.ids else len(p.encode("utf-8", "replace")) for p in pieces)
                found += [sum(map(counts.__getitem__, w)) for w in words]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int64())], ["id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)
