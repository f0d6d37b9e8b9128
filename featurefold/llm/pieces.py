"""Piece tables of SentencePiece models, and how a word is cut into their pieces.

Texts are cut into *words* that no piece crosses: spaces and what follows up to the next space, a space
before the text included. For both kinds of model the pieces of a word's prefix tell how longer words
with that prefix go on, so sorted words are cut along the trie they form, each shared prefix once.

- Unigram models take the cut with the highest sum of scores. A prefix keeps its best sum and last piece.
- Merge models (BPE) join neighbours in the order of scores. Two pieces can stand side by side if their
  joined text is cut into just these two, and a cut is right if all its neighbours can. So of the pieces
  that may end a prefix exactly one can follow the pieces of the rest, and that one is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
KNOWN_NEIGHBOURS = 300_000  # that a task remembers before it starts afresh
PORTION_CHARS = 1 << 21


@dataclass
class PieceModel:
    """``scores`` and ``ids`` by piece; ``bytes`` are the ids of the 256 single bytes."""

    scores: dict[str, float]
    ids: dict[str, int]
    bytes: list[int]
    merges: bool
    unknown: float = 0.0  # score of a character without a piece, below that of any piece
    endings: set[str] = field(default_factory=set)  # of pieces, whole ones included
    neighbours: dict[tuple[str, str], bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.unknown = min(self.scores.values()) - 10
        self.endings = {piece[i:] for piece in self.ids for i in range(len(piece))}

    def merge(self, word: str) -> list[str]:
        """The pieces of a word by joining neighbours, the best joint piece first."""
        parts = list(word)
        while True:
            joint = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joint:
                return parts
            i = min(joint)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def can_follow(self, a: str, b: str) -> bool:
        known = self.neighbours.get((a, b))
        if known is None:
            if len(self.neighbours) >= KNOWN_NEIGHBOURS:
                self.neighbours.clear()
            known = self.neighbours[a, b] = self.merge(a + b) == [a, b]
        return known

    def cut(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word, in sorted order, with its pieces. Characters without a piece stand alone."""
        scores, endings, neighbours = self.scores, self.endings, self.neighbours
        before = ""
        last: list[str] = [""]  # last piece of the prefix of each length
        best: list[float] = [0.0]
        for word in sorted(words):
            if self.merges and word.startswith(SPACE * 2):  # runs of spaces have equal scores
                yield word, self.merge(word)
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found, top = word[end - 1], best[end - 1] + self.unknown
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    score = scores.get(piece)
                    if score is None:
                        continue
                    if self.merges:
                        before_it = last[start]
                        known = neighbours.get((before_it, piece)) if start else True
                        if known or known is None and self.can_follow(before_it, piece):
                            found = piece
                            break
                    elif best[start] + score > top:
                        found, top = piece, best[start] + score
                last.append(found)
                best.append(top)
            before = word
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]

    def number(self, pieces: list[str]) -> list[int]:
        """Ids of the pieces; characters without one give the ids of their UTF-8 bytes."""
        out = []
        for piece in pieces:
            at = self.ids.get(piece)
            out += [at] if at is not None else [self.bytes[b] for b in piece.encode("utf-8", "replace")]
        return out

    def decoding(self) -> list[bytes]:
        """The UTF-8 bytes of every id, with spaces for the marks; control pieces are empty."""
        table = {at: piece.replace(SPACE, " ").encode() for piece, at in self.ids.items()}
        table |= {at: bytes([b]) for b, at in enumerate(self.bytes)}
        return [table.get(at, b"") for at in range(max(table) + 1)]


def load_pieces(path: str) -> PieceModel:
    """Read a ``.model`` file.

    It must leave texts as they are but for a space before them, know every byte, and have no piece that
    goes on after a space; others raise ``ValueError``.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    pieces = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
    known = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
    normal = model.normalizer_spec
    plain = normal.name == "identity" and normal.add_dummy_prefix and not normal.remove_extra_whitespaces
    if not plain or len(known) != 256 or any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError(f"{path}: texts can't be cut at spaces under this model")
    if model.trainer_spec.model_type not in (UNIGRAM, BPE):
        raise ValueError(f"{path}: neither a unigram nor a merge model")
    return PieceModel({p: s for p, (_, s) in pieces.items()}, {p: i for p, (i, _) in pieces.items()}, known, model.trainer_spec.model_type == BPE)


def split_words(text: str) -> list[str]:
    """The words of a text, each with its leading space marks."""
    if not text:
        return []
    return WORDS.findall(SPACE + text.replace(" ", SPACE))


def word_portions(texts: pa.Array) -> Iterator[list[list[str]]]:
    """The words of each UTF-8 text, in portions of about ``PORTION_CHARS`` bytes or one longer text.

    Null texts have no words.
    """
    portion, size = [], 0
    for text in texts:
        data = text.as_py() or b""
        portion.append(split_words(data.decode("utf-8", "replace")))
        size += len(data)
        if size >= PORTION_CHARS:
            yield portion
            portion, size = [], 0
    yield portion
