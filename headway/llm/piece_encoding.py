"""Encoding and decoding of texts with a SentencePiece BPE model.

Byte-pair merging has a useful property: every prefix of a text has one last
token, the same whatever follows later merges aside, and a sequence of pieces
is the merge result exactly if each two neighbours could stand side by side
after merging.  So a text is encoded from left to right in one pass: an
automaton over all pieces lists the pieces that end at each place, and the one
compatible with the last token of the prefix before it is stored.  Walking the
table backwards gives the ids.  No merge queue is kept, and time grows with
the length of the text, however long its words are.

One case has no such order: some pieces that consist of spaces only share one
score, so which merges first depends on the whole run.  Runs of more spaces
than the shortest of these pieces explain are merged by the library.

Merges never cross from a word into the next word's leading space, so words
are encoded apart and cached per Python worker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 300_000
CACHED_CHARS = 64
LONG_RUN = 16


class _Words(dict):
    """Ids of the words met so far."""

    def __init__(self, table: PieceTable):
        super().__init__()
        self.table = table

    def __missing__(self, word: str) -> tuple[int, ...]:
        if word.startswith(self.table.long_run):
            return tuple(self.table.processor.encode(word.replace(SPACE, " ")[len(self.table.prefix) :]))
        ids = self.table.encode_word(word)
        if len(word) <= CACHED_CHARS:
            if len(self) > CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceTable:
    """The merge-type prefix table of one model."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only BPE models that keep texts as they are can be encoded")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces aren't supported")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.long_run = SPACE * LONG_RUN
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        normal = [(-p.score, i, p.piece) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for _, _, piece in normal):
            raise ValueError("pieces that reach into the next word aren't supported")
        self.id = {piece: i for _, i, piece in normal}
        self.turn = {piece: turn for turn, _, piece in normal}  # when a merge makes it: lower is earlier
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        # a piece's own last merge follows from those of shorter turns
        for turn, _, piece in sorted(normal, key=lambda x: (x[0], len(x[2]))):
            if len(piece) > 1:
                cuts = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
                cut = next((c for c in cuts if self._made(c[0], turn) and self._made(c[1], turn) and self.compatible(*c, turn)), None)
                if cut is None:
                    continue  # no merge leads to it
                self.parts[piece] = cut
            else:
                self.parts[piece] = None
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # outside all longer pieces: nothing merges across these
        self.lone = "\n" if not any("\n" in piece for _, _, piece in normal if len(piece) > 1) else ""
        self.words = re.compile(f"{self.lone}|{SPACE}*[^{SPACE}{self.lone}]+|{SPACE}+" if self.lone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.cache = _Words(self)

    def _made(self, piece: str, turn: float) -> bool:
        return len(piece) == 1 or piece in self.parts and self.turn[piece] <= turn

    def compatible(self, left: str, right: str, until: float = inf) -> bool:
        """Whether both pieces can end up side by side, no merge before ``until`` having joined across them.

        Follows the pieces at the border back in time.  Two that stood there
        together would have merged if their merge came before the one that
        swallowed either; of equal merges the left one comes first.
        """
        end_left = end_right = until
        while True:
            turn = self.turn.get(left + right)
            if turn is not None and turn < end_left and (turn <= end_right if end_right < until else turn < until):
                return False
            made_left = self.turn[left] if self.parts.get(left) else -inf
            made_right = self.turn[right] if self.parts.get(right) else -inf
            if made_left == made_right == -inf:
                return True
            if made_left > made_right:
                end_left, end_right, left = made_left, min(end_right, inf), self.parts[left][1]
            else:
                end_right, right = made_right, self.parts[right][0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a text within which merges may happen anywhere."""
        last: list[str | None] = [None] * (len(word) + 1)
        fits = self.fits
        for end, piece in self.automaton.iter(word):
            end += 1
            if last[end] is not None:
                continue
            before = last[end - len(piece)] if end > len(piece) else None
            if before is None:  # the start, or a character without a piece
                if end == len(piece) or not self._reaches(word, end - len(piece)):
                    last[end] = piece
                continue
            pair = before, piece
            good = fits.get(pair)
            if good is None:
                if len(fits) > CACHED_WORDS:
                    fits.clear()
                good = fits[pair] = self.compatible(before, piece)
            if good:
                last[end] = piece
        out, at = [], len(word)
        while at:
            piece = last[at]
            if piece is None:
                data = word[at - 1].encode("utf-8")
                out += [self.bytes.get(b, self.unknown) for b in reversed(data)] if self.bytes else [self.unknown]
                at -= 1
            else:
                out.append(self.id[piece])
                at -= len(piece)
        return tuple(reversed(out))

    def _reaches(self, word: str, at: int) -> bool:
        """Whether the character before ``at`` has a piece, so that some token must end there."""
        return word[at - 1] in self.parts

    def encode(self, text: str | None) -> list[int]:
        """The ids that the model gives for the whole text."""
        if not text:
            return []
        words = self.words.findall(self.prefix + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.cache.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids."""
        return self.processor.decode(ids)


_WORKER: dict[bytes, PieceTable] = {}


def table_for(model: bytes) -> PieceTable:
    """This process's table of a model, built on first use."""
    key = hashlib.sha256(model).digest()
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = PieceTable(model)
    return _WORKER[key]


def _encode(model) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_for(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [table.encode(text.as_py()) for text in part["text"]]
                yield pa.record_batch(
                    [part["id"], pa.array(ids, pa.list_(pa.int32())), pa.array([table.decode(x) for x in ids], pa.string())],
                    names=["id", "ids", "decoded"],
                )

    return encode


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text with the SentencePiece model in ``model_file`` and decode it again.

    Returns one row per row of ``docs``: the id, ids (array of int, without
    begin or end ids) and decoded (the text that the ids stand for).  A null
    or empty text gives no ids and an empty text.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    encoded = texts.mapInArrow(_encode(model), f"id {dict(docs.dtypes)[id_column]}, ids array<int>, decoded string")
    return encoded.withColumnRenamed("id", id_column)


def digests(encoded: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Number of ids, SHA-256 of the ids joined by commas, and SHA-256 of the decoded text."""
    return encoded.select(
        id_column,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
