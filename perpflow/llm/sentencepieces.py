"""SentencePiece ids of whole texts through a table of distinct chunks.

The pieces of many models never reach across the start of a word: markers for
spaces only stand at the front of a piece, and no piece holds a line break. The ids
of a text are then the ids of its marked words in order, so each distinct word is
segmented once and its ids are joined back wherever it stands. Models with other
pieces, or with a normalizer, are noticed, and their texts go to the library whole.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.common import bound_batches

MARK = "\N{LOWER ONE EIGHTH BLOCK}"
CHUNKS = re.compile(r" +[^ \n]*|\n[^ \n]*")
#: Texts that normalizers change: a ligature, a full-width letter, an accent apart, spaces in a row, at the ends, a wide one.
PROBES = ("\ufb01", "\uff21", "e\u0301", "a  b", " a ", "a\u3000b")


def split_chunks(text: str) -> list[str]:
    """The marked words of a text, each without its first space.

    A word behind a line break begins with the break instead. Joined with spaces,
    and less the space in front of each break, the chunks are the text.
    """
    if "  " in text or text.startswith(" "):
        return [c[1:] if c[0] == " " else c for c in CHUNKS.findall(" " + text)]
    return text.replace("\n", " \n").split(" ")


class Encoder:
    """Encodes and decodes with one model.

    The chunks met first, which are the frequent ones, stay in a table of about
    ``table_rows``; once it is full, other chunks are segmented once per text.
    """

    def __init__(self, model: bytes, table_rows: int = 100_000) -> None:
        self.model, self.table_rows = model, table_rows

    def __reduce__(self):
        return Encoder, (self.model, self.table_rows)

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def lead(self) -> list[int]:
        """Ids of a line break at the start of a text; what follows it is encoded as in the middle of one."""
        return self.library.encode("\n")

    @cached_property
    def splits(self) -> bool:
        """Whether this model's texts can be encoded chunk by chunk."""
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        within = any("\n" in p or MARK in p.lstrip(MARK) for p in pieces)
        plain = all(self.library.decode(self.library.encode(p)) == p for p in PROBES)
        return plain and not within and self.library.encode("\n a") == self.lead + self.library.encode("a")

    @cached_property
    def ids(self) -> dict[str, bytes]:
        """The chunk table: ids of each chunk as 32-bit integers."""
        return {}

    @cached_property
    def changed(self) -> dict[str, str]:
        """Decoded texts of the chunks that don't decode to themselves."""
        return {}

    def _segmented(self, chunks: list[str]) -> tuple[dict[str, bytes], dict[str, str]]:
        """Ids of new chunks and the changed ones' texts, from one call with line breaks between the chunks."""
        texts = [c[1:] if c.startswith("\n") else " " + c for c in chunks]
        ids = np.array(self.library.encode("\n" + "\n".join(texts)), np.int32)
        decoded = self.library.decode(ids.tolist())[1:].split("\n")
        cuts = (np.flatnonzero(ids == self.lead[-1]) * 4).tolist()
        data = ids.tobytes()
        # A chunk that begins with a line break keeps the id of the break in front of it.
        spans = zip(chunks, cuts, [*cuts[1:], len(data)], strict=True)
        found = {c: data[start if c.startswith("\n") else start + 4 : end] for c, start, end in spans}
        if decoded == texts:
            return found, {}
        return found, {c: "\n" + back if c.startswith("\n") else back for c, text, back in zip(chunks, texts, decoded, strict=True) if back != text}

    def encode(self, text: str | None) -> tuple[np.ndarray, str]:
        """The ids of a text and what the library's decoder makes of them; null counts as empty."""
        if not text or not self.splits:
            ids = self.library.encode(text or "")
            return np.array(ids, np.int32), self.library.decode(ids) if ids else ""
        text = text.replace(MARK, " ")
        chunks = split_chunks(text)
        known, changed = self.ids, self.changed
        if new := list(set(chunks).difference(known)):
            own, own_changed = self._segmented(new)
            if len(known) < self.table_rows:
                known.update(own)
                changed.update(own_changed)
            else:
                known = own | {c: known[c] for c in set(chunks).difference(own)}
                changed = own_changed | changed
        ids = np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32)
        if changed and not changed.keys().isdisjoint(chunks):
            text = "".join([changed.get(c, c if c.startswith("\n") else " " + c) for c in chunks])[1:]
        return ids, text


def encode_pieces(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """``struct<ids, decoded>`` of a text column: all ids without begin or end marks, and their decoded text.

    The model file is read where the job is started and sent to the tasks (a few
    MB). Null and empty texts have no ids and decode to an empty text.
    """
    bound_batches(spark)
    with open(model_path, "rb") as file:
        encoder = spark.sparkContext.broadcast(Encoder(file.read()))

    @F.pandas_udf("ids array<int>, decoded string")
    def pieces(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([encoder.value.encode(t) for t in texts], columns=["ids", "decoded"])

    return pieces(text)
