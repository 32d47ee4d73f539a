"""SentencePiece BPE encoding and decoding.

A BPE result is the only cut of a text in which every two neighbours would stay
apart if their joint text were merged anew.  So the encoder takes the longest
piece at each place, keeps it if it agrees with the piece before, tries shorter
ones if not, and steps back at a dead end; a bit for each place remembers where
no cut can go on.  This takes linear time also on very long words.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import text_of

SPACE = "▁"
MOST_MODEL_BYTES = 64 << 20


class PieceCoder:
    """Encoder and decoder of one BPE model with byte fallback."""

    def __init__(self, model: bytes, most_cached: int = 400_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        self.text = [lib.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i)}
        self.byte_value = {i: int(self.text[i][3:5], 16) for i in range(size) if lib.is_byte(i)}
        self.byte_id = {b: i for i, b in self.byte_value.items()}
        self.ids = {self.text[i]: i for i in range(size) if i not in special}
        self.score = {p: lib.get_score(i) for p, i in self.ids.items()}
        self.matcher = ahocorasick.Automaton()
        for p, i in self.ids.items():
            self.matcher.add_word(p, (len(p) - 1, i))
        self.matcher.make_automaton()
        self.length = [len(p) for p in self.text]
        self.shorter = {}
        for p, i in self.ids.items():
            self.shorter[i] = next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), -1)
        self.agree: dict[tuple[int, int], bool] = {}
        # No piece joins the end of a word to a space, or anything to a character outside all pieces.
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that span words")
        breaks = "" if any("\n" in p for p in self.ids) else "\n"
        self.units = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + ("|\n" if breaks else "")).findall
        self.most_cached = most_cached
        self.known: dict = {}

    def merged(self, text: str) -> list[str]:
        """Plain merging: join the neighbours with the best joint piece, leftmost first."""
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, a: int, b: int) -> bool:
        """Whether two neighbours stay apart when their joint text is merged anew."""
        left, right = self.text[a], self.text[b]
        if len(self.agree) >= 4 * self.most_cached:
            self.agree.clear()
        found = self.agree[a, b] = self.merged(left + right) == [left, right]
        return found

    def _run(self, longest: list[int]) -> list[int]:
        """Pieces of a run of characters, given the longest piece at each of them."""
        length, shorter, agree = self.length, self.shorter, self.agree
        out: list[int] = []
        failed = bytearray((len(longest) >> 3) + 1)
        at, stop, before = 0, len(longest), -1
        piece = longest[0]
        while at < stop:
            end = at + length[piece]
            if not failed[end >> 3] >> (end & 7) & 1:
                fits = before < 0 or agree.get((before, piece))
                if fits is None:
                    fits = self.fits(before, piece)
                if fits:
                    out.append(piece)
                    before, at = piece, end
                    if at < stop:
                        piece = longest[at]
                    continue
            piece = shorter[piece]
            while piece < 0:
                if not out:
                    raise ValueError("no cut of the text agrees with the merge order")
                failed[at >> 3] |= 1 << (at & 7)
                last = out.pop()
                before = out[-1] if out else -1
                at -= length[last]
                piece = shorter[last]
        return out

    def encode_unit(self, text: str) -> list[int]:
        longest = [-1] * len(text)
        for end, (back, piece) in self.matcher.iter(text):
            longest[end - back] = piece  # longer pieces end later
        if -1 not in longest:
            return self._run(longest)
        out: list[int] = []
        start = 0
        for i, piece in enumerate([*longest, -1]):
            if piece < 0:
                if i > start:
                    out += self._run(longest[start:i])
                if i < len(text):
                    out += [self.byte_id[b] for b in text[i].encode()]
                start = i + 1
        return out

    def encode_units(self, text: str, finish=tuple) -> list:
        """What ``finish`` makes of the ids of each unit, a word with the spaces before
        it.  Results are kept for the next time, so use one ``finish`` for a coder."""
        known, found = self.known, []
        for unit in self.units(self.library.normalize(text)):
            result = known.get(unit)
            if result is None:
                result = finish(self.encode_unit(unit))
                if len(unit) <= 64:
                    if len(known) >= self.most_cached:
                        known.clear()
                    known[unit] = result
            found.append(result)
        return found

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.encode_units(text)))

    def spelled(self, ids) -> str:
        """Text of ids with every space, the one before the text included."""
        raw = b"".join(bytes((self.byte_value[i],)) if i in self.byte_value else self.text[i].encode() for i in ids)
        return raw.decode("utf-8", "replace").replace(SPACE, " ")

    def decode(self, ids) -> str:
        """Text of ids, without the space that the encoder puts before a text."""
        return self.spelled(ids).removeprefix(" ")


def load_model(path: str) -> bytes:
    """Bytes of a model file, which go to the executors with the tasks."""
    size = os.path.getsize(path)
    if size > MOST_MODEL_BYTES:
        raise ValueError(f"the model has {size} bytes; at most {MOST_MODEL_BYTES} are sent to the executors")
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` and ``n_tokens``.

    Null and empty texts have no ids.  Every input row gives one row; other columns are ignored.
    """

    def run(batches):
        coder = PieceCoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                coded = [coder.encode(t) for t in part.column("text").to_pylist()]
                sizes = np.array([len(c) for c in coded], np.int64)
                ids = np.fromiter(chain.from_iterable(coded), np.int32, int(sizes.sum()))
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(sizes)], ["doc_id", "ids", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, n_tokens long")


def coding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Round trip of every whole text, as digests: ``n_tokens``, ``ids_sha256`` of the
    decimal ids joined by commas and ``decoded_sha256`` of the decoded text.

    Null and empty texts have no ids and decode to the empty text.
    """

    def run(batches):
        coder = PieceCoder(model)

        def digestible(ids: list[int]) -> tuple[int, bytes, bytes]:
            return len(ids), ",".join(map(str, ids)).encode(), coder.spelled(ids).encode()

        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                units = coder.encode_units(text, digestible)
                ids = hashlib.sha256(b",".join([u[1] for u in units])).hexdigest()
                decoded = hashlib.sha256(b"".join([u[2] for u in units]).removeprefix(b" ")).hexdigest()
                rows.append((sum([u[0] for u in units]), ids, decoded))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
