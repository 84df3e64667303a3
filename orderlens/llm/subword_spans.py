"""Subword encoding that tells which bytes of the original text each piece covers.

A model with a character map changes a text before it is cut into pieces: it replaces
the longest mapped prefix at each place, marks white space and may add some. Here that
step records for every byte it writes where in the original that byte comes from.
Pieces are then cut from the changed text and projected back, so each piece
has a span of the text as it was stored.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from orderlens.llm.words import pieces, span_hashes, text_bytes

SPACE = "▁".encode()  # stands for white space within pieces
UNREADABLE = "�".encode()  # stands for a byte that isn't UTF-8


class CharacterMap:
    """Replacements of character sequences, compiled into a double-array trie: the
    trie's size in bytes, its 32-bit units, then all replacements, each ended by 0."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]
        # Which two bytes a mapped sequence can begin with; all others need no look.
        self.may_begin = np.zeros((256, 256), bool)
        for first in range(256 if size else 0):
            at, ends = self._step(self._jump(0), first)
            if at is not None:
                self.may_begin[first] = ends or [self._step(at, second)[0] is not None for second in range(256)]

    def _jump(self, at: int) -> int:
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 512) >> 6))

    def _step(self, at: int, byte: int) -> tuple[int | None, bool]:
        """The place after ``byte``, if any sequence goes on so, and whether one ends there."""
        to = at ^ byte
        if to >= len(self.units) or self.units[to] & 0x800000FF != byte:
            return None, False
        return self._jump(to), bool(self.units[to] >> 8 & 1)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped sequence that begins at ``at``."""
        place, best = self._jump(0), None
        for end in range(at, len(text)):
            place, ends = self._step(place, text[end])
            if place is None:
                break
            if ends:
                best = end + 1 - at, self.units[place] & 0x7FFFFFFF
        return best and (best[0], self.texts[best[1]:self.texts.index(0, best[1])])

    def replacements(self, text: bytes, data: np.ndarray) -> list[tuple[int, int, bytes]]:
        """Start, length and new text of each sequence to replace, left to right."""
        if not self.units or not len(data):
            return []
        begins = (data & 0xC0) != 0x80
        found, done = [], 0
        for at in np.flatnonzero(self.may_begin[data, np.append(data[1:], 0)] & begins).tolist():
            if at >= done and (best := self.longest(text, at)):
                found.append((at, *best))
                done = at + best[0]
        return found


def _unreadable(text: bytes) -> list[tuple[int, int, bytes]]:
    """A replacement for each byte that isn't part of valid UTF-8."""
    try:
        text.decode()
        return []
    except UnicodeDecodeError:
        codes = np.frombuffer(text.decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), "<u4")
        bad = (codes >= 0xDC80) & (codes <= 0xDCFF)
        widths = np.where(bad, 1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        return [(at, 1, UNREADABLE) for at in (np.cumsum(widths) - widths)[bad].tolist()]


class SpanEncoder:
    """Encodes texts with a sentencepiece model that has a piece for every byte."""

    def __init__(self, model_path: str):
        with open(model_path, "rb") as file:
            model = model_format.ModelProto.FromString(file.read())
        kinds = model_format.ModelProto.SentencePiece
        if not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix or any(
                p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError("needs a model with byte pieces, white space before words and no pieces of users' own")
        self.rules = model_format.NormalizerSpec.FromString(model.normalizer_spec.SerializeToString())
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        names = [p.piece for p in model.pieces]
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        # Where no piece holds white space after another character, texts can be cut there.
        mark = SPACE.decode()
        self.separable = self.rules.escape_whitespaces and not any(mark in name.lstrip(mark) for name in names)
        model.normalizer_spec.Clear()
        for rule in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(model.normalizer_spec, rule, False)
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model reads it, and for each of its bytes and its end the
        byte of ``text`` where what it stands for begins."""
        data = np.frombuffer(text, np.uint8)
        begins = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, np.arange(len(data)), 0)) if len(data) else np.empty(0, np.int64)
        changes = sorted(_unreadable(text) + self.map.replacements(text, data))
        if changes:
            parts, origins, done = [], [], 0
            for at, length, new in changes:
                parts += [text[done:at], new]
                origins += [begins[done:at], np.full(len(new), at)]
                done = at + length
            new, origin = b"".join([*parts, text[done:]]), np.concatenate([*origins, begins[done:]])
        else:
            new, origin = text, begins
        end = len(text)
        if self.rules.remove_extra_whitespaces:
            space = np.frombuffer(new, np.uint8) == 32
            keep = ~(space & np.append(True, space[:-1])[:len(space)])
            last = np.flatnonzero(~space)[-1] + 1 if not space.all() else 0
            end = int(origin[last]) if last < len(origin) else end
            keep[last:] = False
            new, origin = np.frombuffer(new, np.uint8)[keep].tobytes(), origin[keep]
        if not new:
            return b"", np.array([end])
        start = origin[:1]
        if self.rules.escape_whitespaces:
            origin = np.repeat(origin, np.where(np.frombuffer(new, np.uint8) == 32, len(SPACE), 1))
            new = new.replace(b" ", SPACE)
        if self.rules.add_dummy_prefix:
            prefix = SPACE if self.rules.escape_whitespaces else b" "
            new, origin = prefix + new, np.append(np.repeat(start, len(prefix)), origin)
        return new, np.append(origin, end)

    def _ids(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of changed texts, which begin at ``edges``, and where each text's begin.
        Texts are cut before white space, and each distinct word is encoded once."""
        cut = np.zeros(len(data) + 1, bool)
        if self.separable and len(data) >= len(SPACE):
            last = len(data) - len(SPACE) + 1
            space = np.logical_and.reduce([data[i:last + i] == byte for i, byte in enumerate(SPACE)])
            cut[:last] = space
            cut[len(SPACE):last] &= ~space[:-len(SPACE)]
        cut[edges] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))[:len(starts)]
        _, one, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        text = data.tobytes()
        found = self.cutter.encode([text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())], num_threads=1) if len(one) else []
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())
        counts = sizes[which]
        after = np.append(0, np.cumsum(counts))
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - after[:-1], counts) + np.arange(after[-1])]
        return ids, after[np.searchsorted(starts, edges)]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts' pieces, the first byte of its text that each covers,
        the one after its last, and where each text's pieces begin. Of pieces for
        the single bytes of a character, the last one covers it and the others are empty."""
        changed = [self.normalise(text) for text in texts]
        edges = np.append(0, np.cumsum([len(new) for new, _ in changed])).astype(np.int64)
        ids, bounds = self._ids(np.frombuffer(b"".join(new for new, _ in changed), np.uint8), edges)
        ends = np.cumsum(self.sizes[ids]) + np.repeat(np.arange(len(texts)), np.diff(bounds))  # each text has an end besides its bytes
        origin = np.concatenate([np.empty(0, np.int64), *[at for _, at in changed]])
        return ids, origin[ends - self.sizes[ids]], origin[ends], bounds


def shipped(df: DataFrame, path: str) -> str:
    """Send a file along with the job; returns its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def _encode(model: str):
    def run(batches):
        encoder = SpanEncoder(SparkFiles.get(model))
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            *columns, bounds = encoder.encode([data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])])
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(c, pa.int32())) for c in columns]
            yield pa.RecordBatch.from_arrays([batch["_id"], *lists], names=["_id", "ids", "starts", "ends"])
    return run


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the ids of its pieces, and the first byte of the
    text that each covers and the one after its last (starts, ends).

    The ids are those that the sentencepiece library gives without marks for begin and
    end. A null or empty text has no pieces. Bytes that aren't UTF-8 count as U+FFFD.
    Rows that share an id, or have none, stay rows
    of their own, and other columns are ignored. The model's file is sent to the executors.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(shipped(docs, model_path)), f"_id {kind}, ids array<int>, starts array<int>, ends array<int>")
            .withColumnRenamed("_id", id_col))


def _decode(model: str, column: str):
    def run(batches):
        library = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(model))
        for batch in batches:
            for row in range(0, len(batch), 64):
                part = batch.slice(row, 64)
                texts = [library.decode(ids or []) for ids in part[column].to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.string()))
    return run


def decode_ids(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that a list of ids stands for; null and an empty list
    give an empty text. The model's file is sent to the executors."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(_decode(shipped(encoded, model_path), ids_col), f"{columns}, decoded string")
