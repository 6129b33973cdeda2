"""Encoding texts into SentencePiece ids with the span of the original text behind every piece.

Normalisation is done here, by the longest-prefix rule over the character map compiled into the model, because
it must record where each normalised byte comes from. The model's own library then segments the normalised
text, and the recorded alignment projects every piece back to the original bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from scoreflow.llm.words import in_slices, runs_of_texts, text_buffers

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
#: Words whose pieces a worker remembers.
REMEMBERED = 1 << 18


def model_path(folder: str | None = None) -> str:
    """Path of the model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class CharacterMap:
    """The replacements compiled into a model: a double-array trie of UTF-8 keys, then the texts they become."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.texts = blob[4 + size :]
        leads = [b for b in range(256) if self.units and self._step(self._offset(self.units[0]), b) is not None]
        #: Characters that may begin a key, by their first byte; all others stay as they are.
        self.begins = re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in leads) + b"]") if leads else None

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _step(self, at: int, byte: int) -> tuple[int, int] | None:
        """Place after ``byte`` and the unit found there, if any key goes on with it."""
        at ^= byte
        if at >= len(self.units) or self.units[at] & 0x800000FF != byte:
            return None
        unit = self.units[at]
        return at ^ self._offset(unit), unit

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that ``text`` has at ``start``."""
        found, at = None, self._offset(self.units[0])
        for k in range(start, len(text)):
            if (step := self._step(at, text[k])) is None:
                break
            at, unit = step
            if unit >> 8 & 1:
                found = k + 1 - start, self.units[at] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])]


class Encoder:
    """Encodes and decodes with one model. ``encode`` gives ids and byte spans, begin and end marks included."""

    def __init__(self, path: str):
        with open(path, "rb") as model:
            self._load(model.read())

    @classmethod
    def of_model(cls, model: bytes) -> Encoder:
        out = cls.__new__(cls)
        out._load(model)
        return out

    def _load(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = sentencepiece_model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        if proto.trainer_spec.treat_whitespace_as_suffix or not self.rules.escape_whitespaces:
            raise ValueError("models whose pieces end with white space, or keep it as it is, are not supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        # The same pieces without normalisation, for text that has been normalised.
        plain = proto.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        # Merges never cross from a word to the next space unless some piece does.
        words = all(SPACE not in p.piece.lstrip(SPACE) for p in proto.pieces if p.type in (p.NORMAL, p.USER_DEFINED))
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if words else "(?s).+")
        # Bytes of normalised text behind each id: one for a byte piece, and 0 where it differs (unknown characters).
        self.sizes = np.array([1 if p.type == p.BYTE else 0 if p.type == p.UNKNOWN else len(p.piece.encode()) for p in proto.pieces])
        self._forget()

    def _forget(self) -> None:
        """Empties the store of known parts: number by text; ids and lengths of all pieces; first piece by number."""
        self.known: dict[str, int] = {}
        self.store = np.empty((2, 0), np.int64)
        self.first = np.zeros(1, np.int64)

    def normalised(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and the alignment: at byte ``there[i]`` of it begins what byte ``here[i]`` became."""
        # Runs of untouched characters and single replacements, as (original start, original end, new bytes).
        steps, done = [], 0
        if self.map.begins:
            for match in self.map.begins.finditer(text):
                if match.start() >= done and (found := self.map.longest(text, match.start())):
                    steps += [(done, match.start(), None)] if match.start() > done else []
                    done = match.start() + found[0]
                    steps.append((match.start(), done, found[1]))
        if done < len(text):
            steps.append((done, len(text), None))
        here = [np.arange(a, b) if new is None else np.full(len(new), a) for a, b, new in steps]
        here = np.concatenate([*here, [len(text)]]).astype(np.int64)
        inside = (np.frombuffer(text + b" ", np.uint8) & 0xC0) == 0x80
        here = np.maximum.accumulate(np.where(inside, 0, np.arange(len(inside))))[here]  # where the character begins
        raw = np.frombuffer(b"".join(text[a:b] if new is None else new for a, b, new in steps), np.uint8)
        if self.rules.remove_extra_whitespaces:
            space = raw == 32
            keep = ~space | np.append(~space[1:], False)  # the last space of each run, and none at the end
            first = int(np.argmin(space)) if len(space) and not space.all() else len(space)
            keep[:first] = False
            # What follows a dropped space starts where the run did; a run stands at its first space.
            starts = here[:-1].copy()
            inner = np.flatnonzero(space & np.append(False, ~space[:-1]))
            for a in inner:
                b = a
                while b + 1 < len(space) and space[b + 1]:
                    b += 1
                starts[b] = starts[a]
            end = here[-1] if not len(raw) or not space[-1] else starts[np.flatnonzero(~space)[-1] + 1] if not space.all() else here[-1]
            raw, here = raw[keep], np.append(starts[keep], end)
        if not len(raw):
            return b"", here[:1], np.zeros(1, np.int64)
        there = np.concatenate([[0], np.cumsum(np.where(raw == 32, 3, 1))])
        out = raw.tobytes().replace(b" ", SPACE.encode())
        if self.rules.remove_extra_whitespaces:
            while out.endswith(SPACE.encode()):
                out = out[: -len(SPACE.encode())]
        if self.rules.add_dummy_prefix:
            out, here, there = SPACE.encode() + out, np.append(here[0], here), np.append(0, there + 3)
        return out, here, there

    def _learn(self, parts: list[str]) -> None:
        """Segments parts of normalised text that are not in the store."""
        found = self.plain.encode(parts, num_threads=1)
        ids = np.fromiter((i for own in found for i in own), np.int64, sum(map(len, found)))
        sizes, ends = self.sizes[ids], np.cumsum([len(own) for own in found])
        for k in np.unique(np.searchsorted(ends, np.flatnonzero(sizes == 0), "right")):  # unknown characters
            pieces = self.plain.encode(parts[k], return_type="proto").pieces
            sizes[ends[k] - len(pieces) : ends[k]] = [p.end - p.begin for p in pieces]
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.first = np.append(self.first, ends + self.first[-1])
        self.store = np.concatenate([self.store, [ids, sizes]], 1)

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text in UTF-8 its ids, and the begin and end of each piece in its bytes.

        A character that is spelled in byte pieces belongs to the last of them; the others are empty there.
        """
        normal = [self.normalised(text) for text in texts]
        parts = [self.parts.findall(text.decode()) for text, _, _ in normal]
        if missing := [part for part in set().union(*parts) if part not in self.known]:
            self._learn(missing)
        first, last = np.int64([self.library.bos_id()]), np.int64([self.library.eos_id()])
        out = []
        for text, own, (_, here, there) in zip(texts, parts, normal):
            number = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
            start = self.first[number]
            counts = self.first[number + 1] - start
            at = np.arange(counts.sum()) + np.repeat(start - np.cumsum(counts) + counts, counts)
            ids, sizes = self.store[:, at]
            edges = here[np.searchsorted(there, np.append(0, np.cumsum(sizes)), "right") - 1]
            out.append((np.concatenate([first, ids, last]), np.concatenate([[0], edges[:-1], [len(text)]]), np.concatenate([[0], edges[1:], [len(text)]])))
        if len(self.known) > REMEMBERED or self.store.shape[1] > 8 * REMEMBERED:
            self._forget()
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encoded(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """``(id, pieces, begins, ends, decoded)`` of every whole text.

    ``pieces`` are the ids with begin and end marks, ``begins`` and ``ends`` the bytes of the original text
    behind each, and ``decoded`` is what the model's library makes of the ids. A null text counts as empty and
    has the two marks only. Ids of rows are passed on as they are; other columns are not read.
    """
    path = model_path(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for batch in in_slices(batches):
            data, at = text_buffers(batch["text"])
            for start, stop in runs_of_texts(at):
                found = own.encode([data[a:b].tobytes() for a, b in zip(at[start:stop], at[start + 1 : stop + 1])])
                sizes = pa.array(np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in found])]).astype(np.int32))
                columns = [pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(c).astype(np.int32))) for c in zip(*found)]
                decoded = own.library.decode([ids.tolist() for ids, _, _ in found], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, stop - start), *columns, pa.array(decoded, pa.string())],
                    ["id", "pieces", "begins", "ends", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    return texts.mapInArrow(run, f"id {kind}, pieces array<int>, begins array<int>, ends array<int>, decoded string")
