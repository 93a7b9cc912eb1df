"""Packing of tokenised documents into training sequences of even attention cost.

A document is cut after every ``length`` tokens; full pieces are sequences of
their own. The rest of each document goes to one of many bounded groups. In a
group, pieces are placed by descending cost, each in the sequence of lowest cost
that still has room, where a piece of n tokens costs ``linear * n + quadratic * n**2``
(feed-forward work and attention within the document). Pieces that fit nowhere
open a further sequence.
"""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vecloom.llm.workers import ChunkIds, made_once, map_arrow, ship_file

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
#: White space to blanks and A-Z to a-z, as the tokenizer does itself.
_PLAIN = bytes(32 if c in b"\t\n\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: A full stop or comma between a letter or digit and a blank is a token of its own.
_STOP = re.compile(rb"(?<=[a-z0-9])([.,])(?= |$)")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level tokenizers write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds:
    """Token ids of texts by a byte-level tokenizer that lower-cases, drops white space and splits words from punctuation."""

    def __init__(self, spec: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(spec)
        # Words of letters that are normalised already need no step but the merges.
        merges = json.loads(spec) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
        self.merges = Tokenizer.from_str(json.dumps(merges))
        self.letters = {b: c for b, c in _byte_letters().items() if b != 32}
        self.ids = ChunkIds(self._encode)
        self.bar, = self._whole("|")

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        """Words are tokenised as one text with bars between them; those that hold a bar, alone."""
        kinds: tuple[list[bytes], list[bytes]] = ([], [])
        out: dict[bytes, bytes] = {}
        for raw in words:
            word = raw.decode()
            if "|" in word:
                out[raw] = self._whole(word).tobytes()
            else:
                kinds[word.isalpha() and (word.isascii() or word == word.lower() and unicodedata.is_normalized("NFC", word))].append(raw)
        other, plain = (b" | ".join([*k, b""]) for k in kinds)
        self._split(kinds[0], self._whole(other.decode()), out)
        text = plain.decode("latin-1").translate(self.letters)
        self._split(kinds[1], np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32), out)
        return [out[w] for w in words]

    def _split(self, words: list[bytes], ids: np.ndarray, out: dict[bytes, bytes]) -> None:
        raw, at = ids.tobytes(), 0
        for word, bar in zip(words, (np.flatnonzero(ids == self.bar) * 4).tolist()):
            out[word] = raw[at:bar]
            at = bar + 4

    def __call__(self, text: str) -> np.ndarray:
        if "<|" in text:  # special tokens are matched before letters are lowered
            return self._whole(text)
        return self.ids(_STOP.sub(rb" \1", text.encode().translate(_PLAIN)).split(b" "))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut(docs: DataFrame, length: int = 2048, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """One row per piece of at most ``length`` tokens of every text followed by ``end_id``.

    ``tokenizer`` is a tokenizer file of the tokenizers library that drops white
    space, opened by the driver. Null and empty texts give one piece, the end id.
    Repeated rows are cut each; other columns are not read.
    """
    spec = ship_file(docs.sparkSession, tokenizer or default_tokenizer())
    last = np.array([end_id], np.uint32)

    def run(batches):
        words = made_once(WordIds, f"words {zlib.crc32(spec.value)}", spec.value)
        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate((words(text.as_py() or ""), last)).astype("<u4")
                raw, n = memoryview(ids.tobytes()), len(ids)
                out += [(doc, at, min(length, n - at), zlib.crc32(raw[4 * at: 4 * (at + length)]), n) for at in range(0, n, length)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 5,
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_arrow(docs.select("doc_id", "text"), run, PIECES)


def place(lengths: np.ndarray, length: int, linear: float, quadratic: float) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece of one group."""
    cost = linear * lengths + quadratic * lengths.astype(float) ** 2
    n = max(1, math.ceil(lengths.sum() / length))
    spent, used = np.zeros(n), np.zeros(n, np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-cost, kind="stable"):
        open_cost = np.where(used + lengths[i] <= length, spent, np.inf)
        to = int(open_cost.argmin())
        if open_cost[to] == np.inf:
            to, spent, used = len(spent), np.append(spent, 0.0), np.append(used, 0)
        sequence[i], offset[i] = to, used[to]
        spent[to] += cost[i]
        used[to] += lengths[i]
    return sequence, offset


def pack(pieces: DataFrame, length: int = 2048, linear: float = 1.0, quadratic: float = 1 / 4096, group_rows: int = 4000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's first position there.

    Groups are dealt by a hash of the piece and hold about ``group_rows`` pieces at
    any size of the input. Equal pieces (repeated rows) may share a group; each is placed.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    groups = max(1, pieces.count() // group_rows)

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("length", "doc_id", "start", "ids_crc32")])
        sequence, offset = place(table.column("length").to_numpy(), length, linear, quadratic)
        table = table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
        return table.append_column("offset", pa.array(offset)).select([*columns, "sequence_id", "offset"])

    dealt = pieces.select(*columns).withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(run, f"{PIECES}, sequence_id bigint, offset bigint")
