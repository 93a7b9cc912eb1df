"""SentencePiece encoding that keeps, for every piece, its bytes in the original text.

A text is first normalised: the longest prefix known to the model's compiled
character map is replaced, blanks become the meta symbol, and each normalised
byte keeps the source byte it came from. The normalised text is segmented by the
sentencepiece library, and piece lengths are projected through that alignment to
source bytes. Spans of successive pieces touch: a piece starts where the one
before it ends.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vecloom.llm.workers import ChunkIds, lists, made_once, map_arrow, ship_file

META = "▁"
_CHUNKS = re.compile(f"\n|{META}*[^{META}\n]+|{META}+")


class CharacterMap:
    """Longest-prefix replacements of a compiled character map: a double-array trie and a pool of strings."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4: 4 + size], np.uint32).tolist()
        self.pool = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``text[at:]`` and its replacement."""
        units, node, found = self.units, 0, None
        node ^= _child(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(units) or units[node] & 0x800000FF != text[i]:
                break
            leaf = units[node] >> 8 & 1
            node ^= _child(units[node])
            if leaf:
                start = units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.pool[start: self.pool.index(b"\0", start)]
        return found


def _child(unit: int) -> int:
    return unit >> 10 << ((unit & 512) >> 6)


class Pieces:
    """One model: normaliser, segmenter and decoder."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        spec = proto.normalizer_spec
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        if not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark blanks before words are supported")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The segmenter gets text that is normalised already.
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.bytes_in = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        # No merge crosses a chunk's edge if no piece does; then equal chunks have equal ids.
        crossing = any(META in p.piece.lstrip(META) or "\n" in p.piece for p in proto.pieces)
        self.ids = ChunkIds(self.segment) if proto.trainer_spec.byte_fallback and not crossing else None
        self.line = int(self.segmenter.encode("\n")[-1])

    def segment(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk as uint32 bytes; all are segmented as the lines of one text."""
        ids = np.asarray(self.segmenter.encode_as_numpy("\n".join(c for c in chunks if c != "\n") + "\n")).astype(np.uint32)
        raw, at, parts = ids.tobytes(), 0, []
        for line in (np.flatnonzero(ids == self.line) * 4).tolist():
            parts.append(raw[at:line])
            at = line + 4
        found = iter(parts)
        return [np.uint32(self.line).tobytes() if c == "\n" else next(found) for c in chunks]

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the offset of the source byte."""
        if not text:
            return "", np.zeros(1, np.int64)
        source = text.encode()
        if self.map is None:
            data = np.frombuffer(source, np.uint8)
            align = np.repeat(np.arange(len(data)), np.where(data == 32, 3, 1))
            out = text.replace(" ", META)
        else:
            parts, froms, at = [], [], 0
            while at < len(source):
                size, new = self.map.longest(source, at) or (_width(source[at]), source[at: at + _width(source[at])])
                parts.append(new)
                froms += [at] * len(new)
                at += size
            out, align = b"".join(parts).decode(), np.array(froms, np.int64)
            data = np.frombuffer(out.encode(), np.uint8)
            align, out = np.repeat(align, np.where(data == 32, 3, 1)), out.replace(" ", META)
        end = len(source)
        if self.squeeze:
            raw, size = out.encode(), len(META.encode())
            keep = np.ones(len(raw), bool)
            for run in re.finditer(f"(?:{META})+".encode(), raw):
                edge = run.start() == 0 or run.end() == len(raw)
                keep[run.start() + (0 if edge else size): run.end()] = False
            if len(raw) and not keep[-1]:
                end = int(align[np.flatnonzero(keep)[-1] + 1]) if keep.any() else end
            out, align = bytes(np.frombuffer(raw, np.uint8)[keep]).decode(), align[keep]
        if self.prefix and out:
            out, align = META + out, np.concatenate((np.full(3, align[0]), align))
        return out, np.append(align, end)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the source byte at which each piece ends."""
        normal, align = self.normalise(text)
        ids = self.ids(_CHUNKS.findall(normal)) if self.ids else np.asarray(self.segmenter.encode(normal), np.uint32)
        return ids, align[np.cumsum(self.bytes_in[ids])]


def _width(lead: int) -> int:
    return 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, ends) of every text: piece ids without begin or end ids, and each piece's last source byte plus one.

    ``model`` is a SentencePiece model file that the driver can open. Null and
    empty texts have no pieces. Repeated rows are encoded each; other columns are
    not read. Memory follows one batch of texts.
    """
    model = ship_file(docs.sparkSession, model or default_model())

    def run(batches):
        pieces = made_once(Pieces, f"pieces {zlib.crc32(model.value)}", model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found = [pieces.encode(t or "") for t in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), lists([f[0] for f in found], pa.int32()), lists([f[1] for f in found], pa.int32())],
                    ["doc_id", "ids", "ends"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id bigint, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with its column ``ids`` replaced by ``text``, the text those ids stand for (null: empty)."""
    model = ship_file(encoded.sparkSession, model or default_model())
    keep = [c for c in encoded.columns if c not in ("ids", "text")]

    def run(batches):
        decoder = made_once(Pieces, f"pieces {zlib.crc32(model.value)}", model.value).decoder
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = rows.column(len(keep))
                flat, to = ids.flatten().to_numpy(), np.cumsum(np.diff(ids.offsets.to_numpy()) if not ids.null_count else [len(x or ()) for x in ids.to_pylist()])
                texts = [decoder.decode(part.tolist()) if len(part) else "" for part in np.split(flat, to[:-1])] if len(to) else []
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(keep)], pa.array(texts, pa.string())], [*keep, "text"])

    kept = encoded.select(*keep, "ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return map_arrow(kept, run, f"{schema}, text string")
