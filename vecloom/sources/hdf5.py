"""HDF5 vector datasets as a splittable Spark source.

A benchmark dataset file holds 2-D arrays by role (``train`` base vectors,
``test`` queries, ``neighbors`` and ``distances`` truth). The driver reads
only the file's metadata to find one array's shape, element type and byte
offset; the array is then cut into row ranges of bounded bytes and each range
is read by its own task with a seek, like the other binary vector files.

When h5py is installed it locates the array, and arrays stored in chunks or
through filters are read by h5py inside the tasks. Without h5py the metadata
is walked here for the common case, a contiguous or compact array with no
filters, found through old-style (symbol table) or compact link groups;
anything else fails with :class:`HDF5Error` naming what was found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vecloom.session import local_path
from vecloom.sources.vector_files import SPLIT_BYTES, VectorFileError, _fs, scan_ranges

try:
    import h5py
except ImportError:
    h5py = None

# The format signature and the all-ones "undefined address" of the HDF5 file format.
SIGNATURE = b"\x89HDF\r\n\x1a\n"
UNDEF = 0xFFFFFFFFFFFFFFFF


class HDF5Error(VectorFileError):
    """An HDF5 file or array this reader cannot use."""


class _Reader:
    """Random access to one file's metadata, with the file's offset and length sizes."""

    def __init__(self, path: str):
        self.path = path
        fs, local = _fs(path)
        self.f = fs.open_input_file(local)
        self.size = self.f.size()
        self.so = self.sl = 8
        self.base = 0

    def close(self):
        self.f.close()

    def at(self, offset: int, n: int) -> bytes:
        data = self.f.read_at(n, offset)
        if len(data) != n:
            raise HDF5Error(f"{self.path}: metadata runs past the end of the file at {offset}")
        return data

    def uint(self, buf: bytes, pos: int, width: int) -> int:
        return int.from_bytes(buf[pos:pos + width], "little")


def _superblock(r: _Reader) -> int:
    """Parse the superblock; return the absolute address of the root group's object header."""
    pos = 0
    while pos < r.size:
        if r.at(pos, 8) == SIGNATURE:
            break
        pos = 512 if pos == 0 else pos * 2
    else:
        raise HDF5Error(f"{r.path}: not an HDF5 file")
    head = r.at(pos, 16)
    version = head[8]
    if version in (0, 1):
        r.so, r.sl = head[13], head[14]
        at = pos + (24 if version == 0 else 28)
        addrs = r.at(at, 4 * r.so + 2 * r.so)
        r.base = r.uint(addrs, 0, r.so)
        return r.base + r.uint(addrs, 4 * r.so + r.so, r.so)  # root entry: name offset, header address
    if version in (2, 3):
        r.so, r.sl = head[9], head[10]
        addrs = r.at(pos + 12, 4 * r.so)
        r.base = r.uint(addrs, 0, r.so)
        return r.base + r.uint(addrs, 3 * r.so, r.so)
    raise HDF5Error(f"{r.path}: superblock version {version} is not supported")


def _messages(r: _Reader, addr: int) -> list[tuple[int, bytes, int]]:
    """(type, data, absolute data offset) of every message of the object header at ``addr``."""
    out: list[tuple[int, bytes, int]] = []
    first = r.at(addr, 16)
    blocks: list[tuple[int, int, int]] = []  # (start, end, header version)
    if first[:4] == b"OHDR":
        flags = first[5]
        at = addr + 6 + (16 if flags & 0x20 else 0) + (4 if flags & 0x10 else 0)
        width = 1 << (flags & 3)
        size = r.uint(r.at(at, width), 0, width)
        blocks.append((at + width, at + width + size, 2))
        order = bool(flags & 0x04)
    else:
        if first[0] != 1:
            raise HDF5Error(f"{r.path}: object header version {first[0]} is not supported")
        size = r.uint(first, 8, 4)
        blocks.append((addr + 16, addr + 16 + size, 1))
        order = False
    while blocks:
        start, end, version = blocks.pop(0)
        raw = r.at(start, end - start)
        pos = 0
        head = 8 if version == 1 else 4 + (2 if order else 0)
        while pos + head <= len(raw):
            if version == 1:
                mtype, msize = r.uint(raw, pos, 2), r.uint(raw, pos + 2, 2)
            else:
                mtype, msize = raw[pos], r.uint(raw, pos + 1, 2)
            data_at = pos + head
            data = raw[data_at:data_at + msize]
            if mtype == 0x10:  # continuation: more messages elsewhere
                cont = r.base + r.uint(data, 0, r.so)
                length = r.uint(data, r.so, r.sl)
                if version == 1:
                    blocks.append((cont, cont + length, 1))
                else:
                    if r.at(cont, 4) != b"OCHK":
                        raise HDF5Error(f"{r.path}: bad continuation block at {cont}")
                    blocks.append((cont + 4, cont + length - 4, 2))
            elif mtype != 0:
                out.append((mtype, data, start + data_at))
            pos = data_at + msize
    return out


def _heap_name(r: _Reader, heap: int, offset: int) -> str:
    head = r.at(heap, 8 + 2 * r.sl + r.so)
    if head[:4] != b"HEAP":
        raise HDF5Error(f"{r.path}: bad local heap at {heap}")
    data = r.base + r.uint(head, 8 + 2 * r.sl, r.so)
    name = b""
    while True:
        chunk = r.at(data + offset + len(name), 64) if data + offset + len(name) + 64 <= r.size else \
            r.at(data + offset + len(name), r.size - (data + offset + len(name)))
        end = chunk.find(b"\0")
        if end >= 0:
            return (name + chunk[:end]).decode()
        name += chunk


def _symbol_table_links(r: _Reader, btree: int, heap: int) -> dict[str, int]:
    """Names and object header addresses of an old-style group (B-tree of symbol nodes)."""
    links: dict[str, int] = {}
    todo = [btree]
    entry = 2 * r.so + 24
    while todo:
        node = todo.pop()
        head = r.at(node, 8 + 2 * r.so)
        if head[:4] == b"SNOD":
            count = r.uint(head, 6, 2)
            raw = r.at(node + 8, count * entry)
            for i in range(count):
                name_off = r.uint(raw, i * entry, r.so)
                links[_heap_name(r, heap, name_off)] = r.base + r.uint(raw, i * entry + r.so, r.so)
            continue
        if head[:4] != b"TREE" or head[4] != 0:
            raise HDF5Error(f"{r.path}: bad group B-tree node at {node}")
        used = r.uint(head, 6, 2)
        raw = r.at(node + 8 + 2 * r.so, used * (r.sl + r.so) + r.sl)
        for i in range(used):
            todo.append(r.base + r.uint(raw, i * (r.sl + r.so) + r.sl, r.so))
    return links


def _link_message(r: _Reader, data: bytes) -> tuple[str, int | None]:
    flags = data[1]
    pos = 2
    kind = 0
    if flags & 0x08:
        kind = data[pos]
        pos += 1
    if flags & 0x04:
        pos += 8
    if flags & 0x10:
        pos += 1
    width = 1 << (flags & 3)
    length = r.uint(data, pos, width)
    pos += width
    name = data[pos:pos + length].decode()
    pos += length
    if kind != 0:  # soft and external links are not followed
        return name, None
    return name, r.base + r.uint(data, pos, r.so)


def _group_links(r: _Reader, header: int) -> dict[str, int]:
    links: dict[str, int] = {}
    for mtype, data, _at in _messages(r, header):
        if mtype == 0x11:  # symbol table
            links.update(_symbol_table_links(r, r.base + r.uint(data, 0, r.so), r.base + r.uint(data, r.so, r.so)))
        elif mtype == 0x06:  # link
            name, addr = _link_message(r, data)
            if addr is not None:
                links[name] = addr
        elif mtype == 0x02:  # link info: dense links live in a fractal heap
            flags = data[1]
            heap = r.uint(data, 2 + (8 if flags & 1 else 0), r.so)
            if heap != UNDEF:
                raise HDF5Error(f"{r.path}: groups with dense link storage need h5py")
    return links


def _dtype(r: _Reader, data: bytes) -> np.dtype:
    cls = data[0] & 0x0F
    bits = data[1]
    size = r.uint(data, 4, 4)
    order = ">" if bits & 1 else "<"
    if cls == 1:
        kind = "f"
    elif cls == 0:
        kind = "i" if bits & 0x08 else "u"
    else:
        raise HDF5Error(f"{r.path}: element type class {cls} is not numeric")
    return np.dtype(f"{order}{kind}{size}")


def _dataset(r: _Reader, header: int, name: str) -> tuple[int, int, int, str]:
    shape = dtype = location = None
    for mtype, data, at in _messages(r, header):
        if mtype == 0x01:  # dataspace
            rank, version = data[1], data[0]
            start = 8 if version == 1 else 4
            shape = [r.uint(data, start + i * r.sl, r.sl) for i in range(rank)]
        elif mtype == 0x03:
            dtype = _dtype(r, data)
        elif mtype == 0x0B:
            raise HDF5Error(f"{r.path}: array {name!r} is filtered (compressed); reading it needs h5py")
        elif mtype == 0x08:  # layout
            version = data[0]
            if version in (3, 4):
                cls = data[1]
                if cls == 0:
                    location = at + 4
                elif cls == 1:
                    addr = r.uint(data, 2, r.so)
                    location = None if addr == UNDEF else r.base + addr
                else:
                    raise HDF5Error(f"{r.path}: array {name!r} is chunked; reading it needs h5py")
            elif version in (1, 2):
                if data[2] != 1:
                    raise HDF5Error(f"{r.path}: array {name!r} uses storage class {data[2]}; reading it needs h5py")
                addr = r.uint(data, 8, r.so)
                location = None if addr == UNDEF else r.base + addr
            else:
                raise HDF5Error(f"{r.path}: layout version {version} is not supported")
    if shape is None or dtype is None:
        raise HDF5Error(f"{r.path}: {name!r} is not an array")
    if len(shape) != 2:
        raise HDF5Error(f"{r.path}: array {name!r} is {len(shape)}-D, not 2-D")
    n, d = shape
    if n * d and location is None:
        raise HDF5Error(f"{r.path}: array {name!r} has no data")
    if n * d and (location or 0) + n * d * dtype.itemsize > r.size:
        raise HDF5Error(f"{r.path}: array {name!r} runs past the end of the file")
    return int(n), int(d), int(location or 0), dtype.str


def array_info(path: str, name: str) -> tuple[int, int, int, str]:
    """(rows, columns, byte offset, NumPy type string) of the 2-D array ``name``.

    The offset is -1 when the array can only be read through h5py (chunked or
    filtered storage).
    """
    if h5py is not None and "://" not in path.replace("file://", ""):
        with h5py.File(local_path(path), "r") as f:
            if name not in f:
                raise HDF5Error(f"{path}: no array named {name!r}")
            ds = f[name]
            if ds.ndim != 2:
                raise HDF5Error(f"{path}: array {name!r} is {ds.ndim}-D, not 2-D")
            offset = ds.id.get_offset()
            plain = ds.chunks is None and not ds.compression and offset is not None
            return int(ds.shape[0]), int(ds.shape[1]), int(offset) if plain else -1, ds.dtype.str
    r = _Reader(path)
    try:
        header = _superblock(r)
        parts = [p for p in name.split("/") if p]
        for part in parts:
            links = _group_links(r, header)
            if part not in links:
                raise HDF5Error(f"{path}: no array named {name!r}")
            header = links[part]
        return _dataset(r, header, name)
    finally:
        r.close()


def scan_hdf5(spark: SparkSession, files, role: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Rows (dataset, id, vector) of array ``role`` of each (dataset, path) file.

    ``id`` is the 0-based row position; vectors are cast to float32. A file
    without the array raises :class:`HDF5Error`.
    """
    ranges = []
    for dataset, path in files:
        n, d, offset, dtype = array_info(path, role)
        layout = f"hdf5:{dtype}" if offset >= 0 else f"h5py:{dtype}:{role}"
        per = max(1, split_bytes // max(1, d * np.dtype(dtype).itemsize))
        for first in range(0, n, per):
            ranges.append((dataset, path, first, min(per, n - first), d, max(offset, 0), layout, 0))
    return scan_ranges(spark, ranges)


def read_hdf5(spark: SparkSession, path: str, role: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Rows (id, vector) of array ``role`` (train, test or another name) of one HDF5 file."""
    return scan_hdf5(spark, [("", path)], role, split_bytes).select("id", "vector")

