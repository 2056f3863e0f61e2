"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. A shard contains, in order:

* byte-aligned blocks of `block_ids` ids (the last may have fewer), least significant bit first;
* the byte offset of each block, followed by the end offset of the last block, as 64-bit integers;
* per document: its 64-bit doc_id, its end offset in tokens, and a byte that is 1 if the doc_id is null;
* a footer: the magic bytes `VEILTOK1`, bits per id, ids per block, block count and document count.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

from veilframe.llm.tokenizing import ID_TYPE

_MAGIC = b"VEILTOK1"
_FOOTER = struct.Struct("<8sIIQQ")
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("is_null", "?")])


def bits_needed(id_limit: int) -> int:
    """Return the minimum bit width that can represent every id below `id_limit`."""
    return max(1, (id_limit - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack the ids into a contiguous bit stream, using `bits` bits per id."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    bit_matrix = np.unpackbits(
        np.ascontiguousarray(ids, ID_TYPE).view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from bit-packed data."""
    bit_matrix = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8)
    bit_matrix[:, :bits] = np.unpackbits(
        packed, count=count * bits, bitorder="little"
    ).reshape(count, bits)
    return np.packbits(bit_matrix.ravel(), bitorder="little").view(ID_TYPE)


class ShardWriter:
    """Streams documents into a shard, buffering only the index and less than one block of ids."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, ID_TYPE)
        self._block_offsets = [0]
        self._index = bytearray()
        self.n_docs = self.n_tokens = 0

    def add(
        self,
        doc_ids: np.ndarray,
        is_null: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Append documents, given their concatenated token ids and the offsets that delimit them."""
        self._index += np.rec.fromarrays(
            [doc_ids, self.n_tokens + offsets[1:], is_null], dtype=_DOCUMENT_DTYPE
        ).tobytes()
        self.n_docs += len(doc_ids)
        self.n_tokens += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        if len(self._pending):
            self._write_block()
        footer = _FOOTER.pack(
            _MAGIC,
            self._bits,
            self._block_ids,
            len(self._block_offsets) - 1,
            self.n_docs,
        )
        self._stream.write(
            np.array(self._block_offsets, _OFFSET_DTYPE).tobytes()
            + self._index
            + footer
        )

    def _write_block(self) -> None:
        block = pack_ids(self._pending[: self._block_ids], self._bits)
        self._stream.write(block)
        self._block_offsets.append(self._block_offsets[-1] + len(block))
        self._pending = self._pending[self._block_ids :]


class Shard:
    """Random-access reader for a shard in any seekable file. Each read unpacks only the blocks it needs.

    Attributes:
        bits: the bit width of a token id.
        doc_ids, is_null: each document's id and null flag.
        offsets: the starting token offset of each document, followed by the end offset of the last one.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        file_size = file.seek(0, 2)
        footer = self._read(max(0, file_size - _FOOTER.size), _FOOTER.size)
        if len(footer) < _FOOTER.size or not footer.startswith(_MAGIC):
            raise ValueError("this is not a complete token shard")
        _, self.bits, self._block_ids, n_blocks, n_docs = _FOOTER.unpack(footer)
        index_size = (
            n_blocks + 1
        ) * _OFFSET_DTYPE.itemsize + n_docs * _DOCUMENT_DTYPE.itemsize
        index = self._read(file_size - _FOOTER.size - index_size, index_size)
        self._block_offsets = np.frombuffer(index, _OFFSET_DTYPE, n_blocks + 1)
        documents = np.frombuffer(index[self._block_offsets.nbytes :], _DOCUMENT_DTYPE)
        self.doc_ids = documents["doc_id"].copy()
        self.is_null = documents["is_null"].copy()
        self.offsets = np.concatenate([[0], documents["end"]])

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at `doc_index`."""
        return self.ids(self.offsets[doc_index], self.offsets[doc_index + 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [start, end)."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(f"the shard has no ids {start} to {end}")
        chunks = [np.empty(0, ID_TYPE)]
        for block_start in range(start - start % self._block_ids, end, self._block_ids):
            block_index = block_start // self._block_ids
            byte_start, byte_end = self._block_offsets[
                block_index : block_index + 2
            ].tolist()
            unpacked = unpack_ids(
                self._read(byte_start, byte_end - byte_start),
                self.bits,
                min(self._block_ids, end - block_start),
            )
            chunks.append(unpacked[max(0, start - block_start) :])
        return np.concatenate(chunks)

    def _read(self, position: int, size: int) -> bytes:
        self._file.seek(position)
        return self._file.read(size)
