"""Token file format: concatenated token ids, compressed in independent blocks. All numbers are little-endian.

    header      magic, counts, tokens per block, size and CRC-32 of the directory
    directory   zlib-compressed arrays:
                  the frequency table shared by all blocks (ids, frequencies),
                  the documents (id, id validity flag, token count),
                  a checkpoint per block (end byte offset, CRC-32 of its tokens)
    blocks      see ``rans``

Any token range can be decoded from the directory and the blocks that overlap it.
"""

from __future__ import annotations

import struct
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from patronlens.llm.errors import CorruptFileError
from patronlens.llm.rans import FrequencyTable, decode_blocks, encode_blocks
from patronlens.llm.storage import create_file, open_file
from patronlens.llm.texts import sizes_to_offsets

BLOCK_TOKENS = 1 << 16
BLOCKS_PER_BATCH = 64

_MAGIC = b"TOKRANS1"
_HEADER = struct.Struct("<8sQQQQQI")
_DIRECTORY_TYPES = ("<u4", "<u4", "<i8", "?", "<i8", "<i8", "<u4")


def write_token_file(
    path: str,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    tokens: np.ndarray,
    block_tokens: int = BLOCK_TOKENS,
) -> int:
    """Write a token file and return its size in bytes. ``lengths`` holds each document's token count."""
    raw_blocks = [
        tokens[start : start + block_tokens]
        for start in range(0, len(tokens), block_tokens)
    ]
    n_ids = int(tokens.max()) + 1
    table = FrequencyTable.from_counts(
        sum(np.bincount(block, minlength=n_ids) for block in raw_blocks)
    )
    blocks = []
    for batch_start in range(0, len(raw_blocks), BLOCKS_PER_BATCH):
        blocks += encode_blocks(
            raw_blocks[batch_start : batch_start + BLOCKS_PER_BATCH], table
        )
    arrays = (
        *(table.ids, table.frequencies),
        *(doc_ids.fill_null(0), doc_ids.is_valid(), lengths),
        *(
            np.cumsum([len(block) for block in blocks]),
            [_checksum(block) for block in raw_blocks],
        ),
    )
    typed_arrays = [
        np.asarray(array).astype(dtype)
        for array, dtype in zip(arrays, _DIRECTORY_TYPES, strict=True)
    ]
    directory = zlib.compress(b"".join(typed_arrays))
    counts = (len(table.ids), len(lengths), len(blocks), block_tokens)
    with create_file(path) as stream:
        stream.write(
            _HEADER.pack(
                _MAGIC, *counts, len(directory), _directory_checksum(counts, directory)
            )
        )
        stream.writelines([directory, *blocks])
        return stream.tell()


class TokenFile:
    """Token file reader that loads and validates the directory on construction.

    Attributes:
        doc_ids: the document ids in stored order.
        offsets: each document's starting token offset, followed by the total token count.
    """

    def __init__(self, path: str):
        self.path = path
        with open_file(path) as stream:
            magic, *counts, size, checksum = _HEADER.unpack(
                self._read(stream, 0, _HEADER.size)
            )
            if magic != _MAGIC:
                raise CorruptFileError(f"{path} is no token file")
            directory = self._read(stream, _HEADER.size, size)
        if _directory_checksum(counts, directory) != checksum:
            raise CorruptFileError(f"the directory of {path} fails its checksum")
        n_ids, n_documents, n_blocks, self._block_tokens = counts
        reader = pa.BufferReader(zlib.decompress(directory))
        ids, frequencies, doc_ids, has_id, lengths, block_ends, self._checksums = (
            np.frombuffer(reader.read(count * np.dtype(dtype).itemsize), dtype)
            for dtype, count in zip(
                _DIRECTORY_TYPES,
                [n_ids] * 2 + [n_documents] * 3 + [n_blocks] * 2,
                strict=True,
            )
        )
        self.doc_ids = pa.array(doc_ids, mask=~has_id)
        self.offsets = sizes_to_offsets(lengths)
        self._table = FrequencyTable(ids, frequencies)
        self._block_bounds = _HEADER.size + size + np.append(0, block_ends)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the tokens in ``[start, end)``, verifying the checksum of every block read."""
        start_block = start // self._block_tokens
        end_block = -(-min(end, self.offsets[-1]) // self._block_tokens)
        decoded = [np.empty(0, "<u4")]
        with open_file(self.path) as stream:
            for batch_start in range(start_block, end_block, BLOCKS_PER_BATCH):
                decoded += self._decode(
                    stream,
                    range(batch_start, min(batch_start + BLOCKS_PER_BATCH, end_block)),
                )
        base_offset = start_block * self._block_tokens
        return np.concatenate(decoded)[start - base_offset : end - base_offset]

    def _decode(self, stream: pa.NativeFile, block_indices: range) -> list[np.ndarray]:
        bounds = self._block_bounds[block_indices.start : block_indices.stop + 1]
        data = self._read(stream, bounds[0], bounds[-1] - bounds[0])
        sizes = [
            min(self._block_tokens, self.offsets[-1] - index * self._block_tokens)
            for index in block_indices
        ]
        blocks = decode_blocks(
            [data[start:end] for start, end in pairwise(bounds - bounds[0])],
            sizes,
            self._table,
        )
        for index, block in zip(block_indices, blocks, strict=True):
            if _checksum(block) != self._checksums[index]:
                raise CorruptFileError(
                    f"block {index} of {self.path} fails its checksum"
                )
        return blocks

    def _read(self, stream: pa.NativeFile, offset: int, size: int) -> bytes:
        if offset + size > stream.size():
            raise CorruptFileError(f"{self.path} is cut off")
        return stream.read_at(size, offset)


def _checksum(tokens: np.ndarray) -> int:
    return zlib.crc32(tokens.astype("<u4"))


def _directory_checksum(counts: tuple[int, ...], directory: bytes) -> int:
    return zlib.crc32(directory, zlib.crc32(np.array(counts, "<u8")))
