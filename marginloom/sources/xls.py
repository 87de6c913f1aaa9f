"""Parse cell records from a legacy workbook: BIFF8 records ([MS-XLS]) in a compound file ([MS-CFB]).

This module handles only the parsing that must be sequential. ``xls_values`` decodes the records into values.
"""

import struct
from collections import deque
from collections.abc import Iterator, Sequence

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")

# BIFF8 record types for sheets and values, and cell error codes.
BOF = 0x809
EOF = 0x00A
CONTINUE = 0x03C
FILEPASS = 0x02F
BOUNDSHEET = 0x085
SST = 0x0FC
LABELSST = 0x0FD
LABEL = 0x204
NUMBER = 0x203
RK = 0x27E
MULRK = 0x0BD
BOOLERR = 0x205
FORMULA = 0x006
STRING = 0x207
ERRORS = {
    0: "#NULL!",
    7: "#DIV/0!",
    15: "#VALUE!",
    23: "#REF!",
    29: "#NAME?",
    36: "#NUM!",
    42: "#N/A",
}

# Each tuple is (row, column, inline text, record type, raw bits of any other value).
CellRecords = Iterator[tuple[int, int, str | None, int, int | None]]

_MAX_REGULAR_SECTOR = 0xFFFFFFFA
_VALUE_LAYOUTS = {LABELSST: "<I", BOOLERR: "<H", NUMBER: "<q", FORMULA: "<q"}


def read_workbook(content: bytes) -> tuple[list[str], list[tuple[str, CellRecords]]]:
    """Return the shared strings and a (name, lazy cell record iterator) pair for each sheet, in tab order."""
    stream = _read_workbook_stream(content)
    if struct.unpack_from("<H2xH", stream) != (BOF, 0x600):
        raise ValueError("only the BIFF8 workbooks written since 1997 are supported")
    sheets, shared_strings = [], []
    for record_type, record in _iter_records(stream, 0):
        if record_type == FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == BOUNDSHEET:
            sheets.append((*record.take("<I2x"), record.text("<B")))
        elif record_type == SST:
            shared_strings = [record.text() for _ in range(*record.take("<4xI"))]
    return shared_strings, [
        (name, _iter_cells(stream, offset, len(shared_strings)))
        for offset, name in sheets
    ]


def _read_sector_chain(
    data: bytes, sector_size: int, fat: Sequence[int], sector: int
) -> bytes:
    """Read the chain starting at ``sector`` by following the file allocation table (FAT)."""
    chunks = []
    while sector <= _MAX_REGULAR_SECTOR:
        if len(chunks) * sector_size > len(data):
            raise ValueError("a chain of sectors loops")
        chunks.append(data[sector * sector_size : (sector + 1) * sector_size])
        sector = fat[sector]
    return b"".join(chunks)


def _unpack_uint32s(data: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(data) // 4}I", data)


def _read_workbook_stream(content: bytes) -> bytes:
    byte_order, shift, dir_sector, mini_cutoff, minifat_sector, difat_sector = (
        struct.unpack_from("<HH16xI4xII4xI", content, 28)
    )
    if byte_order != 0xFFFE or shift not in (9, 12):
        raise ValueError("the compound file's header is damaged")
    sector_size = 1 << shift
    data, fat_sectors = content[sector_size:], list(_unpack_uint32s(content[76:512]))
    while difat_sector <= _MAX_REGULAR_SECTOR and len(fat_sectors) * sector_size <= len(
        data
    ):
        *sector_ids, difat_sector = _unpack_uint32s(
            data[difat_sector * sector_size : (difat_sector + 1) * sector_size]
        )
        fat_sectors += sector_ids
    fat = _unpack_uint32s(
        b"".join(
            data[sector * sector_size : (sector + 1) * sector_size]
            for sector in fat_sectors
        )
    )
    dir_entries = list(
        struct.iter_unpack(
            "<64s52xII4x", _read_sector_chain(data, sector_size, fat, dir_sector)
        )
    )
    for name, start, length in dir_entries:
        if name.startswith("Workbook\0".encode("utf-16-le")):
            if length >= mini_cutoff:
                return _read_sector_chain(data, sector_size, fat, start)[:length]
            mini_stream = _read_sector_chain(data, sector_size, fat, dir_entries[0][1])
            return _read_sector_chain(
                mini_stream,
                64,
                _unpack_uint32s(
                    _read_sector_chain(data, sector_size, fat, minifat_sector)
                ),
                start,
            )[:length]
    raise ValueError("the compound file holds no BIFF8 workbook")


class _RecordReader:
    """A sequential reader for a record and its CONTINUE records."""

    def __init__(self, body: memoryview) -> None:
        self.pieces = deque([body])

    def _read(self, max_bytes: int) -> bytes:
        piece = self.pieces.popleft()
        self.pieces.appendleft(piece[max_bytes:])
        return bytes(piece[:max_bytes])

    def take(self, fmt: str) -> tuple:
        size = struct.calcsize(fmt)
        data = self._read(size)
        while len(data) < size:
            self.pieces.popleft()
            data += self._read(size - len(data))
        return struct.unpack(fmt, data)

    def text(self, length_fmt: str = "<H") -> str:
        """Read a string. Each CONTINUE record that it spans starts with a new character width flag."""
        length, flags = self.take(length_fmt + "B")
        formatting_size = 4 * self.take("<H")[0] if flags & 8 else 0
        phonetic_size = self.take("<I")[0] if flags & 4 else 0
        utf16 = b""
        while len(utf16) < 2 * length:
            if not self.pieces[0]:
                (flags,) = self.take("<B")
            remaining = length - len(utf16) // 2
            utf16 += (
                self._read(2 * remaining)
                if flags & 1
                else self._read(remaining).decode("latin-1").encode("utf-16-le")
            )
        self.take(f"<{formatting_size + phonetic_size}x")
        return utf16.decode("utf-16-le")


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, _RecordReader]]:
    """Yield the records of the substream starting at ``offset``, skipping embedded charts."""
    view, depth = memoryview(stream), 0
    while True:
        record_type, length = struct.unpack_from("<HH", view, offset)
        record = _RecordReader(view[offset + 4 : (offset := offset + 4 + length)])
        depth += (record_type == BOF) - (record_type == EOF)
        if depth == 0:
            return
        while (header := struct.unpack_from("<HH", view, offset))[0] == CONTINUE:
            record.pieces.append(view[offset + 4 : (offset := offset + 4 + header[1])])
        if depth == 1:
            yield record_type, record


def _check_reference(record_type: int, bits: int, string_count: int) -> None:
    """Validate a cell's shared string index or error code at parse time, while the whole file can still be rejected."""
    if record_type == LABELSST and bits >= string_count:
        raise ValueError("a cell refers to a missing shared string")
    if record_type == BOOLERR and bits >> 8 and bits & 0xFF not in ERRORS:
        raise ValueError("a cell holds an unknown error code")
    if (
        record_type == FORMULA
        and bits >> 48 == -1
        and bits & 0xFF == 2
        and bits >> 16 & 0xFF not in ERRORS
    ):
        raise ValueError("a formula's result is an unknown error code")


def _iter_cells(stream: bytes, offset: int, string_count: int) -> CellRecords:
    row_no = col_no = 0
    for record_type, record in _iter_records(stream, offset):
        if record_type in (LABELSST, LABEL, NUMBER, RK, MULRK, BOOLERR, FORMULA):
            row_no, col_no = record.take(
                "<HH" if record_type in (RK, MULRK) else "<HH2x"
            )
        if record_type in (LABEL, STRING):
            yield row_no, col_no, record.text(), record_type, None
        elif record_type in (RK, MULRK):
            for col_offset in range(len(record.pieces[0]) // 6):
                yield row_no, col_no + col_offset, None, RK, *record.take("<2xi")
        elif record_type in _VALUE_LAYOUTS:
            (bits,) = record.take(_VALUE_LAYOUTS[record_type])
            _check_reference(record_type, bits, string_count)
            yield row_no, col_no, None, record_type, bits
