"""Tests for XLSX and legacy XLS decoding. The corrupt files here are synthetic."""

import random
import struct

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marginloom.jobs.ingest import ingest_legacy_workbooks, scan_cell_grid
from marginloom.session import scoped_settings
from marginloom.sources import xls, xlsx
from marginloom.sources.workbooks import (
    CELLS_PER_BATCH,
    LEGACY_SETTING,
    DecodedWorkbooks,
    decode_workbooks,
)
from tests.comparing import assert_rows_equal, read_parquet_columns
from tests.spreadsheets import (
    extract_cells_with_regex,
    make_xlsx_package,
    make_workbook,
)
from tests.tables import make_file_table_rows, make_df, read_rows, write_folder

END, FREE = 0xFFFFFFFE, 0xFFFFFFFF


def read(reader, content):
    return [(name, list(cells)) for name, cells in reader.read_sheets(content)]


def test_xlsx_decodes_cell_types():
    shared_strings = (
        "<si><r><t>Re</t></r><r><t>al </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c><v>1.50E+2</v></c><c r="AB2"><f>1+1</f><v>2</v></c></row>'
        '<row><c t="e"><v>#N/A</v></c><c t="inlineStr"><is><t> a &amp; b</t></is></c><c/><c t="s"><v>1</v></c></row>'
    )
    expected = [
        (1, 1, "Real "),
        (1, 2, "1.50E+2"),
        (1, 27, "2"),
        (2, 0, "#N/A"),
        (2, 1, " a & b"),
    ]
    assert read(xlsx, make_xlsx_package({"Z": rows, "A": ""}, shared_strings)) == [
        ("Z", expected),
        ("A", []),
    ]


@given(
    st.lists(
        st.lists(
            st.text(st.characters(categories=["L", "N", "P", "S", "Z"])), max_size=5
        ),
        max_size=5,
    )
)
def test_xlsx_text_round_trips(grid):
    expected = [
        (row_no, col_no, text)
        for row_no, row in enumerate(grid)
        for col_no, text in enumerate(row)
        if text
    ]
    assert read(xlsx, make_workbook({"s": grid})) == [("s", expected)]


def test_xlsx_whitespace_padding_does_not_change_cells():
    rows = '<other:row xmlns:other="urn:other"/><row><c><v>1</v></c></row>'
    assert (
        read(xlsx, make_xlsx_package({"s": rows}))
        == read(xlsx, make_xlsx_package({"s": rows + " " * 2**21}))
        == [("s", [(0, 0, "1")])]
    )


def test_sample_workbooks_match_reference_parser(spark, sample_data, tmp_path):
    files = read_rows(sample_data, "workbook_files")
    expected = [
        cell
        for file in files
        for cell in extract_cells_with_regex(file["file_path"], file["content"])
    ]
    assert_rows_equal(scan_cell_grid(spark, sample_data, str(tmp_path)), expected)
    undecodable = {(file["file_path"],) for file in files} - {
        cell[:1] for cell in expected
    }
    assert (
        undecodable
        and set(read_parquet_columns(tmp_path / "quarantine/files", "file_path"))
        == undecodable
    )


def test_decode_error_in_any_sheet_rejects_entire_file(spark):
    valid_row = "<row><c><v>1</v></c></row>"
    files = {
        "long": make_xlsx_package(
            {"a": valid_row * (3 * CELLS_PER_BATCH + 5), "b": valid_row}
        ),
        "broken xml": make_xlsx_package({"a": valid_row, "b": "<row>"}),
        "lost string": make_xlsx_package(
            {"a": valid_row + '<row><c t="s"><v>3</v></c></row>'}
        ),
        "truncated": make_xlsx_package({"a": valid_row})[:-30],
        "empty": b"",
    }
    decoded = DecodedWorkbooks(
        decode_workbooks(
            make_df(spark, "workbook_files", make_file_table_rows(files)), ["a"]
        )
    )
    assert_rows_equal(
        decoded.cells.groupBy("file_path").count(), [("long", 3 * CELLS_PER_BATCH + 5)]
    )
    assert {row.file_path for row in decoded.failures.collect()} == set(files) - {
        "long"
    }


def record(record_type, fmt="", *values, tail=b""):
    body = struct.pack(f"<{fmt}", *values) + tail
    return struct.pack("<HH", record_type, len(body)) + body


def build_compound_file(stream):
    """Build a version 3 compound file with reversed sector chains. Short streams use the required 64-byte mini sectors."""

    def build_reversed_chain(data, sector_size, first_sector):
        chunks = [
            data[offset : offset + sector_size].ljust(sector_size, b"\0")
            for offset in range(0, len(data), sector_size)
        ]
        last_sector = first_sector + len(chunks) - 1
        return (
            b"".join(reversed(chunks)),
            [END, *range(first_sector, last_sector)],
            last_sector,
        )

    def pack_fat(entries):
        return struct.pack(f"<{len(entries)}I", *entries).ljust(512, b"\xff")

    def pack_directory_entry(name, start_sector, size):
        return struct.pack("<64s52xIQ", name.encode("utf-16-le"), start_sector, size)

    use_mini_stream = len(stream) < 4096
    payload, mini_fat, mini_start_sector = (
        build_reversed_chain(stream, 64, 0) if use_mini_stream else (stream, [], END)
    )
    body, fat_entries, start_sector = build_reversed_chain(payload, 512, 3)
    directory = pack_directory_entry("Root Entry", start_sector, len(payload))
    directory += pack_directory_entry(
        "Workbook", mini_start_sector if use_mini_stream else start_sector, len(stream)
    )
    header = struct.pack(
        "<8s16x5H6x10I",
        xls.SIGNATURE,
        0x3E,
        3,
        0xFFFE,
        9,
        6,
        0,
        1,
        1,
        0,
        4096,
        2,
        1,
        END,
        0,
        0,
    )
    sectors = [
        pack_fat([FREE - 2, END, END, *fat_entries]),
        directory.ljust(512, b"\0"),
        pack_fat(mini_fat),
        body,
    ]
    return header.ljust(512, b"\xff") + b"".join(sectors)


def build_legacy_workbook(cell_records, global_records=b""):
    def build_globals(sheet_offset):
        sheet_record = record(
            xls.BOUNDSHEET, "I2xBB", sheet_offset, 3, 0, tail="Año".encode("latin-1")
        )
        return (
            record(xls.BOF, "HH", 0x600, 5)
            + sheet_record
            + global_records
            + record(xls.EOF)
        )

    return build_compound_file(
        build_globals(len(build_globals(0)))
        + record(xls.BOF, "HH", 0x600, 0x10)
        + cell_records
        + record(xls.EOF)
    )


def decode_legacy_workbooks(spark, *folders, sheets=None):
    files_df = make_df(
        spark,
        "workbook_files",
        [row for contents in folders for row in make_file_table_rows(contents)],
    )
    return DecodedWorkbooks(decode_workbooks(files_df, sheets, legacy=True))


@pytest.mark.parametrize("padding", [0, 5000])
def test_legacy_decodes_cell_types(spark, padding):
    shared_string_records = [
        record(xls.SST, "IIHBH", 3, 3, 4, 8, 1, tail=b"ab"),
        record(xls.CONTINUE, "B", 1, tail="€é".encode("utf-16-le") + bytes(2)),
        record(xls.CONTINUE, "2xHB", 0, 0),
        record(xls.CONTINUE, "HB", 1, 0, tail=b"z"),
    ]
    cell_records = [
        record(0x208, tail=bytes(padding)),
        *(record(xls.LABELSST, "HH2xI", 0, index, index) for index in range(3)),
        record(xls.NUMBER, "HH2xd", 1, 0, 21.86),
        record(xls.RK, "HH2xi", 1, 1, -7 << 2 | 2),
        record(xls.MULRK, "HH2xi2xiH", 1, 3, 1234 << 2 | 3, 0x3FF80000, 4),
        record(xls.BOF, "HH", 0x600, 0x20)
        + record(xls.NUMBER, "HH2xd", 9, 9, 9.0)
        + record(xls.EOF),
        record(xls.BOOLERR, "HH2xBB", 2, 0, 42, 1),
        record(xls.FORMULA, "HH2xd8x", 2, 1, 371.0),
        record(xls.FORMULA, "HH2xB5xH8x", 2, 2, 0, 0xFFFF)
        + record(xls.STRING, "HB", 3, 0, tail=b"MOD"),
        record(xls.FORMULA, "HH2xBxB3xH8x", 2, 3, 2, 7, 0xFFFF),
        record(xls.LABEL, "HH2xHB", 2, 4, 2, 0, tail=b" x"),
    ]
    expected = [
        (0, 0, "ab€é"),
        (0, 2, "z"),
        (1, 0, "21.86"),
        (1, 1, "-7"),
        (1, 3, "12.34"),
        (1, 4, "1.5"),
    ]
    expected += [
        (2, 0, "#N/A"),
        (2, 1, "371"),
        (2, 2, "MOD"),
        (2, 3, "#DIV/0!"),
        (2, 4, " x"),
    ]
    decoded = decode_legacy_workbooks(
        spark,
        {
            "a": build_legacy_workbook(
                b"".join(cell_records), b"".join(shared_string_records)
            )
        },
    )
    assert sorted(decoded.cells.collect()) == [
        ("a", "Año", 0, *cell) for cell in expected
    ]


def test_legacy_shared_strings_are_joined_per_file(spark, as_if_large):
    cell_record = record(xls.LABELSST, "HH2xI", 0, 0, 0)
    texts = [f"{number:02}" for number in range(40)] * 2
    workbooks = (
        build_legacy_workbook(
            cell_record, record(xls.SST, "IIHB", 1, 1, 2, 0, tail=text.encode())
        )
        for text in texts
    )
    cells_df = decode_legacy_workbooks(
        spark, *({"same path": workbook} for workbook in workbooks)
    ).cells
    assert sorted(row.cell_value for row in cells_df.collect()) == sorted(texts)
    assert "Join" in cells_df._jdf.queryExecution().optimizedPlan().toString()


def test_legacy_numbers_booleans_and_errors_decode_exactly(spark):
    rng = random.Random(0)
    doubles = [
        0.0,
        -0.0,
        0.1 + 0.2,
        1e-4,
        1e-5,
        1e7,
        1e16,
        2e23,
        2.0**-44,
        5e-324,
        float("-inf"),
        float("nan"),
    ]
    doubles += [
        *struct.unpack("<500d", rng.randbytes(4000)),
        *(rng.randrange(10**10) / 100 for _ in range(500)),
    ]
    cases = [(xls.NUMBER, "d", [number], repr(number)) for number in doubles]
    for packed in (
        0,
        1,
        2,
        3,
        -1,
        -(2**31),
        2**31 - 1,
        *struct.unpack("<1000i", rng.randbytes(4000)),
    ):
        number = (
            packed >> 2
            if packed & 2
            else struct.unpack("<d", struct.pack("<4xi", packed & ~3))[0]
        )
        cases.append((xls.RK, "i", [packed], repr(number / (100 if packed & 1 else 1))))
    for is_error, names in enumerate([{0: "0", 1: "1"}, xls.ERRORS]):
        cases += [
            (xls.BOOLERR, "BB", [code, is_error], name) for code, name in names.items()
        ]
        cases += [
            (xls.FORMULA, "BxB3xH8x", [1 + is_error, code, 0xFFFF], name)
            for code, name in names.items()
        ]
    cases += [(xls.FORMULA, "B5xH8x", [3, 0xFFFF], ""), (xls.LABEL, "HB", [0, 0], "")]
    cell_records = [
        record(record_type, f"HH2x{fmt}", row_no, 0, *values)
        for row_no, (record_type, fmt, values, _) in enumerate(cases)
    ]
    actual_df = decode_legacy_workbooks(
        spark, {"a": build_legacy_workbook(b"".join(cell_records))}
    ).cells.select("row_no", "cell_value")
    assert sorted(actual_df.collect()) == [
        (row_no, text.removesuffix(".0"))
        for row_no, (*_, text) in enumerate(cases)
        if text
    ]


@pytest.mark.parametrize("sheets", [None, ["another"]])
def test_dangling_reference_rejects_entire_legacy_file(spark, sheets):
    # These corrupt records are synthetic.
    corrupt_records = {
        "string": record(xls.LABELSST, "HH2xI", 1, 0, 0),
        "error": record(xls.BOOLERR, "HH2xBB", 1, 0, 99, 1),
        "formula": record(xls.FORMULA, "HH2xBxB3xH8x", 1, 0, 2, 99, 0xFFFF),
    }
    valid_record = record(xls.NUMBER, "HH2xd", 0, 0, 5.0)
    workbooks = {
        name: build_legacy_workbook(valid_record + corrupt_record)
        for name, corrupt_record in corrupt_records.items()
    }
    decoded = decode_legacy_workbooks(spark, workbooks, sheets=sheets)
    assert decoded.cells.collect() == []
    assert sorted(row.file_path for row in decoded.failures.collect()) == sorted(
        corrupt_records
    )


def test_legacy_files_are_decoded_only_when_enabled(spark, tmp_path):
    number_record = record(xls.NUMBER, "HH2xd", 0, 0, 5.0)
    contents = {
        "old.XLS": build_legacy_workbook(number_record),
        "locked.XLS": build_legacy_workbook(number_record, record(xls.FILEPASS)),
        "noise.XLS": xls.SIGNATURE + bytes(range(256)) * 8,
        "new.XLSX": make_workbook({"s": [[1]]}),
    }
    files_df = make_df(spark, "workbook_files", make_file_table_rows(contents))
    cells_df = ingest_legacy_workbooks(
        spark, "", str(tmp_path), write_folder(tmp_path / "old", contents)
    )
    assert_rows_equal(
        cells_df, [("old.XLS", "Año", 0, 0, 0, "5"), ("new.XLSX", "s", 0, 0, 0, "1")]
    )
    assert sorted(read_parquet_columns(tmp_path / "quarantine/files", "file_path")) == [
        ("locked.XLS",),
        ("noise.XLS",),
    ]
    assert DecodedWorkbooks(decode_workbooks(files_df)).cells.count() == 1
    with scoped_settings(spark, {LEGACY_SETTING: "true"}):
        assert DecodedWorkbooks(decode_workbooks(files_df)).cells.count() == 2


def test_every_sample_legacy_file_is_decoded_or_quarantined(
    spark, sample_data, tmp_path
):
    cells_df = ingest_legacy_workbooks(spark, sample_data, str(tmp_path))
    decoded_paths = {
        row.file_path for row in cells_df.select("file_path").distinct().collect()
    }
    quarantined_paths = {
        path
        for (path,) in read_parquet_columns(tmp_path / "quarantine/files", "file_path")
    }
    assert decoded_paths ^ quarantined_paths == {
        file["file_path"] for file in read_rows(sample_data, "legacy_files")
    }
    assert len(decoded_paths) > 5 * len(quarantined_paths) > 0
    assert (
        cells_df.filter(
            "sheet = 'SUP_PINTADA' AND row_no = 0 AND cell_value = 'DESCRIPCIÓN'"
        ).count()
        > len(decoded_paths) / 2
    )
