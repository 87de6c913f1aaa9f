"""Test drop folders, ledger workbook ingestion and CSV import and export. All malformed input is synthetic."""

import itertools
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import broadcast, count, count_distinct, spark_partition_id

from marginloom.jobs import ingest
from marginloom.jobs.exports import write_regional_csv
from marginloom.sources import folders
from marginloom.sources.folders import DropFolder, file_name_matches
from tests.comparing import (
    assert_rows_equal,
    read_exported_records,
    read_parquet_columns,
    summary,
)
from tests.spreadsheets import make_workbook
from tests.tables import make_file_table_rows, make_df, write_folder, write_tables

SPECIAL_CHARACTER_FOLDERS = [
    "",
    "_late/",
    "desk/.old/",
    "10:30/",
    "a b/50%25+#1 [x]/k=v/",
    "up._COPYING_/",
    "_temporary/é/",
]


def read_file_contents(folder):
    def to_record_batches(files):
        yield from (
            pa.record_batch({"file_path": [path], "content": [content]})
            for path, content in files
        )

    return dict(
        folder.map_files(
            to_record_batches, "file_path string, content binary"
        ).collect()
    )


def test_restored_folder_preserves_paths_and_contents(spark):
    files = {
        "top.xlsx": b"1",
        "none.xlsx": b"",
        "a b/50%+#1 [x].xlsx": b"22",
        "a b/c/d/_no.xlsx": b"",
        ".z/x.gz": b"3",
    }
    folder = DropFolder.walk(
        spark,
        DropFolder.restore(
            make_df(spark, "workbook_files", make_file_table_rows(files))
        ).location
        + "/",
    )
    assert read_file_contents(folder) == files
    assert list(read_file_contents(folder.only(file_name_matches("*[x]*")))) == [
        "a b/50%+#1 [x].xlsx"
    ]
    assert read_file_contents(folder.only(file_name_matches("*.XLSX"))) == {}


def test_listing_defers_directories_beyond_task_entry_limit(
    spark, tmp_path, monkeypatch
):
    files = {f"only/{a}/{b}/{name}": b"1" for a in "abc" for b in "de" for name in "fg"}
    monkeypatch.setattr(folders, "ENTRIES_PER_TASK", 2)
    folder = DropFolder.walk(spark, write_folder(tmp_path, files))
    assert sorted(row.file_path for row in folder.listing.collect()) == sorted(
        files
    ) and folder.files == len(files)
    assert (
        max(
            row["count"]
            for row in folder.listing.groupBy(spark_partition_id()).count().collect()
        )
        == 2
    )


def test_fingerprint_includes_hidden_files(spark, tmp_path):
    initial_fingerprint = DropFolder.walk(
        spark, write_folder(tmp_path, {"a": b"1"})
    ).fingerprint()
    assert DropFolder.walk(spark, str(tmp_path)).fingerprint() == initial_fingerprint
    assert (
        DropFolder.walk(spark, write_folder(tmp_path, {"_late/b": b""})).fingerprint()
        != initial_fingerprint
    )


def test_restore_rejects_path_traversal(spark):
    with pytest.raises(PythonException, match="points outside"):
        DropFolder.restore(
            make_df(spark, "workbook_files", make_file_table_rows({"../escaped": b"1"}))
        )


def test_workbook_scan_reads_hidden_and_special_character_paths(spark, tmp_path):
    paths = [f"{folder}x.xlsx" for folder in SPECIAL_CHARACTER_FOLDERS] + [
        "_x.xlsx",
        ".x",
        "ER_01-2026 10:30_SUPERFICIE.XLSX",
    ]
    files = dict.fromkeys(paths, make_workbook({"s": [[7]]}))
    expected = [(path, "s", 0, 0, 0, "7") for path in paths]
    assert_rows_equal(
        ingest.scan_cell_grid(
            spark, write_tables(tmp_path, workbook_files=make_file_table_rows(files))
        ),
        expected,
    )
    assert_rows_equal(
        ingest.scan_cell_grid(spark, "", folder=write_folder(tmp_path / "drop", files)),
        expected,
    )


def test_csv_scan_reads_special_character_paths_and_quarantines_malformed_records(
    spark, tmp_path
):
    content = (
        b"mes;articulo;descripcion;cod_cliente;cliente;m2;ingresos;cv_mod\n"
        + b";" * 21_000
        + b"\nx;1;;;;2;;\n"
    )
    files = {f"{folder}production.csv": content for folder in SPECIAL_CHARACTER_FOLDERS}
    data_dir = write_tables(tmp_path, handoff_files=make_file_table_rows(files))
    for folder in (None, write_folder(tmp_path / "drop", files)):
        result_df = ingest.scan_regional_csv(
            spark, data_dir, str(tmp_path / "out"), folder
        )
        assert_rows_equal(
            result_df.select("file_path", "m2"), [(path, 2) for path in files]
        )
        quarantined = read_parquet_columns(
            tmp_path / "out/quarantine/production", "file_path", "reason"
        )
        assert_rows_equal(quarantined, [(path, "not 8 fields") for path in files])


def test_article_ingest_numbers_entries_in_arrival_order(spark, tmp_path):
    header = ["Nombre", " articulo ", "CLIENTE", "m2 unidad", "Descripción", "ARTICULO"]
    rows = [
        ["A", " 371", " 12.0 ", "0,5", " Tapa", 9],
        ["only a name"],
        [None, None, "S/C", "x"],
    ]
    sheet_rows = [["Lista de articulos"], [], header, *rows]
    early = datetime(2026, 1, 5)
    late = datetime(2026, 2, 1)
    files = [
        (
            "a/_cambios/ART_POR_CLIENTE.xlsx",
            late,
            make_workbook({"s": [["VELOCIDAD", "ARTICULO"], ["2E0", 5]]}),
        ),
        ("b/ART_POR_CLIENTE.XLSX", early, make_workbook({"s": sheet_rows})),
        (
            "c/ART_POR_CLIENTE.XLSX",
            early,
            make_workbook({"cover": [["CLIENTE"], [1]], "s": sheet_rows}),
        ),
        ("d/ART_POR_CLIENTE.XLSX", early, b""),
        ("b/ART_POR_CLIENTE.XLSX.bak", early, make_workbook({"s": sheet_rows})),
    ]
    entries_df = ingest.ingest_article_workbook(
        spark, write_tables(tmp_path, article_files=files), str(tmp_path / "out")
    )
    expected = [
        (1, " 371", " Tapa", 12, 0.5, None, early, files[1][0], 3),
        (2, None, None, None, None, None, early, files[1][0], 5),
        (3, "5", None, None, None, 2, late, files[0][0], 1),
    ]
    assert_rows_equal(entries_df, expected)
    assert len(read_parquet_columns(tmp_path / "out/file_faults", "reason")) == 4


def test_purchase_ingest_unions_workbooks_by_column_name(spark, tmp_path):
    header = [" Cpte. ", "FECHA", "Neto", "Contacto", "concepto", "Cond. Pago", "NETO"]
    sheet_rows = [
        header,
        ["FC-1", 45351.5, -10.5, "(1) A", " x", "Contado", 99],
        [],
        [*[None] * 8, "debris"],
    ]
    files = {
        "a/COMPRAS_01.xlsx": make_workbook(
            {"Compras": sheet_rows, "Borrador": sheet_rows}
        ),
        "b/COMPRAS_02.xlsx": make_workbook(
            {"Hoja": [["neto", "fecha"], ["1,5", "2025-01-02 x"], ["1,5", "s/f"]]}
        ),
        "b/COMPRAS_03.xlsx": b"not a workbook",
        "b/compras_04.xlsx": make_workbook({"Compras": sheet_rows}),
    }
    ledger_df = ingest.ingest_purchase_workbooks(
        spark, "", str(tmp_path / "out"), write_folder(tmp_path / "in", files)
    )
    expected = [
        (
            "a/COMPRAS_01.xlsx",
            1,
            "FC-1",
            date(2024, 2, 29),
            "(1) A",
            " x",
            -10.5,
            "Contado",
        ),
        ("a/COMPRAS_01.xlsx", 3, None, None, None, None, None, None),
        ("b/COMPRAS_02.xlsx", 1, None, date(2025, 1, 2), None, None, None, None),
        ("b/COMPRAS_02.xlsx", 2, None, None, None, None, None, None),
    ]
    assert_rows_equal(ledger_df, expected)
    file_errors = dict(
        read_parquet_columns(tmp_path / "out/file_faults", "file_path", "reason")
    )
    assert (
        file_errors.pop("b/COMPRAS_02.xlsx")
        == "the header lacks cpte., contacto, concepto, cond._pago"
    )
    assert list(file_errors) == ["b/COMPRAS_03.xlsx"]


def test_supplier_ingest_drops_unnamed_columns(spark, tmp_path):
    header = [
        "Unnamed: 0",
        "CPTE.",
        "FECHA",
        "DESCRIPCIÓN",
        "CANT.",
        "TOTAL",
        "OBS",
        None,
    ]
    rows = [
        ["x", "ND-1", 45351, " polvo", "2,5", "1.234,5"],
        ["x", *[None] * 6, "x"],
        [*[None] * 6, "a note"],
    ]
    files = {
        "PINTURA_1.xlsx": make_workbook(
            {"Portada": [["x"]], "FACTURAS ND NC ANUAL": [header, *rows]}
        ),
        "PINTURA_2.xlsx": make_workbook(
            {"FACTURAS ND NC ANUAL": [[*header[:5], "TOTAL "], *rows]}
        ),
        "PINTURA_3.xlsx": make_workbook({"Facturas": [header, *rows]}),
    }
    data_dir = write_tables(tmp_path / "in", workbook_files=make_file_table_rows(files))
    expected = [
        ("PINTURA_1.xlsx", 1, "ND-1", date(2024, 2, 29), " polvo", 2.5, 0),
        ("PINTURA_1.xlsx", 3, None, None, None, 0, 0),
    ]
    assert_rows_equal(
        ingest.ingest_supplier_workbooks(spark, data_dir, str(tmp_path / "out")),
        expected,
    )
    assert dict(
        read_parquet_columns(tmp_path / "out/file_faults", "file_path", "reason")
    ) == {
        "PINTURA_2.xlsx": "the header lacks TOTAL",
        "PINTURA_3.xlsx": "the sheet is missing or empty",
    }


def test_regional_csv_quarantines_unparseable_records(spark, tmp_path):
    records = [
        "\N{BYTE ORDER MARK}mes;articulo;descripcion;cod_cliente;cliente;m2;ingresos;cv_mod\r\n",
        'ene-25;007;"a;b\r\n3/4"" \\";12.0; Peña ;12,5;12.5;-1e2\r\n',
        '#;;"";nan;;;;\r\n',
        "\r\n",
        '#;;;;;;;""\n',
        '#;;3/4" x 2"";;;;;\n',
        "x;1;d;S/C;c;1;1;1\n",
        "x;1;d; 7;c;1;1;1\n",
        "x;1;d;7;c;1.204,50;1;1\n",
        "x;1;d;7;c;1;1; \n",
        "x;1;d;7;c;1;1\n",
        "x;1;d;7;c;1;1;1;",
    ]
    content = "".join(records).encode()
    files = {
        "d/production.csv": content,
        "d/production.csv.bak": content,
        "e/production.csv": b"",
    }
    result_df = ingest.scan_regional_csv(
        spark, "", str(tmp_path / "out"), write_folder(tmp_path / "in", files)
    )
    blank_row = ("d/production.csv", "#", *[None] * 7)
    quoted_row = (
        "d/production.csv",
        "ene-25",
        "007",
        'a;b\r\n3/4" \\',
        12,
        " Peña ",
        12.5,
        12.5,
        -100,
    )
    assert_rows_equal(
        result_df,
        [
            quoted_row,
            blank_row,
            blank_row,
            (*blank_row[:3], '3/4" x 2""', *blank_row[4:]),
        ],
    )
    reasons = (
        ["junk in customer_id"] * 2
        + ["junk in m2", "junk in labour"]
        + ["not 8 fields"] * 2
    )
    quarantined = read_parquet_columns(
        tmp_path / "out/quarantine/production", "file_path", "reason"
    )
    assert_rows_equal(quarantined, [("d/production.csv", reason) for reason in reasons])


def test_article_csv_scan_deduplicates_keys(spark, tmp_path):
    header = b"articulo,cod_cliente,m2_unidad,velocidad\r\n"
    files = {
        "a/articles.csv": b"\xef\xbb\xbf"
        + header
        + b'371,1,"0,5",x\r\n371.0,,,\r\n ,1,1,1\r\n9,1,0,5,2\r\n',
        "b/articles.csv": header + b'"000371",1,1,1\nm1,1,1,1\n8\n',
    }
    keys_df = ingest.scan_article_csv(
        spark, "", str(tmp_path / "out"), write_folder(tmp_path / "in", files)
    )
    assert_rows_equal(keys_df, [("000371", 3), ("0000m1", 1)])
    assert summary(tmp_path / "out")["counts"] == {
        "records/articles": 7,
        "quarantine/articles": 2,
        "result": 2,
    }


def test_regional_export_round_trips_arbitrary_text(spark, tmp_path):
    chars = [
        "",
        "a",
        " ",
        ";",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "ñ",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    texts = sorted(
        {"".join(combination) for combination in itertools.product(chars, repeat=3)}
        | {"x" * 100_000}
    )
    rows = [
        {"row_id": n, "description": text, "m2": Decimal("1234.565")}
        for n, text in enumerate(texts)
    ]
    output_dir = tmp_path / "out"
    write_regional_csv(
        spark,
        write_tables(tmp_path / "earlier", production_rows=[{"row_id": -1}]),
        str(output_dir),
    )
    exported_df = write_regional_csv(
        spark, write_tables(tmp_path / "in", production_rows=rows), str(output_dir)
    )
    expected = [(n, text or None, "1234,56", None) for n, text in enumerate(texts)]
    assert_rows_equal(
        exported_df.select("row_id", "description", "m2", "labour"), expected
    )
    assert {
        int(r["row_id"]): r["description"]
        for r in read_exported_records(output_dir, ";")
    } == dict(enumerate(texts))


def test_large_regional_export_is_split_into_files_for_parallel_reads(
    spark, tmp_path, monkeypatch
):
    template_df = make_df(
        spark, "production_rows", [{"description": "two\nlines"}]
    ).drop("row_id")
    production_df = (
        spark.range(200_001, numPartitions=1)
        .toDF("row_id")
        .crossJoin(broadcast(template_df))
    )
    production_df.write.parquet(str(tmp_path / "in/production_rows.parquet"))
    monkeypatch.setattr(
        "marginloom.jobs.exports.use_all_cores", lambda df, **_: df.coalesce(1)
    )
    exported_df = write_regional_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    counts_df = exported_df.groupBy("description").agg(
        count("*"), count_distinct("row_id")
    )
    assert_rows_equal(counts_df, [("two\nlines", 200_001, 200_001)])
    file_contents = [
        file.read_text() for file in sorted(tmp_path.glob("out/export/*.csv"))
    ]
    assert [text.count("two\nlines") for text in file_contents] == [200_000, 1]
    assert all(text.startswith("row_id;") for text in file_contents)
