"""Small tables of dirty data: nulls, duplicates, ties, malformed values, and a hot key with a third of the rows.

All data is synthetic, including the corrupted text.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.spreadsheets import (
    AREA_HEADER,
    STATEMENT_HEADER,
    grid_to_cells,
    make_workbook,
)
from tests.tables import write_tables

LABELS = [
    *(
        "ene-25",
        "2025-01",
        " ENERO\t",
        "02-2025",
        "mar-25",
        "2025-04 ",
        "Mayo-2025",
        "2025-08",
        "sep-25",
    ),
    *(
        "dic-24",
        "11-2024",
        "2024-01",
        "abr-24",
        "2023-12",
        "2025-13",
        "jan-25",
        "2025-1",
        "0000-01",
        "",
        None,
    ),
]
ARTICLES = [
    *(
        "371",
        "371.0",
        "000371",
        "\xa0372\t",
        "5",
        "6",
        "7",
        "8",
        "9",
        "1234567",
        "m1",
        "M1",
        "10.05",
        "7.0.0",
    ),
    *("0", "0.0", " 000000 ", "0000000", ".0", " ", "", None),
]
NAMES = ["Alfa SA", "ALFA S.A.", "alfa", " Beta", "Ñandú", "zeta", "😀", "Ａ", "", None]
TEXTS = ['3/4" ; x', "two\nlines", " padded ", "back\\slash", "#1", "", None]
AREAS = [1, 1, 1, 2.5, 10, 33.3333, 0.0001, 7.125, 0, -1, -2.5, None]
DATES = [
    *(
        "2025-01-05",
        "2025-01-31 10:00:00",
        " 2025-02-28\t",
        "2025-03-01",
        "2025-05-09",
        "2025-08-15",
        "2024-12-31",
    ),
    *(
        "2024-11-02",
        "2024-01-20",
        "2023-12-01",
        "2025-02-30",
        "0000-01-01",
        "14/03/24",
        "s/f",
        " ",
        "",
        None,
    ),
]
NUMBERS = [
    *(
        "12,5",
        "12.5",
        "100",
        "250,125",
        "7,005",
        "0,015",
        "-3,25",
        " 40 ",
        "+2",
        ".5",
        "5.",
        "1,25E+2",
        "0",
    ),
    *(
        "1.234,56",
        "-1.234.567,8",
        "$ 12",
        "nan",
        "12d",
        "１２",
        "1e99",
        "",
        "\xa0",
        None,
    ),
]
VOUCHERS = [
    "FC-1",
    "FC-2",
    "FC-3",
    "FC-4",
    "CC-1",
    "CC-2",
    "FCE-1",
    "FCX",
    "ND-1",
    "PA-1",
    "fc-1",
    " FC-1",
    None,
]
PRODUCTS = [
    "Polvo azul",
    " POLVO AZUL ",
    "polvo rojo",
    "deflector chemisa",
    "Rod Holder",
    "ROD  HOLDER",
    " ",
    None,
]
CONTACTS = [
    *(
        "(30002) PINTURAS",
        "EMPRENDIMIENTOS 30002",
        "(300021) OTRO",
        " (30002) X",
        "(41) Uno",
        "(41) UNO",
        "(041) Dos",
    ),
    *("(7) Tres", "libre 30002", "", None),
]
CODES = ["1", "1.0", "2", "3", "4", "01", " 1", "10.05", "S/C", None]
TIMESTAMPS = [
    datetime(2025, 7, 1) + timedelta(hours=hours)
    for hours in (-9000, -721, -720, -1, 0, 720, 721, 5000)
]


def _generate_sheets(rng: random.Random, num_rows: int) -> dict[str, list[list]]:
    def make_header(names: list[str]) -> list[str | None]:
        return [
            rng.choice([name] * 30 + [f" {name}\t"] * 8 + [name.lower(), None])
            for name in names
        ]

    area = [
        [
            *make_header(AREA_HEADER),
            rng.choice(["CLIENTE", " Unnamed: 5", "Nº Orden", " "]),
        ]
    ]
    area += [
        [rng.choice(pool) for pool in (ARTICLES, TEXTS, CODES, NAMES, NUMBERS, CODES)]
        for _ in range(num_rows)
    ]
    column_order = rng.sample(range(6), 6)
    statement = [
        [rng.choice(["Resultado"] * 8 + ["Ventas Malbec"])]
        for _ in range(rng.randrange(3))
    ]
    statement += [make_header(STATEMENT_HEADER), [None, "only a name"]]
    labels = [*CODES, "77", "MOD", " mod ", "MOD extra"]
    statement += [
        [rng.choice(pool) for pool in (labels, NAMES, NUMBERS, NUMBERS)]
        for _ in range(num_rows + 2)
    ]
    left_padding = [None] * rng.choice([0, 0, 0, 1])
    sheets = {
        "Otra": [["MOD", None, 9, 9]],
        "ESTADO_DE_RESULTADO": [left_padding + row for row in statement],
        "SUP_PINTADA": [[row[index] for index in column_order] for row in area],
    }
    return {
        name: grid
        for name, grid in sheets.items()
        if name == "Otra" or rng.random() < 0.93
    }


def write_dirty_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all tables except the CSV hand-offs and the legacy and article files, and return the data directory."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(pool: list) -> object:
        return pool[0] if rng.random() < 1 / 3 else choice(pool)

    customers = [*range(1, 12), -1, None]
    sources = [
        "a/ER_01-2025_SUPERFICIE.XLS",
        "b/ER_01-2025_SUPERFICIE.XLS",
        "ER_02-2025.XLS",
        "undated",
    ]
    production = [
        (
            *(
                skewed_choice(sources),
                skewed_choice(LABELS),
                skewed_choice(ARTICLES),
                choice(TEXTS),
                skewed_choice(customers),
                choice(NAMES),
            ),
            *(
                choice(AREAS),
                choice([1000, 1000, 250.505, 31.7, 0, -40, None]),
                choice([200, 200, 0, 90.015, None]),
            ),
            choice(TIMESTAMPS),
        )
        for _ in range(700)
    ]
    production += [
        ("c", "jun-25", "1", None, c, None, m2, 10, 5, TIMESTAMPS[0])
        for c, m2 in ((1, 3), (2, -3))
    ]
    production += [
        ("c", "jul-25", "1", None, c, None, m2, 10, 5, TIMESTAMPS[0])
        for c, m2 in ((1, 3), (None, -4))
    ]
    production += [
        ("c", "oct-25", "1", None, 1, None, 1, 10, None, TIMESTAMPS[0]),
        *production[:30],
    ]
    article_entries = [
        (
            skewed_choice(ARTICLES[:5] + ARTICLES[9:]),
            choice(TEXTS),
            choice([1, 1, 2, None]),
            *speed,
            choice(TIMESTAMPS),
        )
        for speed in rng.choices(
            [(0.5, 2), (0.5, 2), (1.25, 3), (0.5, 0), (None, None)], k=90
        )
    ]
    supplier_rows = [
        (
            skewed_choice(VOUCHERS),
            choice(DATES),
            skewed_choice(PRODUCTS),
            choice(NUMBERS),
            choice(NUMBERS),
            "s",
            choice(TIMESTAMPS),
        )
        for _ in range(500)
    ]
    supplier_rows += [
        ("FC-9", "2025-10-01", None, "1", "10,05", "s", TIMESTAMPS[0]),
        ("FC-8", *supplier_rows[0][1:]),
    ]
    purchases = [
        (
            skewed_choice(VOUCHERS),
            skewed_choice(DATES),
            choice([-10, -10, -7.5, 0, None]),
            choice(CONTACTS),
            skewed_choice(TEXTS),
            "p",
            timestamp,
        )
        for timestamp in rng.choices(TIMESTAMPS, k=600)
    ]
    purchases += [
        (doc_no, None, -10, CONTACTS[0], None, "p", TIMESTAMPS[0])
        for doc_no in ("FC-9", "FC-7")
    ]
    filenames = ["ER_01-2025_SUPERFICIE.XLS"] * 6 + [
        "ER_22-2022_SUPERFICIE.XLSX",
        "ER_-_SUPERFICIE.XLS",
        "er_10-2022.xls",
    ]
    workbooks = {
        f"desk {n}/11-2021/{choice(filenames)}": _generate_sheets(
            rng, 120 if n < 2 else rng.randrange(9)
        )
        for n in range(40)
    }
    files = [
        (path, choice(TIMESTAMPS), make_workbook(sheets))
        for path, sheets in workbooks.items()
    ]
    files += [
        (
            f"{n}/ER_01-2026_SUPERFICIE.XLSX",
            choice(TIMESTAMPS),
            choice([files[5][2], b"", b"PK"]),
        )
        for n in range(20)
    ]
    periods = [
        date(2025, 1, 1),
        date(2025, 2, 1),
        date(2025, 2, 15),
        date(2020, 1, 1),
        None,
    ]
    metrics = ["revenue", "m2", "variable_cost", "margin", "customers", "REVENUE", None]
    totals = [
        ("cc", skewed_choice(periods), choice(metrics), choice([500, 120.5, None]))
        for _ in range(60)
    ]
    labels = [
        (choice(PRODUCTS), choice(["paint", "chemicals", "other", None]))
        for _ in range(8)
    ]
    issue_dates = [date(2025, 1, 5), date(2025, 1, 31), date(2024, 6, 1), None]
    quantities = [3, 40, 0.5, 0, -2.25, -30, None]
    issues = [
        (
            skewed_choice(issue_dates),
            skewed_choice([*PRODUCTS, "new"]),
            choice(ARTICLES),
            choice(quantities),
            choice(TIMESTAMPS),
        )
        for _ in range(400)
    ]
    return write_tables(
        data_dir,
        material_issues=[
            (issue_id, *issue)
            for issue_id, issue in zip(rng.sample(range(999), len(issues)), issues)
        ],
        production_rows=[
            (row_id, *row)
            for row_id, row in zip(rng.sample(range(9999), len(production)), production)
        ],
        article_sheet=[
            (entry_id, *row)
            for entry_id, row in zip(
                rng.sample(range(999), len(article_entries)), article_entries
            )
        ],
        supplier_ledger=supplier_rows + supplier_rows[:20],
        purchase_ledger=purchases + purchases[:20],
        sheet_cells=[
            cell
            for path, sheets in workbooks.items()
            for cell in grid_to_cells(path, sheets)
        ],
        workbook_files=files,
        control_totals=[
            *totals,
            ("cc", date(2025, 3, 1), "revenue", 0),
            ("cc", date(2020, 2, 1), "m2", 0),
        ],
        product_labels=labels,
    )
