"""Test scalar parsing functions on edge cases. All malformed values are synthetic."""

import re
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, upper

from marginloom.functions import dates, keys, numbers, text
from marginloom.plans.supplier import CATEGORY_KEYWORDS
from tests.tables import make_df


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(
                zip(
                    cases,
                    (row[0] for row in df.select(column_fn(col("value"))).collect()),
                )
            )
            == cases
        )

    return assert_cases


def test_strip_removes_only_unicode_whitespace(check):
    cases = {
        "\t a b\xa0\u3000": "a b",
        "\u2028\n": "",
        "\u200ba\x1f": "\u200ba\x1f",
        None: None,
    }
    check(text.strip, cases)
    check(
        text.is_blank,
        {value: not stripped for value, stripped in cases.items()}
        | {text.WHITE_SPACE: True},
    )


def test_normalize_header_preserves_dots_and_accents(check):
    check(
        text.normalize_header,
        {" Cond. Pago\t": "cond._pago", "DESCRIPCIÓN": "descripción", "a  b": "a__b"},
    )


def test_glob_pattern_matches_entire_basename(check):
    cases = {
        "a/ER_01-2025_SUPERFICIE.XLSX": True,
        "ER_-_SUPERFICIE.XLS": True,
        "a/~$ER_01-2025_SUPERFICIE.XLSX": False,
        "er_01-2025_superficie.xlsx": False,
        "ER_01-2025_SUPERFICIE_XLS": False,
        "ER_a/01-2025_SUPERFICIE.XLS": False,
    }
    check(lambda path: text.basename_matches(path, "ER_*-*_SUPERFICIE.XLS*"), cases)


def test_classify_by_keywords_uses_first_matching_rule(check):
    cases = {
        "deflector chemisa": "chemicals",
        "Equipo de pintura": "equipment",
        "ROD  HOLDER": "paint",
        None: "paint",
    }
    check(
        lambda value: text.classify_by_keywords(
            upper(value), CATEGORY_KEYWORDS, "paint"
        ),
        cases,
    )


def test_parse_number_handles_valid_boundary_and_invalid_values(check):
    valid = {
        "12.5": "12.5",
        "\xa0-3 ": "-3",
        "+.5": "0.5",
        "5.": "5",
        "1.25E+5": "125000",
        "0.00005": "0.0001",
    }
    boundary = {
        "-0.00005": "-0.0001",
        "1e-999999999": "0",
        "0e99": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid = [
        "12,5",
        "nan",
        "Infinity",
        "12d",
        "1e",
        ".",
        "",
        "１２",
        "1 2",
        "1\x00",
        "1e14",
        "99999999999999.99995",
        None,
    ]
    check(
        numbers.parse_number,
        {k: Decimal(v) for k, v in (valid | boundary).items()} | dict.fromkeys(invalid),
    )


def test_thousands_separator_requires_grouped_number_parser(check):
    check(
        numbers.parse_decimal_comma,
        {"12,5": Decimal("12.5"), "12.5": Decimal("12.5"), "1.234,56": None},
    )
    check(
        numbers.parse_grouped_number,
        {" -1.234,56": Decimal("-1234.56"), "12,5": None, "1.23,4": None},
    )


def test_format_decimal_comma_rounds_half_to_even_without_negative_zero(check):
    cases = {
        "1234.565": "1234,56",
        "1234.575": "1234,58",
        "-0.004": "0,00",
        "12345678901234": "12345678901234,00",
    }
    check(numbers.format_decimal_comma, {**cases, None: None}, "decimal(18,4)")


def test_safe_divide_returns_null_unless_denominator_is_positive(check):
    check(
        lambda area: numbers.safe_divide(lit(6), area),
        {4: 1.5, 0: None, -4: None, None: None},
        "int",
    )


def test_deviation_pct_is_zero_when_expected_is_zero(check):
    check(
        lambda expected: numbers.deviation_pct(lit(90.0), expected),
        {100: -10, 0: 0, None: None},
        "double",
    )
    check(
        lambda actual: numbers.deviation_pct(actual, lit(0.0)), {None: None}, "double"
    )


def test_date_parsers_accept_only_valid_dates(check):
    leap_day = date(2024, 2, 29)
    invalid = [
        "2025-02-29",
        "0000-01-01",
        "2024-2-29",
        "29/02/24",
        "x2024-02-29",
        "",
        None,
    ]
    check(
        dates.parse_date,
        {" 2024-02-29\t": leap_day, "2024-02-29 10:00": leap_day}
        | dict.fromkeys(invalid),
    )
    serials = {
        "45351": leap_day,
        "45351.75": leap_day,
        "2024-02-29": leap_day,
        "1": date(1899, 12, 31),
    }
    check(
        dates.parse_sheet_date,
        serials | dict.fromkeys(["0.5", "100000", "99999999999", "-3"]),
    )


def test_parse_month_label_matches_python_reference(check):
    def reference_parse(label):
        label = label.strip().lower()
        if match := re.fullmatch(r"([0-9]{4})-([0-9]{2})", label):
            year, month = map(int, match.groups())
        elif match := re.fullmatch(r"([0-9]{2})-([0-9]{4})", label):
            month, year = map(int, match.groups())
        elif label[:3] in dates.SPANISH_MONTHS:
            month = dates.SPANISH_MONTHS.index(label[:3]) + 1
            suffix = re.search(r"-([0-9]{4}|[0-9]{2})$", label)
            year = 1999 if not suffix else int(suffix[1]) + 2000 * (len(suffix[1]) == 2)
        else:
            return None
        return date(year, month, 1) if year and 1 <= month <= 12 else None

    parts = [
        "",
        "ene",
        "DIC",
        "Sep\ntiembre",
        "jan",
        "en",
        "mar-1",
        "1",
        "01",
        "12",
        "13",
        "00",
        "202",
        "0000",
        "0001",
    ]
    parts += ["2025", "1999", "20251", "２０２５", "2025-01"]
    labels = [
        "".join(label)
        for label in product(["", "\xa0"], parts, ["-", "", " "], parts, ["", "\t\n"])
    ]
    check(
        lambda label: dates.parse_month_label(label, 1999),
        {label: reference_parse(label) for label in labels} | {None: None},
    )


def test_period_from_file_name_uses_only_first_date_in_basename(check):
    cases = {
        "03-2020/ER_01-2025_02-2025.XLS": date(2025, 1, 1),
        "ER_22-2025_01-2025.XLS": None,
        "03-2020/ER_ENERO-25.XLS": None,
        "ER_01-0000.XLS": None,
    }
    check(dates.period_from_file_name, cases)


def test_normalizes_article_keys(check):
    cases = {
        "371": "000371",
        " 371.0\xa0": "000371",
        "1234567": "1234567",
        "ab1": "000ab1",
        "7.0.0": "0007.0",
    }
    zero_cases = {
        "0": "000000",
        "0.0 ": "000000",
        ".0": "000000",
        "0000000": "0000000",
        "0.00": "000.00",
    }
    cases |= zero_cases | {" ": None, None: None}
    check(keys.article_key, cases)
    check(keys.is_total_code, {code: key == "000000" for code, key in cases.items()})
    check(
        keys.numeric_article,
        {
            "371.9": "371",
            "-0.5": "0",
            "-7.9": "-7",
            "1e3": "1000",
            "TOTAL": "0",
            None: "0",
        },
    )


def test_normalizes_customer_and_supplier_keys(check):
    check(
        keys.drop_float_suffix,
        {"12.0": "12", "10.05": "10.05", "12.0\n": "12.0\n", None: None},
    )
    check(
        keys.customer_id_from_code,
        {" 012 ": 12, "9" * 18: 10**18 - 1, "9" * 19: None, "-1": None, "S/C": None},
    )
    check(keys.customer_name_key, {"Herrería  S.A. 2": "HERRERÍASA2", " .-": None})
    check(keys.supplier_code, {"(041) Dos": "041", " (41) Uno": None, "() x": None})
