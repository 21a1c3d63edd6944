"""Tests for row-level SQL expressions. All keys and malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from firmbook.functions import cases, dates, keys, numbers, text
from firmbook.session import configured
from tests.support import evaluate, make_df

EXAMPLES = {
    text.squeeze: {
        None: None,
        "": "",
        " a  b ": "a b",
        " São\t\r\n João 　": "São João",
        "a\x85b ": "a b",
        "zero​width \x1f 🙂": "zero​width \x1f 🙂",
    },
    text.has_content: {None: None, "": False, "  \n": False, " x": True},
    text.upper_clean: {None: None, "  ação ": "AÇÃO", "\ta  b": "\tA  B"},
    text.fold: {"  João d'Ávila-Neto. ": "JOAO D AVILA NETO", "--": ""},
    text.split_codes: {
        None: [],
        "": [],
        " ": [""],
        "1, 2\t,,3 4,": ["1", "2", "", "3 4", ""],
    },
    numbers.integer_code: {
        " 007 ": 7,
        "2147483647": 2147483647,
        "0" * 30 + "1": 1,
        **dict.fromkeys(
            [None, "", "2147483648", "-1", "+1", "1.0", "1\n", "\t1", "١٢"]
        ),
    },
    numbers.amount: {
        None: Decimal(0),
        "": Decimal(0),
        "1000,00": Decimal(1000),
        " -0012.5 ": Decimal("-12.5"),
        "1000,005": Decimal("1000.01"),
        ",5": Decimal("0.5"),
        "9999999999999999,99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            [" ", "1.000,00", "N/D", "1e3", ",", "9999999999999999,995", "9" * 50]
        ),
    },
    dates.parse_date: {
        "20240229": date(2024, 2, 29),
        **dict.fromkeys([None, "0", "00000000", "00000101"]),
        **dict.fromkeys(["20230229", "2024-02-29", "20240229\n"]),
    },
    dates.iso_date_text: {
        None: "",
        "20231399": "2023-13-99",
        "0": "0",
        " 20230101": "20230101",
    },
    keys.is_company_key: {
        "00000001": True,
        "1234567": False,
        "12345678\n": False,
        None: None,
    },
    keys.only_digits: {None: "", "a1.2/٣4": "124"},
    keys.typed_key: {
        "11.222.333/0001-81": "11222333000181",
        "1122233300018": None,
        None: None,
    },
    keys.mask_key: {
        "": "",
        "12": "12",
        "12345": "12.345",
        "123456789": "12.345.678/9",
        "1122233300018199": "11.222.333/0001-81",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_expression_returns_expected_values(spark, function, ansi):
    examples = EXAMPLES[function]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(examples, evaluate(spark, function("x"), examples))) == examples


def test_key_check_digits_and_validation_status(spark):
    expected = {
        "11222333000181": ("81", "valid"),
        "11222333000182": ("81", "wrong_check"),
        "00000000000000": ("00", "repeated"),
        "1122233300018": (None, "bad_length"),
        "": (None, "bad_length"),
    }
    validation_expr = (
        f"struct({keys.expected_check_digits('x')}, {keys.key_validation_status('x')})"
    )
    assert evaluate(spark, validation_expr, expected) == list(expected.values())


def test_cp1252_is_decoded_for_every_defined_byte(spark):
    content = bytes(
        byte for byte in range(256) if bytes([byte]).decode("cp1252", "ignore")
    )
    decode_expr = text.latin1_to_cp1252(text.decode_latin1("content"))
    df = make_df(spark, "content binary", (content,))
    assert df.selectExpr(decode_expr).first()[0] == content.decode("cp1252")


def test_literal_escapes_quotes_and_backslashes(spark):
    assert evaluate(spark, cases.literal("it's \\n"), [""]) == ["it's \\n"]


def test_case_expressions_return_default_for_unmatched_and_null_values(spark):
    assert evaluate(spark, cases.decode("x", {"1": "a"}, "z"), ["1", "01", None]) == [
        "a",
        "z",
        "z",
    ]
    tier_expr = cases.tier("int(x)", {10: "mid", 20: "high"}, "low")
    assert evaluate(spark, tier_expr, ["9", "10", "20", None]) == [
        "low",
        "mid",
        "high",
        "low",
    ]
