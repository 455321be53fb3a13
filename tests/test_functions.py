from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from siteroll.functions import bands, contacts, dates, identifiers, names, numbers, text
from siteroll.period import RunMonth


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression produces the expected outputs.

    ``cases`` maps each input (a scalar, or a tuple for multiple columns) to its expected output.
    """

    def assert_cases(column_fn, cases: dict, input_types: str = "string") -> None:
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        df = spark.createDataFrame(inputs, schema)
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (value for (value,) in results), strict=True)) == cases

    return assert_cases


def test_title_case_treats_non_letters_as_word_boundaries(check):
    cases = {
        "BOA VISTA DO TUPIM": "Boa Vista Do Tupim",
        "NÃO INFORMADO": "Não Informado",
        "DIAS D'AVILA": "Dias D'Avila",
        "XIQUE-XIQUE": "Xique-Xique",
        "3A ZONA_SUL": "3A Zona_Sul",
        "  ativa ": "  Ativa ",
        "": "",
        None: None,
    }
    check(text.title_case, cases)
    check(lambda value: text.title_case(value, ["XIQUE-XIQUE", "NÃO INFORMADO"]), cases)


def test_title_case_matches_python_on_latin_text(check):
    rng = Random(1)
    samples = [
        "".join(rng.choices("aZçÃé  -'3_$\\\n\t.★\u0301", k=12)) for _ in range(500)
    ]
    check(text.title_case, {sample: sample.title() for sample in samples})


def test_decode_flag_maps_codes_to_labels(check):
    check(text.decode_flag, {"S": "Sim", "N": "Não", "s": "s", "": "", None: None})


def test_split_codes_trims_and_deduplicates(check):
    check(text.split_codes, {" 1, 2 ,,1,a b, ": ["1", "2", "a b"], "": [], None: None})


def test_parse_integer_accepts_only_ascii_digits_with_optional_sign(check):
    valid_cases = {"01": 1, " 01": 1, "+7 ": 7, "-3": -3, "0" * 30 + "5": 5}
    invalid_inputs = ["", "1.0", "1\n", "\t1", "1 2", "١", "2147483648", None]
    check(numbers.parse_integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_amounts_are_truncated_toward_zero(check):
    valid_cases = {
        "10000.99": 10000,
        "-30.90": -30,
        " 45000 ": 45000,
        "1.5e5": 150000,
        ".9": 0,
    }
    invalid_inputs = [
        "2500,75",
        "NaN",
        "inf",
        "1e400",
        "1d",
        "0x1p3",
        str(2**63),
        "-1e19",
        "",
        None,
    ]
    check(numbers.whole_amount, valid_cases | dict.fromkeys(invalid_inputs))
    check(numbers.whole_amount, {1.5e10: 15_000_000_000, 9.9: 9}, "double")


def test_capital_bands_include_their_upper_bound(check):
    cases = {"-5": 1, "0": 1, "NaN": 13, None: 13}
    for rank, (bound, _) in enumerate(bands.CAPITAL_BANDS[:-1], start=1):
        cases |= {str(bound): rank, f"{bound}.99": rank, str(bound + 1): rank + 1}
    check(lambda value: bands.capital_rank(numbers.whole_amount(value)), cases)
    labels = {1: "Até R$10 mil", 12: "Acima de R$10 bi", 13: "Não informado"}
    check(bands.capital_label, labels, "int")


def test_supports_custom_capital_bands(check):
    custom_bands = [(5, "small"), (None, "large")]
    cases = {5: "small", 6: "large", None: "Não informado"}
    check(
        lambda amount: bands.capital_label(
            bands.capital_rank(amount, custom_bands), custom_bands
        ),
        cases,
        "bigint",
    )


def test_sole_proprietors_are_inferred_from_digits_in_name(check):
    # The names and tax IDs are synthetic.
    matching_names = [
        "ANA TESTE 00000000191",
        "12.345.678 ANA",
        "POSTO 100 200",
        "BAR１２３ ４５６",
        "BAR123\r456",
    ]
    non_matching_names = [
        "LOJA 123456 LTDA",
        "123.456",
        "BAR123\n456",
        "BA\n123 456",
        "😀😀123 456",
        None,
    ]
    check(
        bands.mei_guess,
        dict.fromkeys(matching_names, "Sim") | dict.fromkeys(non_matching_names, "Não"),
    )


def test_sole_proprietorship_takes_precedence_over_size_class(check):
    cases = {
        ("Sim", "Demais"): "00 (MEI)",
        ("Sim", None): "00 (MEI)",
        ("Não", "MICRO EMPRESA"): "01 a 09 (Micro Empresa)",
        ("Não", "Pequeno Porte"): "10 a 49 (Pequeno porte)",
        ("Não", "demais"): "acima de 50 (Demais)",
        ("Não", "DEMAIS "): None,
    }
    check(bands.employee_range, cases, "string string")


def test_best_headcount_prefers_observed_count_even_if_zero(check):
    cases = {
        (0, "range"): "0",
        (12, None): "12",
        (None, "range"): "range",
        (None, None): None,
    }
    check(bands.best_headcount, cases, "bigint string")


def test_parse_date_accepts_only_dashed_and_compact_iso_formats(check):
    valid_cases = {"2024-02-29": date(2024, 2, 29), "19991231": date(1999, 12, 31)}
    invalid_inputs = [
        "2023-02-29",
        "20241301",
        "00000000",
        "2024-8-15",
        "2024",
        " 20240815",
        "",
        None,
    ]
    check(dates.parse_date, valid_cases | dict.fromkeys(invalid_inputs))
    check(dates.parse_date, {date(2024, 8, 15): date(2024, 8, 15)}, "date")
    check(dates.format_day, {date(2024, 8, 15): "15-08-2024"}, "date")


@pytest.mark.parametrize(
    ("run_date", "label", "window"),
    [
        (date(2024, 10, 1), "October-2024", (date(2024, 8, 15), date(2024, 9, 15))),
        (date(2024, 10, 31), "October-2024", (date(2024, 8, 15), date(2024, 9, 15))),
        (date(2025, 1, 31), "January-2025", (date(2024, 11, 15), date(2024, 12, 15))),
        (date(2025, 2, 1), "February-2025", (date(2024, 12, 15), date(2025, 1, 15))),
    ],
)
def test_run_month_determines_label_and_opening_window(run_date, label, window):
    month = RunMonth.of(run_date)
    assert (month.label, month.opening_window) == (label, window)


def test_opening_date_maps_to_run_months_whose_window_contains_it(check):
    months = [RunMonth(2023, 10).shifted(offset) for offset in range(10)]
    days = [date(2023, 11, 1) + timedelta(offset) for offset in range(130)]
    cases = {
        day: [
            m.first_day
            for m in months
            if m.opening_window[0] <= day <= m.opening_window[1]
        ]
        for day in days
    }
    check(dates.run_months, cases, "date")


def test_validates_cnpj_check_digits(check):
    # The IDs are synthetic.
    invalid_ids = [
        "11222333000182",
        "11222333000171",
        "1122233300018",
        "11222333000181\n",
        "x" * 14,
    ]
    cases = {
        "11222333000181": True,
        "0" * 14: True,
        **dict.fromkeys(invalid_ids, False),
    }
    check(identifiers.is_valid_cnpj, cases)


def test_only_short_ids_are_padded(check):
    check(
        identifiers.restore_zeros,
        {"191": "00000000000191", "1" * 15: "1" * 15, None: None},
    )


def test_invalid_contacts_become_null(check):
    invalid_emails = ["a b@x", "a@b@c", "@x", "a@", None]
    check(
        contacts.usable_email,
        {" A@X.Example ": "a@x.example", **dict.fromkeys(invalid_emails)},
    )
    phone_cases = {
        ("(71)", "3333-4444"): "7133334444",
        ("71", "00000000"): None,
        ("7", "33334444"): None,
    }
    check(contacts.usable_phone, phone_cases, "string string")


def test_name_variants_normalize_to_same_key(check):
    # The names are synthetic.
    variants = [
        "Thaís de Souza Mello",
        " TAIS  SOUSA MELO ",
        "Tai\u0301s da Sousa-Melo.",
    ]
    check(names.name_key, {**dict.fromkeys(variants, "TAIS SOUSA MELO"), " - ": None})
    check(
        names.with_middle_initials, {"ANA RITA LIMA REIS": "ANA R L REIS", "ANA": "ANA"}
    )
    check(
        names.without_middle_names,
        {"ANA RITA LIMA REIS": "ANA REIS", "ANA REIS": "ANA REIS"},
    )
