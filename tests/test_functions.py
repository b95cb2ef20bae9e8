from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.functions import convert, dates, text


def evaluate(spark, function, values, sql_type="string"):
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(value).cast(sql_type) for value in values)))
    )
    return [result for (result,) in df.select(function(F.col("col"))).collect()]


def test_missing_middle_name_leaves_two_spaces(spark):
    names_df = spark.sql(
        "SELECT * FROM VALUES ('Ada', NULL, 'Lund'), (NULL, NULL, NULL), ('A', 'B', 'C') AS t(a, b, c)"
    )
    assert [
        name
        for (name,) in names_df.select(text.concat_name_parts("a", "b", "c")).collect()
    ] == ["Ada  Lund", "  ", "A B C"]


@pytest.mark.parametrize("encoding", ["cp1252", "cp1251", "cp437", "latin-1"])
def test_decode_text_matches_python_for_every_byte(spark, encoding):
    data = bytes(range(256))
    decoded = evaluate(
        spark, lambda column: text.decode_text(column, encoding), [data], "binary"
    )
    assert decoded == [data.decode(encoding, "replace")]


def test_decode_text_rejects_multi_byte_encodings(spark):
    with pytest.raises(ValueError, match="single-byte"):
        text.decode_text(F.col("data"), "shift_jis")


def test_match_form_keeps_only_unaccented_letters_and_digits(spark):
    values = [" D'Émile-2 ", "E\u0301mile", "李", " - ", None]
    assert evaluate(spark, text.match_form, values) == [
        "demile2",
        "emile",
        "李",
        None,
        None,
    ]


@pytest.mark.parametrize(
    "sql_type, cases",
    [
        (
            "int",
            {
                " -7\n": -7,
                "+007": 7,
                "2147483648": None,
                "1.0": None,
                "": None,
                "٣": None,
            },
        ),
        (
            "decimal(4,2)",
            {
                "-1.005": Decimal("-1.01"),
                ".5": Decimal("0.5"),
                "99.995": None,
                "1e1": None,
                ".": None,
            },
        ),
        ("double", {"1.5": 1.5, "NaN": None, "Infinity": None}),
        (
            "date",
            {
                "2020-02-29": date(2020, 2, 29),
                "2021-02-29": None,
                "2020-2-9": None,
                "2020-02-29\n": None,
            },
        ),
        ("char(3)", {"a": "a  ", "😀😀😀😀": "😀😀😀", "": "   ", None: None}),
        ("varchar(3)", {"a": "a", "abcd": "abc"}),
    ],
)
def test_try_convert_enforces_target_type_format(spark, sql_type, cases):
    assert evaluate(
        spark, lambda column: convert.try_convert(column, sql_type), cases
    ) == list(cases.values())


def test_strict_conversion_fails_on_invalid_text_but_not_on_null(spark):
    assert evaluate(
        spark, lambda column: convert.convert(column, "int"), ["12 ", None]
    ) == [12, None]
    with pytest.raises(Exception, match="Not a valid int: twelve"):
        evaluate(spark, lambda column: convert.convert(column, "int"), ["twelve"])


def test_parses_day_first_timestamps(spark):
    values = [
        "02/01/2014 23:59",
        "31/02/2014 00:00",
        "02/01/2014 24:00",
        "2/1/2014 00:00",
        "02/01/2014",
    ]
    timestamps = evaluate(
        spark,
        lambda column: convert.try_parse_day_first_timestamp(column).cast("string"),
        values,
    )
    assert timestamps == ["2014-01-02 23:59:00", None, None, None, None]


def test_elapsed_time_ignores_daylight_saving(spark, settings):
    with settings({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        elapsed_seconds = dates.seconds_between(
            dates.start_of_day(date(2020, 3, 8)), dates.start_of_day(date(2020, 3, 9))
        )
        assert spark.range(1).select(elapsed_seconds).first()[0] == 86_400
