"""Test file imports and quarantine handling, and compare XML and JSON parsing with Python's parsers.

All file contents are synthetic, and the malformed inputs are intentional.
"""

import json
import re
from collections import defaultdict
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge import Source
from starforge.functions import xml_text
from starforge.operators import documents
from starforge.operators.constraints import ConstraintError
from starforge.operators.documents import Field
from starforge.plans import sql
from starforge.plans.imports import people, promotions, surveys
from starforge.plans.reports.sales import sales_by_survey_segment
from starforge.plans.sensors import ingest, strict
from starforge.plans.sensors.readings import ANALYSIS_PRECISION
from starforge.sources.files import read_lines
from tests.builders import collect_sorted_rows, write_files
from tests.comparison import run_duckdb_query


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    lines = [f"{line_no} €" * (line_no % 4) for line_no in range(1, 400)]
    folder = write_files(tmp_path, {"big one.txt": "\r\n".join(lines).encode("cp1252")})
    with settings(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    ):
        lines_df = read_lines(spark, folder)
        assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
            enumerate(lines, start=1)
        )
        plan = lines_df._jdf.queryExecution().executedPlan().toString()
    assert "line_text" not in plan[plan.index("Exchange") :]


def test_sensor_ingest_loads_files_once_and_quarantines_invalid_lines(
    tmp_path, warehouse
):
    log = "7 ;2020-01-06 ;08:35:18 ;65,24 ;54,74 ;1.009,00 ;68,4° \r\nshort;line\r\nLogger€;Day;;;;;\r\n"
    folder = write_files(tmp_path / "logs", {"a.txt": log.encode("cp1252")})
    assert collect_sorted_rows(
        ingest.ingest_logs(folder, warehouse), "reading_time", "co2"
    ) == [("08:35:18 ", None)]
    assert collect_sorted_rows(
        ingest.ingest_logs(folder, warehouse, ANALYSIS_PRECISION), "co2", "dew_point"
    ) == [(1009, None)]
    assert collect_sorted_rows(warehouse.read(ingest.SENSOR_RAW), "raw_dew_point") == [
        ("",),
        ("68,4° ",),
    ]
    rejected = collect_sorted_rows(
        warehouse.read(ingest.QUARANTINE_SENSOR), "line_no", "line_text", "reason"
    )
    assert rejected == [
        (2, "short;line", "line"),
        (3, "Logger€;Day;;;;;", "device_number"),
    ]


def test_promotion_name_import_supports_custom_encoding_and_skip_header(
    tmp_path, warehouse
):
    folder = write_files(
        tmp_path / "names",
        {"a.csv": f"Name\r\n{'я' * 51}\r\nЯрмарка\r\n".encode("cp1251")},
    )
    names_df = promotions.import_promotion_names(
        folder, warehouse, "cp1251", skip_header=True
    )
    assert collect_sorted_rows(names_df, "line_no", "promotion_name") == [
        (3, "Ярмарка")
    ]
    assert collect_sorted_rows(
        warehouse.read(promotions.QUARANTINE_NAMES), "line_no", "reason"
    ) == [(2, "too_long")]


def test_promotion_import_quarantines_invalid_lines_and_product_ids(
    tmp_path, warehouse
):
    day = "01/02/2014 00:00"
    next_day = "02/02/2014 00:00"
    lines = ["header", f'B,"2,x",{day},{day}', f"A,1,{day},{next_day}"]
    lines += [f"C,1,{next_day},{day}", f"D,1,,{day}", f",1,{day},{day}", '"E']
    folder = write_files(
        tmp_path / "promotions", {"a.csv": "\r\n".join(lines).encode()}
    )
    bridge_df = promotions.import_promotions(folder, warehouse)
    assert collect_sorted_rows(
        bridge_df, "promotion_key", "promotion_name", "product_id"
    ) == [(1, "A", 1), (2, "B", 2)]
    assert collect_sorted_rows(
        warehouse.read(promotions.QUARANTINE_PROMOTIONS),
        "line_no",
        "reason",
        "raw_text",
    ) == [
        (2, "not_a_product_id", "x"),
        (4, "ends_before_start", lines[3]),
        (5, "unreal_date", lines[4]),
        (6, "empty_name", lines[5]),
        (7, "not_four_csv_fields", lines[6]),
    ]


def test_people_import_loads_each_file_once(tmp_path, warehouse):
    files = {
        "a.json": '\ufeff[\r\n {"Name": "Åsa"}\r\n]'.encode(),
        "b+ c.json": b"[{} {}]",
        "empty.json": b"",
    }
    folder = write_files(tmp_path / "people", files)
    with pytest.raises(ConstraintError, match=r"valid_files \(2\)"):
        people.import_people(folder, warehouse, strict=True)
    assert warehouse.current().tables == []

    people.import_people(folder, warehouse)
    write_files(
        tmp_path / "people",
        {"d.json": b'[{"Money_In_Bank": 5}]', "e.json": b'[{"Name": 5}]'},
    )
    people_df = people.import_people(folder, warehouse)
    assert collect_sorted_rows(people_df, "person_name", "money_in_bank") == [
        (None, 5.0),
        ("Åsa".ljust(15), 0.0),
    ]
    assert collect_sorted_rows(
        warehouse.read(people.QUARANTINE_PEOPLE), "file_name", "file_text", "reason"
    ) == [
        ("b+ c.json", "[{} {}]", "invalid_json"),
        ("e.json", '[{"Name": 5}]', "wrong_value"),
        ("empty.json", "", "invalid_json"),
    ]


def test_root_key_and_fields_are_configurable(tmp_path, warehouse):
    files = {
        "a.json": b'{"our staff": [{"Id": 1, "Id": 1}, {}]}',
        "b.json": b'{"persons": [{}]}',
    }
    folder = write_files(tmp_path / "staff", files)
    employees_df = people.import_employees(
        folder, warehouse, "our staff", [Field("number", "Id", "int")]
    )
    assert collect_sorted_rows(employees_df, "element_no", "number") == [
        (1, 1),
        (2, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(people.QUARANTINE_EMPLOYEES), "file_name", "reason"
    ) == [("b.json", "no_array")]


def test_staged_file_validation_matches_strict_json_parser(spark):
    texts = [
        *(
            "[1,]",
            "[NaN]",
            "[01]",
            "[1.]",
            "['a']",
            "{a: 1}",
            '["a\tb"]',
            '["\\x"]',
            "[1] // note",
            "\ufeff\ufeff1",
        ),
        *("1,2", "1],[2", "[1]]", "1, 2]", "[1][2]", "[[1]", " ", "tru"),
        *(
            ' \r\n{"a": 1, "a": [2]} ',
            "{}",
            "[[], null]",
            "-0.0e+5",
            "[1e999, 1" + "0" * 60 + "]",
            '"[1]"',
            "false",
        ),
    ]

    def classify_json(text):
        try:
            value = json.loads(text.removeprefix("\ufeff"), parse_constant=int)
        except ValueError:
            return "invalid"
        return {list: "array", dict: "object"}.get(type(value), "scalar")

    rows = [(file_id, "a.json", text) for file_id, text in enumerate(texts)]
    files_df = spark.createDataFrame(rows, ["file_id", "file_name", "file_text"])
    summary_df = people.describe_files(people.stage_files(spark, files_df, "delivered"))
    assert collect_sorted_rows(summary_df, "file_id", "shape") == list(
        enumerate(map(classify_json, texts))
    )
    assert collect_sorted_rows(
        spark.sql("SELECT file_id, file_text FROM delivered")
    ) == list(enumerate(texts))


def test_corrected_file_loads_and_malformed_file_fails_every_strict_run(
    tmp_path, warehouse
):
    folder = write_files(tmp_path / "people", {"a.json": b"[{} {}]", "b.json": b"["})
    people.import_people(folder, warehouse)
    with pytest.raises(ConstraintError, match=r"valid_files \(2\)"):
        people.import_people(folder, warehouse, strict=True)
    write_files(tmp_path / "people", {"a.json": b"[{}, {}]"})
    assert people.import_people(folder, warehouse).count() == 2
    assert collect_sorted_rows(
        warehouse.read(people.QUARANTINE_PEOPLE), "file_name"
    ) == [("b.json",)]


def test_files_exceeding_parser_limits_load_only_when_valid(spark, tmp_path, warehouse):
    valid = [
        f'"{"x" * 21_000_000}"',
        "[" * 1_000 + "]" * 1_000,
        "9" * 5_000,
        '[{"]":' * 60_000 + "1" + "}]" * 60_000,
    ]
    malformed = [
        "[" * 60_000 + "1 2" + "]" * 60_000,
        "[" * 60_000 + "]" * 59_999,
        "0" + "9" * 5_000,
    ]
    person_template = '{"Name": "A", "JobTitle": "B", "Money_In_Bank": 2, "Children": [7, {"Age": 3}], "ignored": %s}'
    arrays = {
        f"{i}.json": f"[{person_template % value}]"
        for i, value in enumerate(valid + malformed)
    }
    plain_dir = write_files(
        tmp_path / "plain", {name: text.encode() for name, text in arrays.items()}
    )
    objects = {name: f'{{"persons": {text}}}'.encode() for name, text in arrays.items()}
    wrapped_dir = write_files(tmp_path / "wrapped", objects)

    assert (
        collect_sorted_rows(
            people.import_people(plain_dir, warehouse), "job_title", "money_in_bank"
        )
        == [("B", 2.0)] * 4
    )
    assert (
        collect_sorted_rows(warehouse.read(people.QUARANTINE_PEOPLE), "reason")
        == [("invalid_json",)] * 3
    )
    assert (
        collect_sorted_rows(
            people.import_employees(wrapped_dir, warehouse), "job_title"
        )
        == [("B",)] * 4
    )
    assert (
        collect_sorted_rows(
            people.import_children(plain_dir, warehouse),
            "parent_name",
            "child_no",
            "age",
        )
        == [("A", 2, 3)] * 4
    )
    shapes = collect_sorted_rows(
        people.describe_files(people.stage_files(spark, plain_dir)),
        "shape",
        "element_count",
    )
    assert shapes == [("array", 1)] * 4 + [("invalid", None)] * 3


def test_loads_array_exceeding_variant_size_limit(tmp_path, warehouse):
    person = b'{"JobTitle": "B", "ignored": "' + b"x" * 14_000 + b'"}'
    folder = write_files(
        tmp_path / "people", {"large.json": b"[" + b",".join([person] * 10_000) + b"]"}
    )
    assert (
        people.import_people(folder, warehouse).filter("job_title = 'B'").count()
        == 10_000
    )


@pytest.mark.parametrize(
    "job",
    [
        people.people_json_import,
        people.wrapped_json_import,
        people.people_children_import,
        people.json_file_staging,
    ],
)
def test_fallback_json_parser_matches_primary_parser(
    spark, awkward_dir, sample_dir, monkeypatch, job
):
    expected = [
        collect_sorted_rows(job(spark, folder)) for folder in (awkward_dir, sample_dir)
    ]
    monkeypatch.setattr(
        documents,
        "parse_strict_json",
        lambda text: F.try_parse_json(F.concat(F.lit("?"), text)),
    )
    assert [
        collect_sorted_rows(job(spark, folder)) for folder in (awkward_dir, sample_dir)
    ] == expected


def test_strict_sensor_load_is_atomic_per_file(spark, tmp_path, warehouse):
    valid_line = b"7;2020-01-06;junk;65,24;;x;68,4\r\n"
    invalid_date_line = b"7;2020-02-30;;;;;\r\n"
    folder = write_files(
        tmp_path / "logs",
        {
            "a": valid_line * 2 + b"short",
            "b": valid_line + invalid_date_line + b"-7;;;;;;",
            "c": b"none",
        },
    )
    expected_loaded = [("loaded", 0, 0, 0, None, None), ("loaded", 2, 2, 4, None, None)]
    expected_failed = ("failed", 3, 0, 0, 2, "reading_date")
    assert collect_sorted_rows(
        strict.load_logs_strictly(folder, warehouse).drop("file_id")
    ) == [expected_failed, *expected_loaded]
    with pytest.raises(
        Exception, match="Not a valid date: 2020-02-30"
    ), warehouse.load() as transaction:
        strict.append_readings(transaction, transaction.read(strict.STAGE_RAW_FILES))
    assert warehouse.read(strict.FILE_READINGS).count() == 2

    write_files(tmp_path / "logs", {"b": valid_line})
    strict.load_logs_strictly(folder, warehouse)
    tables = strict.FILE_READINGS, strict.QUARANTINE_LINES, strict.QUARANTINE_FILES
    assert [warehouse.read(table).count() for table in tables] == [3, 2, 0]


def node_text(node) -> str:
    is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return node.data if is_text else "".join(map(node_text, node.childNodes))


def reference_survey_answers(folder: str) -> dict[int, dict[str, list[str]]]:
    """Return the text of the XML root's children, grouped by element name, for each person with a valid survey."""
    result = {}
    for person in pq.read_table(f"{folder}/persons.parquet").to_pylist():
        try:
            root = minidom.parseString(person["demographics"] or "").documentElement
        except ExpatError:
            continue
        if (root.namespaceURI, root.localName) == (
            "urn:example:survey",
            "IndividualSurvey",
        ):
            texts = result[person["person_id"]] = defaultdict(list)
            for child in root.childNodes:
                if child.namespaceURI == root.namespaceURI:
                    texts[child.localName].append(node_text(child))
    return result


def reference_typed_answers(texts: dict[str, list[str]]) -> tuple:
    def parse_number(name, pattern, min_value, max_value):
        if texts[name] and re.fullmatch(
            rf"\s*[+-]?({pattern})\s*", texts[name][0], re.ASCII
        ):
            value = Decimal(texts[name][0]).to_integral_value(ROUND_HALF_UP)
            return value if min_value <= value <= max_value else None
        return None

    def to_fixed_width(name, width):
        return texts[name][0][:width].ljust(width) if texts[name] else None

    purchases = parse_number(
        "TotalPurchaseYTD", r"\d+\.?\d*|\.\d+", 1 - 10**18, 10**18 - 1
    )
    car_count = parse_number("NumberCarsOwned", r"\d+", -(2**31), 2**31 - 1)
    return (
        purchases,
        to_fixed_width("Gender", 1),
        to_fixed_width("YearlyIncome", 20),
        next(iter(texts["Education"]), None),
        car_count,
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_xml_jobs_match_dom_parser(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    answers = reference_survey_answers(folder)
    typed_rows = sorted(
        (person_id, *reference_typed_answers(texts))
        for person_id, texts in answers.items()
    )
    assert collect_sorted_rows(surveys.survey_table_load(spark, folder)) == typed_rows

    graduates = [
        row
        for row in typed_rows
        if any("Graduate Degree" in text for text in answers[row[0]]["Education"])
        and any("M" in text for text in answers[row[0]]["Gender"])
        and row[1] is not None
        and row[1] >= 0
    ]
    car_counts = [row[5] for row in graduates if row[5] is not None]
    totals = (
        len(graduates),
        sum(row[1] for row in graduates) if graduates else None,
        sum(car_counts) if car_counts else None,
    )
    assert collect_sorted_rows(
        surveys.survey_graduate_rows(spark, folder).drop("last_name")
    ) == [row[:4] for row in graduates]
    assert collect_sorted_rows(surveys.survey_graduate_totals(spark, folder)) == [
        totals
    ]
    assert surveys.survey_graduate_preview(spark, folder, 3).count() == min(
        3, len(graduates)
    )

    amounts_by_segment = defaultdict(list)
    spending_sql = """
        SELECT person_id, (SELECT sum(amount) FROM sales WHERE sales.customer_id = customers.customer_id) AS spent
        FROM customers JOIN customer_accounts USING (customer_id)"""
    for customer in run_duckdb_query(sql.build_query(spending_sql), folder).to_pylist():
        texts = answers.get(customer["person_id"], defaultdict(list))
        segment = tuple(
            next(iter(texts[name]), "UNKNOWN") for name in ("Education", "YearlyIncome")
        )
        amounts_by_segment[segment].append(customer["spent"])
    expected = [
        (
            *segment,
            len(amounts),
            len(amounts) - amounts.count(None),
            sum(filter(None, amounts)),
        )
        for segment, amounts in amounts_by_segment.items()
    ]
    assert collect_sorted_rows(sales_by_survey_segment(spark, folder)) == sorted(
        expected
    )


def test_plain_xml_fast_path_matches_full_parser(spark):
    fragments = [
        "<A>x</A>",
        "<A></A>",
        "<AB>é😀</AB>",
        "<B> \t\n</B>",
        "\r\n",
        "<A>\r</A>",
        "<A>]]></A>",
        "<A>\x0b</A>",
    ]
    fragments += ["<A>&amp;</A>", "<A>", "</A>", "<B>\uffff</B>", "<A>y</B>", "text"]
    bodies = [*map("".join, product(fragments, repeat=3)), "<A>long</A>" * 20_000]
    documents_df = spark.createDataFrame(
        [(f'<R xmlns="u:r.n">{body}</R>',) for body in bodies], "text string"
    )
    text = F.col("text")
    comparison_df = documents_df.filter(
        xml_text.is_plain_xml(text, "u:r.n", "R")
    ).select(
        xml_text.plain_xml_children(text, "AB"),
        xml_text.parse_xml_children(text, "u:r.n", "R", "AB").texts,
    )
    assert [extracted == parsed for extracted, parsed in comparison_df.collect()] == [
        True
    ] * (5**3 + 2 * 5 + 2)


def test_namespace_is_configurable_and_nonmatching_documents_are_quarantined(
    spark, awkward_dir, warehouse
):
    layout = replace(
        surveys.SURVEY_LAYOUT,
        namespace="urn:example:dealer",
        fields=(Field("sex", "Gender", "char(2)"),),
    )
    assert collect_sorted_rows(
        surveys.import_surveys(Source(spark, awkward_dir), warehouse, layout)
    ) == [(12, "M ")]
    reason_counts_df = (
        warehouse.read(surveys.QUARANTINE_SURVEYS).dropna().groupBy("reason").count()
    )
    assert collect_sorted_rows(reason_counts_df) == [
        ("malformed_xml", 5),
        ("other_root_or_namespace", 14),
    ]
