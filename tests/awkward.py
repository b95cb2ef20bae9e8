"""A small source dataset in which nearly every row is an edge case.

All names, addresses and files are synthetic, and the malformed text is intentional.
"""

_NS = 'xmlns="urn:example:survey"'


def _build_survey_xml(body: str) -> str:
    return f"<IndividualSurvey {_NS}>{body}</IndividualSurvey>"


def _build_graduate_survey_xml(purchases: str, extra_xml: str = "") -> str:
    return _build_survey_xml(
        f"<TotalPurchaseYTD>{purchases}</TotalPurchaseYTD>"
        f"<Gender>M</Gender><Education>Graduate Degree</Education>{extra_xml}"
    )


SURVEY_DOCUMENTS = [
    _build_graduate_survey_xml(
        "2.5",
        "<YearlyIncome>😀 over twenty characters</YearlyIncome><NumberCarsOwned> 2\n</NumberCarsOwned>",
    ),
    _build_graduate_survey_xml(
        "-0.4", "<YearlyIncome/><NumberCarsOwned>2147483648</NumberCarsOwned>"
    ),
    _build_graduate_survey_xml("-0.5", "<NumberCarsOwned>1.0</NumberCarsOwned>"),
    _build_graduate_survey_xml("\t+7. ", "<NumberCarsOwned>-1</NumberCarsOwned>"),
    _build_graduate_survey_xml("1e3"),
    _build_graduate_survey_xml("999999999999999999.4"),
    _build_graduate_survey_xml("999999999999999999.5"),
    _build_graduate_survey_xml("١٢"),
    _build_graduate_survey_xml(".5")[:-3],
    _build_graduate_survey_xml("1") + "junk",
    _build_graduate_survey_xml("1", "<Remark>&nbsp;</Remark>"),
    _build_graduate_survey_xml("1").replace("survey", "dealer"),
    _build_graduate_survey_xml("1").replace(f" {_NS}", ""),
    '<?xml version="1.0" encoding="UTF-8"?>\n<!-- Bachelors -->'
    + _build_graduate_survey_xml("3"),
    _build_survey_xml(
        "<Gender>F</Gender><Gender>M</Gender><Education/><Education>Graduate&#32;Degree</Education>"
        "<TotalPurchaseYTD>4</TotalPurchaseYTD><TotalPurchaseYTD>-4</TotalPurchaseYTD>"
    ),
    _build_survey_xml(
        "<Partner><Gender>M</Gender></Partner><Education><![CDATA[a<b]]> <i>c</i><!-- d -->e</Education>"
    ),
    _build_survey_xml(
        '<Gender xmlns="urn:example:dealer">X</Gender><Gender>😀😀</Gender>'
    ),
    '<s:IndividualSurvey xmlns:s="urn:example:survey"><Gender>X</Gender><s:Gender>F</s:Gender></s:IndividualSurvey>',
    "<s:IndividualSurvey/>",
    "",
    None,
]

_NAMES = [
    ("Ada", None, "Lund"),
    ("Ada", None, "Lund"),
    (" ADA ", "B", "LUND"),
    ('Bo "B"', "", "back\\slash\ttab"),
    (None, None, None),
    ("Émile", " ", "李" * 120),
    ("Two", None, "Homes"),
    ("No", None, "City"),
    ("Lost", None, "Home"),
    ("Half", None, "Lost"),
    ("No", None, "Home"),
    ("On", "The", "Move"),
]
_JOBS = [
    {"job_title": 'a "b"\\/\n\x01é😀', "birth_date": -10_000, "marital_status": ""},
    {},
    {"marital_status": "M"},
]


def _build_person_row(index: int) -> tuple:
    name = _NAMES[index] if index < len(_NAMES) else ("Extra", None, f"Person{index}")
    return (
        index + 1,
        *name,
        SURVEY_DOCUMENTS[index],
        _JOBS[index] if index < len(_JOBS) else None,
    )


_DAYS = ("2011-05-31", "2014-01-01", "2014-02-01", "2014-03-01")
_CATALOGUE = {
    1: [("bolt", 1)] * 4,
    2: [("nut", 1), ("lock nut", 1), ("nut", 1), ("nut", 1)],
    3: [("gear", 2), None, ("gear", 2), ("gear", 2)],
    4: [None, ("ring", None), ("RING  ", None), ("RÍNG", None)],
    5: [("pin", 3), ("pin", 4), ("pin", 5), None],
    6: [("x" * 51, 99), None, ("x", 99), None],
    7: [None, None, None, ("", 6)],
    8: [("unsold", 7)] * 4,
}


def _build_untracked_attributes(product_id: int, snapshot_index: int) -> tuple:
    """Return attributes with a fixed cost, a list price that increases with each snapshot, and a product line."""
    return (
        None,
        None,
        "5",
        str(product_id + snapshot_index),
        None,
        None,
        "ER"[product_id % 2],
    )


_ORDERS = [
    (1, 1, "2013-12-31 23:59:59.999999", True, "2013-12-31 23:59:59.999999"),
    (2, 1, "2013-12-31", True, "2014-01-01"),
    (3, 2, "2014-01-01", True, "2014-01-01"),
    (4, 3, "2014-02-28 12:00", True, "2014-06-01"),
    (5, 4, "2014-03-09 02:30", True, "2014-03-09 02:30"),
    (6, 5, "2010-01-01", True, "2010-01-01"),
    (7, 6, "2021-03-19 23:00", True, "2014-01-01"),
    (8, 1, "2021-03-20", True, "2014-01-01"),
    (9, 1, "2009-12-31 23:59", True, "2014-01-01"),
    (10, 1, None, True, "2014-01-01"),
    (11, 1, "2012-02-29", False, "2012-03-01"),
    (12, 1, "2012-02-29", None, "2012-03-01"),
    (13, None, "2012-02-29", True, "2015-03-01"),
    (14, 1, "0001-01-01", True, "2014-01-01"),
    (15, 1, "9999-12-31 23:59:59", True, "2014-01-01"),
    *(
        (100 + account, account, "2012-02-29", True, "2012-02-29")
        for account in (7, 8, 9, 10, 11, 12, 21, 22, 23, 99)
    ),
]
_ORDER_LINES = [
    *(
        (order[0], product_id, 2, f"{product_id}.2500")
        for order in _ORDERS
        for product_id in (1, 2, 3, 4, 5, 6, 7, 77)
    ),
    *[(1, 1, 30000, "1.2500")] * 2,
    (1, 2, None, "2"),
    (3, 2, 1, None),
    (3, 2, -32768, "0.0001"),
    (4, 1, 0, "12.5000"),
    (5, 1, 1, "12.5001"),
    (6, 7, 1, "-20"),
    (7, 3, 1, "99999999999999.9999"),
    (999, 1, 1, "0.1250"),
]

_SENSOR_LOG_LINES = [
    "7 ;2020-03-07 ;23:56:00 ;61,98 ;49,13 ;1.204,00 ;42,58 ",
    "7;2020-03-07;23:58:00;62,00;48,00;999,99;41,00",
    "7;2020-03-07;23:58:00;62,005;47,00;1000;41,50",
    "7;2020-03-08;00:03:00;-1,005;99,995;1.500,00;",
    "7;2020-03-08;00:05:00;7.5;+5,;;-,5",
    "7;2020-03-08;00:08:01;60;50;9999,995;40",
    "7;2020-03-08;00:08:01;60;50;9999,994;40",
    "7;2020-03-08;02:30:00;65,5;40,25;999,995;ERR",
    "007; 2020-03-08 ; 03:30:00 ;1e1;4,1,0;NaN;,",
    "7;2020-03-11;00:00:00;" + "0" * 50 + "1;0," + "4" * 50 + ";" + "9" * 50 + ";.",
    "8;2020-02-29;12:00:00;70;30;500;38",
    "8;2020-02-29;12:00:00;70,00;30,00;500,00;38,00 ",
    "8;2020-02-29;12:02:59;71;31;500;3 9",
    "8;2020-02-29;12:05:59;71\t;٣١;500;39\n",
    "8;2020-02-29;24:00:00;1;1;1;1",
    "8;2020-02-29;1:00:00;1;1;1;1",
    "8;2020-02-29;;1;1;1;1",
    "8;2020-02-29; ;1;1;1;1",
    "8;2021-02-29;12:00:00;1;1;1;1",
    "8;2020-2-9;12:00:00;1;1;1;1",
    "2147483647;1500-02-28;12:00:00;1;1;1;",
    "2147483648;2020-02-29;12:00:00;1;1;1;1",
    "+8;2020-02-29;12:00:00;1;1;1;1",
    ";;;;;;",
    "8;2020-02-29;12:00:00;1;1;1;1;",
    "",
    None,
]

_PEOPLE_FILES = [
    '\ufeff[{"Name": "A name of more than fifteen", "Money_In_Bank": 1e2, "MaritalStatus": "Married"}, {}, {}]',
    '[{"Name": "😀", "name": 5, "BirthDate": "2000-02-29", "JobTitle": null, "MaritalStatus": "", "Children": 3}]',
    '[{"Name": 5, "Children": [1, {"Age": 7, "Name": "C", "Hobby": []}, null, {"Age": 7.0}, {"Age": "7"}]}, 4, {}]',
    '[{"Money_In_Bank": "5"}]',
    '[{"BirthDate": "2001-02-29"}]',
    '[{"Name": "A"}, null]',
    '[{"Name": "A"} {"Name": "B"}]',
    '[{"Name": "A"}] junk',
    '\ufeff{"persons": [{"JobTitle": " a\\"b ", "BirthDate": "1969-01-29", "Name": 1}, {}]}',
    '{"persons": [{"JobTitle": 1}]}',
    '{"Persons": [{}]}',
    "[]",
    "null",
    '"text"',
    "",
    None,
]

_PROMOTIONS = [
    "PromotionName,ProductsInPromotion,StartDate,EndDate",
    '"5€, ""really""","1, 2,2,x,,9223372036854775808,404",31/12/2013 23:00,01/01/2014 00:00',
    " spaced ,1,29/02/2012 10:00,29/02/2012 10:00",
    'long,"1,3",01/01/0001 00:00,31/12/9999 23:59',
    "third,1,31/12/2013 00:00,09/03/2014 02:30",
    'no products,"",01/01/2014 00:00,02/01/2014 00:00',
    "reversed,1,02/01/2014 00:00,01/01/2014 23:59",
    "unreal,1,30/02/2014 00:00,01/03/2014 00:00",
    "short date,1,1/1/2014 00:00,01/03/2014 00:00",
    ",1,01/01/2014 00:00,02/01/2014 00:00",
    '"open,1,01/01/2014 00:00,02/01/2014 00:00',
    '"after"x,1,01/01/2014 00:00,02/01/2014 00:00',
    "five,1,2,01/01/2014 00:00,02/01/2014 00:00",
    "",
]

TABLES = {
    "customer_accounts": [
        *((account_id, account_id) for account_id in range(1, 13)),
        (21, 1),
        (22, 2, 5),
        (23, None),
        (24, 404),
    ],
    "persons": [_build_person_row(index) for index in range(len(SURVEY_DOCUMENTS))],
    "addresses": [
        (1, "1 Row", "Oslo"),
        (2, "2 Row", " oslo "),
        (3, None, ""),
        (4, "  ", None),
        (5, "5 Row", "Å" * 31),
        (6, "6 Row", "Oslo"),
        (7, "7 Row", "å" * 31),
        (8, "8 Row", "OSLO"),
    ],
    "person_addresses": [
        *(
            (person, address, 2, "2011-01-01")
            for person, address in enumerate((1, 2, 1, 3, 5, 7, 1, 4, 404, 404), 1)
        ),
        (7, 6, 2, "2011-01-01"),
        (10, 2, 2, "2010-01-01"),
        (11, 3, 5, "2011-01-01"),
        (12, 1, 2, "2011-01-01"),
        (12, 2, 2, "2012-01-01"),
        (12, 5, 2, "2012-01-01"),
        (12, 4, 2, "2012-06-01"),
        (12, 6, 2, "2013-01-01"),
        (404, 3, 2, "2011-01-01"),
        (404, 7, 5, "2011-01-01"),
    ],
    "order_headers": [*_ORDERS, (50, 1, "2013-01-01", True, "2013-01-01")],
    "order_details": _ORDER_LINES,
    "product_snapshots": [
        (
            product_id,
            day,
            state[0],
            f"N-{product_id}",
            state[1],
            *_build_untracked_attributes(product_id, snapshot_index),
        )
        for product_id, states in _CATALOGUE.items()
        for snapshot_index, (day, state) in enumerate(zip(_DAYS, states))
        if state
    ],
    "product_subcategories": [
        (1, 2, "Small"),
        (2, 1, "Small"),
        (3, 1, None),
        (4, None, "Loose"),
        (5, 9, "Loose"),
        (6, 3, ""),
    ],
    "product_categories": [(1, "Parts"), (2, "Décor"), (3, None)],
    "sensor_log_lines": [
        (1 + index // 4, 1 + index % 4, "2020-03-12", line)
        for index, line in enumerate(_SENSOR_LOG_LINES)
    ],
    "people_files": [
        (file_id, "a.json", "2020-01-01", text)
        for file_id, text in enumerate(_PEOPLE_FILES)
    ],
    "promotion_files": [
        (
            1,
            "names",
            b'Name\r\n5\x80, "x"\t\x81\r\n\r\n'
            + b"n" * 51
            + b"\n"
            + b"n" * 50
            + b"\r\nlone\rreturn",
        ),
        (2, "names", b"\r\n"),
        (3, "names", b""),
        (4, "names", None),
        (5, "products", "\r\n".join(_PROMOTIONS).encode("cp1252")),
        (6, "products", "\n".join(_PROMOTIONS[:3]).encode("cp1252")),
        (7, "products", None),
        (8, "other", b"ignored"),
    ],
}

# Person 1 changed city, 2 moved within a city, 3's name changed case, 4 gained an address, 7 lost one of two, and
# 5's city became null. Account 6 was closed, account 10 became a reseller account, and account 30 is new.
TABLES["later_customer_accounts"] = [
    *((account_id, account_id) for account_id in (1, 2, 3, 4, 5, 7, 8)),
    (10, 10, 5),
    (30, 2),
]
TABLES["later_persons"] = [
    *TABLES["persons"][:2],
    (3, " Ada ", "B", "LUND"),
    *TABLES["persons"][3:],
]
TABLES["later_addresses"] = [
    *TABLES["addresses"][:4],
    (5, "5 Row", None),
    (9, "9 Row", " oslo "),
    (10, "", "Bergen"),
]
TABLES["later_person_addresses"] = [
    (person, address, 2, "2013-01-01")
    for person, address in [
        (1, 10),
        (2, 9),
        (3, 1),
        (4, 3),
        (4, 1),
        (5, 5),
        (7, 1),
        (10, 2),
    ]
]


def build_skewed_tables(num_rows: int = 12_000) -> dict[str, list[tuple]]:
    """Return `TABLES` with extra rows heavily skewed towards one order line, customer, account holder and address."""
    ids = range(1000, 1000 + num_rows)
    extra_rows = {
        "order_details": [(3, 1, 1, "1.2500")] * num_rows,
        "order_headers": [
            (order_id, 2, "2014-02-02", True, "2014-02-02") for order_id in ids
        ],
        "customer_accounts": [(account_id, 2) for account_id in ids],
        "person_addresses": [(person_id, 2, 2, "2011-01-01") for person_id in ids],
        "addresses": [(address_id, None, "Oslo") for address_id in ids],
    }
    extra_rows["order_details"] += [(order_id, 1, 1, str(order_id)) for order_id in ids]
    return {name: [*rows, *extra_rows.get(name, [])] for name, rows in TABLES.items()}
