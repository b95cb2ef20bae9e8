"""Synthetic retail source tables, small enough to verify every load by hand."""

# Account 1 is a valid customer, account 2 has two home addresses, and account 3 has a home address with a null city.
TABLES = {
    "customer_accounts": [(1, 1), (2, 2), (3, 3)],
    "persons": [
        (1, "Ada", None, "Lund"),
        (2, "Bo", "C", "Dahl"),
        (3, "Cy", None, "Eng"),
    ],
    "addresses": [(1, "1 Row", "Oslo"), (2, "2 Row", "Bergen"), (3, "3 Row", None)],
    "person_addresses": [
        (person_id, address_id, 2, "2011-01-01")
        for person_id, address_id in [(1, 1), (2, 1), (2, 2), (3, 3)]
    ],
    "product_snapshots": [
        (1, "2011-05-31", "bolt", "B"),
        (2, "2011-05-31", "nut", "N"),
        (1, "2014-01-01", "hex bolt", "B"),
    ],
    "order_headers": [
        (1, 1, "2013-12-31 18:00", True, "2013-12-31 19:00"),
        (2, 2, "2013-06-01", True, "2013-06-01"),
        (3, 1, "2013-12-30", True, "2014-01-02"),
        (4, 1, "2014-01-05", True, "2014-01-05"),
        (5, 1, "2014-01-09", True, "2014-01-09"),
    ],
    "order_details": [
        (1, 1, 2, "1.5"),
        (1, 1, 2, "1.5"),
        (1, 2, None, "1"),
        (2, 1, 1, "1.5"),
        (3, 2, 1, "4"),
        (4, 1, 1, "2"),
        (5, 2, 1, "4"),
    ],
}
