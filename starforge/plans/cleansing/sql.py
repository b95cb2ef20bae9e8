"""DuckDB reference queries for the exact-match cleansing rules."""

CITY_STANDARDIZATION_SQL = """
WITH spellings AS (
    SELECT trim(city, ' ') AS spelling FROM addresses WHERE spelling <> '' GROUP BY spelling
    QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
)
SELECT address_id, city, coalesce(spelling, 'UNKNOWN') AS standard_city
FROM addresses LEFT JOIN spellings ON lower(trim(city, ' ')) = lower(spelling)"""

CUSTOMER_DUPLICATE_GROUPS = """
WITH current_homes AS (
    FROM person_addresses WHERE address_type = 2
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY linked_on DESC, address_id DESC) = 1
)
SELECT customer_id, address_id, min(customer_id) OVER same AS survivor_id, count(*) OVER same AS group_size
FROM customer_accounts JOIN persons USING (person_id) JOIN current_homes USING (person_id)
WHERE store_id IS NULL AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
WINDOW same AS (PARTITION BY address_id, lower(trim(first_name, ' ')), lower(trim(last_name, ' ')))
QUALIFY group_size > 1"""

PERSON_HOUSEHOLDS = """
WITH RECURSIVE links AS (FROM person_addresses SEMI JOIN persons USING (person_id)),
neighbours AS (
    SELECT DISTINCT near.person_id AS via, far.person_id AS reached
    FROM links AS near JOIN links AS far USING (address_id)
),
reachable (person_id, via) AS (
    SELECT person_id, person_id FROM persons
    UNION
    SELECT person_id, reached FROM reachable JOIN neighbours USING (via)
)
SELECT person_id, min(via) AS household_id, count(*) AS household_size FROM reachable GROUP BY person_id"""
