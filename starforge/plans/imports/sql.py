"""DuckDB SQL equivalents of the import jobs.

DuckDB has no XML reader, and its JSON reader accepts trailing commas and NaN. XML and those JSON edge cases
are tested against Python's standard library parsers instead.
"""

_CP1252_UPPER_HALF = bytes(range(128, 256)).decode("cp1252", "replace")

PROMOTION_LINES_CTE = rf"""
promotion_texts AS (
    SELECT file_id, layout, array_to_string([
        if(byte < 128, chr(byte), '{_CP1252_UPPER_HALF}'[byte - 127])
        FOR byte IN [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(file_bytes), '..')]], '') AS text
    FROM promotion_files WHERE octet_length(file_bytes) > 0
),
promotion_lines AS (
    SELECT file_id, layout, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM (SELECT *, regexp_split_to_array(regexp_replace(text, '\r?\n$', ''), '\r?\n') AS lines FROM promotion_texts)
)"""

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4)
PROMOTION_BRIDGE_CTE = rf"""{PROMOTION_LINES_CTE},
promotion_fields AS (
    SELECT [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN [found.a, found.b, found.c, found.d]] AS fields
    FROM (SELECT regexp_extract(line, '^{_CSV_LINE_PATTERN}$', ['a', 'b', 'c', 'd']) AS found
          FROM promotion_lines WHERE layout = 'products' AND line_no > 1)
),
bridge AS (
    SELECT DISTINCT promotion_name, start_at, end_at, try_cast(entry AS BIGINT) AS product_id
    FROM (SELECT fields[1] AS promotion_name, unnest(split(fields[2], ',')) AS entry,
                 try_strptime(fields[3], '%d/%m/%Y %H:%M') AS start_at,
                 try_strptime(fields[4], '%d/%m/%Y %H:%M') AS end_at
          FROM promotion_fields
          WHERE regexp_full_match(fields[3] || ',' || fields[4] || ',', '(\d\d/\d\d/\d{{4}} \d\d:\d\d,){{2}}'))
    WHERE promotion_name <> '' AND year(start_at) > 0 AND start_at <= end_at
      AND regexp_full_match(entry, ' *\d+ *') AND product_id IS NOT NULL
)"""

PROMOTION_NAMES_IMPORT = f"""
WITH {PROMOTION_LINES_CTE}
SELECT file_id, line_no, nullif(line, '') AS promotion_name
FROM promotion_lines WHERE layout = 'names' AND length(line) <= 50"""

PROMOTION_BRIDGE_LOAD = f"""
WITH {PROMOTION_BRIDGE_CTE}
SELECT *, count(*) OVER (PARTITION BY promotion_name, start_at, end_at) AS product_count FROM bridge"""

SURVEY_TERM_COUNTS = """
SELECT search_term, (SELECT count(*) FROM persons WHERE contains(demographics, search_term)) AS person_count
FROM (VALUES ('Bachelors'), ('Graduate Degree')) AS terms(search_term)"""

_DOCUMENTS_CTE = r"""
json_documents AS (
    SELECT file_id, file_text, try_cast(regexp_replace(file_text, '^\x{FEFF}', '') AS JSON) AS document
    FROM people_files
)"""

JSON_FILE_STAGING = f"""
WITH {_DOCUMENTS_CTE}
SELECT file_id, length(file_text) AS char_count, sha256(file_text) AS text_sha256,
       coalesce(starts_with(file_text, chr(65279)), false) AS has_bom,
       CASE WHEN file_text IS NULL THEN 'missing' WHEN document IS NULL THEN 'invalid'
            WHEN json_type(document) IN ('ARRAY', 'OBJECT') THEN lower(json_type(document))
            ELSE 'scalar' END AS shape,
       if(shape = 'array', json_array_length(document), NULL)::INT AS element_count
FROM json_documents"""


def _json_elements_cte(path: str) -> str:
    return f"""{_DOCUMENTS_CTE},
    elements AS (
        SELECT file_id, generate_subscripts(entries, 1)::INT AS element_no, unnest(entries) AS element
        FROM (SELECT file_id, json_extract(document, '{path}[*]') AS entries FROM json_documents))"""


def _is_null_or_json_type(key: str, *json_types: str) -> str:
    return f"coalesce(json_type(element, '$.{key}'), 'NULL') IN {('NULL', *json_types)}"


def _text(json_expr: str, key: str) -> str:
    return f"if(json_type({json_expr}, '$.{key}') = 'VARCHAR', {json_expr} ->> '$.{key}', NULL)"


_BIRTH_DATE = "try_cast(element ->> '$.BirthDate' AS DATE)"
_VALID_EMPLOYEE = rf"""
json_type(element) = 'OBJECT' AND {_is_null_or_json_type("JobTitle", "VARCHAR")} AND {_is_null_or_json_type("MaritalStatus", "VARCHAR")}
AND (element ->> '$.BirthDate') IS NOT DISTINCT FROM strftime({_BIRTH_DATE}, '%Y-%m-%d')"""

PEOPLE_JSON_IMPORT = f"""
WITH {_json_elements_cte("$")}
SELECT file_id, element_no, rpad(element ->> '$.Name', 15, ' ') AS person_name,
       coalesce(try_cast(element ->> '$.Money_In_Bank' AS DOUBLE), 0) AS money_in_bank,
       left(element ->> '$.JobTitle', 100) AS job_title, {_BIRTH_DATE} AS birth_date,
       rpad(element ->> '$.MaritalStatus', 1, ' ') AS marital_status
FROM elements
QUALIFY bool_and(({_VALID_EMPLOYEE} AND {_is_null_or_json_type("Name", "VARCHAR")}
    AND {_is_null_or_json_type("Money_In_Bank", "DOUBLE", "BIGINT", "UBIGINT")}) IS TRUE) OVER (PARTITION BY file_id)"""

WRAPPED_JSON_IMPORT = f"""
WITH {_json_elements_cte("$.persons")}
SELECT file_id, element_no, element ->> '$.JobTitle' AS job_title, {_BIRTH_DATE} AS birth_date,
       element ->> '$.MaritalStatus' AS marital_status
FROM elements QUALIFY bool_and(({_VALID_EMPLOYEE}) IS TRUE) OVER (PARTITION BY file_id)"""

PEOPLE_CHILDREN_IMPORT = f"""
WITH {_json_elements_cte("$")},
children AS (
    SELECT file_id, element_no, element, generate_subscripts(entries, 1)::INT AS child_no, unnest(entries) AS child
    FROM (SELECT *, json_extract(element, '$.Children[*]') AS entries FROM elements)
)
SELECT file_id, element_no, child_no, {_text("element", "Name")} AS parent_name,
       {_text("child", "Name")} AS child_name,
       if(json_type(child, '$.Age') LIKE '%BIGINT', try_cast(child ->> '$.Age' AS INT), NULL) AS age,
       {_text("child", "Hobby")} AS hobby
FROM children WHERE json_type(child) = 'OBJECT'"""
