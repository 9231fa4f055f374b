"""DuckDB SQL equivalents of the ``indicator_files`` plans."""

from panelprep.functions.parsing_sql import number
from panelprep.sources.schemas import INDICATOR_HEADERS

# Line 0 of a file is its header.
_CSV_FIELDS = r"""
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
    FROM (
        SELECT file_id,
            [x FOR x IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') IF x <> '']
                AS parts
        FROM indicator_files
        WHERE file_name LIKE '%.csv'
    )
), fields AS (
    SELECT file_id, line_no, unnest(parts) AS field, generate_subscripts(parts, 1) - 1 AS position
    FROM (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts FROM lines)
)
SELECT file_id, line_no, position, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
FROM fields
"""

_CSV_CELLS = f"""
WITH fields AS ({_CSV_FIELDS})
SELECT file_id, position::INTEGER AS position, header, line_no::INTEGER AS record_no,
    nullif(nullif(text, ''), 'NA') AS cell
FROM (SELECT file_id, position, text AS header FROM fields WHERE line_no = 0)
LEFT JOIN (SELECT DISTINCT file_id, line_no FROM fields WHERE line_no > 0) USING (file_id)
LEFT JOIN fields USING (file_id, line_no, position)
"""

_ID_COLUMNS = ",\n    ".join(
    f"max(cell) FILTER (header = '{header}') OVER (PARTITION BY file_id, record_no) AS {name}"
    for header, name in INDICATOR_HEADERS.items()
)

CSV_SCAN_STRINGS = f"""
SELECT file_id, record_no,
    {_ID_COLUMNS},
    header AS year, cell
FROM ({_CSV_CELLS})
WHERE record_no IS NOT NULL
QUALIFY header SIMILAR TO '[0-9]{{4}}'
"""

CSV_SCAN_INFERRED = f"""
SELECT file_id, position, if(header = '', 'Unnamed: ' || position, header) AS column_name,
    CASE WHEN count(cell) = 0 THEN 'empty' WHEN bool_and(cell SIMILAR TO '[+-]?[0-9]{{1,18}}') THEN 'integer'
        WHEN count(value) = count(cell) THEN 'number' ELSE 'text' END AS inferred_type,
    count(cell) AS filled,
    if(inferred_type = 'text', NULL, min(value)) AS min_value,
    if(inferred_type = 'text', NULL, max(value)) AS max_value
FROM (SELECT *, {number("cell")} AS value FROM ({_CSV_CELLS}))
GROUP BY file_id, position, header
"""

_READABLE_JSON = """
SELECT file_id, json_extract(document, '$[*]') AS records
FROM (SELECT file_id, try_cast(file_text AS JSON) AS document FROM indicator_files WHERE file_name LIKE '%.json')
WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
"""

JSON_RECORDS_SCAN = f"""
WITH records AS (
    SELECT file_id, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record
    FROM ({_READABLE_JSON})
)
SELECT file_id, record_no, record ->> 'Country Name' AS country_name, record ->> 'Country Code' AS country_code,
    record ->> 'Indicator Code' AS indicator_code, year, {number("(record ->> year)")} AS value
FROM (SELECT *, unnest(range(1960, 1981))::VARCHAR AS year FROM records)
"""

UNREADABLE_INDICATOR_FILES = f"""
SELECT file_id, file_name,
    CASE WHEN file_name LIKE '%.json' THEN 'not a JSON array of objects' WHEN file_name LIKE '%.csv' THEN 'no header'
        ELSE 'unknown extension' END AS problem
FROM indicator_files ANTI JOIN ({_READABLE_JSON}) USING (file_id) ANTI JOIN ({_CSV_FIELDS}) USING (file_id)
"""

INDICATOR_FILE_LOAD = f"""
SELECT indicator_code, country_code, year, value, file_id
FROM (
    SELECT *, {number("cell")} AS value FROM ({CSV_SCAN_STRINGS})
    UNION ALL BY NAME
    SELECT * FROM ({JSON_RECORDS_SCAN})
)
WHERE value IS NOT NULL AND indicator_code <> '' AND country_code <> ''
QUALIFY row_number() OVER (PARTITION BY indicator_code, country_code, year ORDER BY file_id DESC, record_no DESC) = 1
"""
