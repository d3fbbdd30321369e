"""SQL equivalents of the jobs in :mod:`tabsift.plans.points`."""

_WITH_FIELDS = """
WITH split AS (
    SELECT *, [trim(regexp_replace(trim(field), '^"(.*)"$', '\\1'))
               FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
    FROM point_lines),
headers AS (SELECT file_name, fields AS headings FROM split WHERE line_no = 1),
body AS (SELECT * FROM split WHERE line_no <> 1 AND line_text <> '')"""

_IS_MISSING = "{v} IN ('', 'NA', 'NaN')"
_IS_INTEGER = (
    "(regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL)"
)
_IS_NUMBER = """(regexp_full_match({v}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND coalesce(isfinite(try_cast({v} AS DOUBLE)), false))"""

CSV_SCAN = f"""{_WITH_FIELDS},
texts AS (
    SELECT line_id, file_name, len(fields) = len(headings) AS fits,
           fields[list_position([lower(h) FOR h IN headings], 'x')] AS x_text,
           fields[list_position([lower(h) FOR h IN headings], 'y')] AS y_text
    FROM body LEFT JOIN headers USING (file_name))
SELECT line_id, file_name,
       CASE WHEN x_text IS NULL OR y_text IS NULL OR NOT fits THEN 'malformed'
            WHEN NOT ({_IS_MISSING.format(v="x_text")} OR {_IS_NUMBER.format(v="x_text")})
              OR NOT ({_IS_MISSING.format(v="y_text")} OR {_IS_NUMBER.format(v="y_text")}) THEN 'invalid'
            WHEN {_IS_MISSING.format(v="x_text")} OR {_IS_MISSING.format(v="y_text")} THEN 'missing'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN try_cast(x_text AS DOUBLE) END AS x,
       CASE WHEN status = 'ok' THEN try_cast(y_text AS DOUBLE) END AS y
FROM texts
"""

CSV_INFER_TYPES = f"""{_WITH_FIELDS},
declared AS (
    SELECT file_name, len(headings) AS width, unnest(range(len(headings)))::INT AS ordinal, unnest(headings) AS heading
    FROM headers),
cells AS (
    SELECT file_name, len(fields) AS width, unnest(range(len(fields)))::INT AS ordinal, unnest(fields) AS v FROM body),
counted AS (
    SELECT file_name, ordinal, heading,
           count(*) FILTER (NOT {_IS_MISSING.format(v="v")}) AS present_values,
           count(*) FILTER ({_IS_MISSING.format(v="v")}) AS missing_values,
           count(*) FILTER ({_IS_INTEGER.format(v="v")}) AS integers,
           count(*) FILTER ({_IS_NUMBER.format(v="v")}) AS numbers
    FROM declared LEFT JOIN cells USING (file_name, width, ordinal) GROUP BY ALL)
SELECT file_name, ordinal, if(heading = '', 'Unnamed: ' || ordinal, heading) AS column_name,
       CASE WHEN present_values = 0 THEN 'double' WHEN integers = present_values THEN 'bigint'
            WHEN numbers = present_values THEN 'double' ELSE 'string' END AS inferred_type,
       present_values, missing_values
FROM counted
"""
