-- Every field of the well-formed lines, with its typed value written as text.
-- uses: csv_lines
SELECT feed, line_id, column_name,
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS unquoted,
    nullif(if(kind = 'text', unquoted, trim(unquoted, ' ')), '') AS content,
    CASE
        WHEN kind = 'text' THEN content
        WHEN kind = 'integer' AND regexp_full_match(content, '-?\d+')
            THEN try_cast(content AS BIGINT)::VARCHAR
        WHEN kind = 'decimal' AND regexp_full_match(content, '-?\d{1,9}(\.\d{1,9})?')
            THEN try_cast(content AS DECIMAL(18, 9))::VARCHAR
        WHEN kind = 'time' AND content NOT LIKE '0000%' AND content[12:13] < '24'
            AND regexp_full_match(content, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(content AS TIMESTAMP)::VARCHAR
    END AS typed,
    content IS NOT NULL AND typed IS NULL AS is_invalid
FROM (
    SELECT feed, line_id, unnest(names) AS column_name, unnest(kinds) AS kind,
    unnest(fields) AS field
    FROM csv_lines
    WHERE fields IS NOT NULL
)
