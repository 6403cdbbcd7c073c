-- The enclosing statement's lines with their unquoted fields, or null if the quoting is broken.
-- cells holds the same fields with every missing value as null.
SELECT *, [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') THEN field END
           FOR field IN fields] AS cells
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END
               FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM lines
)
