-- Delivered lines that start with a policy number, as trimmed texts and as the numbers they spell.
SELECT *, list_transform(texts, lambda text: CASE
        WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE) END) AS numbers
FROM (
    SELECT line_id, feed,
        list_transform(string_split(raw_line, ','), lambda text: nullif(trim(text, ' '), ''))
            AS texts
    FROM extract_lines
)
WHERE regexp_full_match(texts[1], '[0-9]{1,18}')
