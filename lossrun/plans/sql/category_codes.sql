-- Each category's place in sorted order, and the most frequent category of its column.
SELECT name, category, code,
    first_value(code) OVER by_frequency AS mode_code,
    first_value(category) OVER by_frequency AS mode
FROM (
    SELECT name, category, count(*) AS n,
        row_number() OVER (
            PARTITION BY name
            ORDER BY CASE WHEN name = 'veh_power' THEN category::INTEGER END, category
        )::INTEGER - 1 AS code
    FROM {{policy_categories}}
    WHERE category IS NOT NULL
    GROUP BY name, category
)
WINDOW by_frequency AS (PARTITION BY name ORDER BY n DESC, code)
