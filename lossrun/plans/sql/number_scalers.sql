-- Each numeric feature's median, and its mean and deviation once gaps take that median.
SELECT name, any_value(fill) AS fill, avg(filled) AS mean,
    CASE WHEN min(filled) < max(filled) THEN stddev_pop(filled) END AS sd
FROM (
    SELECT name, fill, coalesce(value, fill) AS filled
    FROM {{policy_numbers}}
    JOIN (SELECT name, median(value) AS fill FROM {{policy_numbers}} GROUP BY name) USING (name)
)
GROUP BY name
