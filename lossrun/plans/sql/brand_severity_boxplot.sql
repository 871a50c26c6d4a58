WITH brands AS (
    SELECT veh_brand, row_number() OVER (ORDER BY count(*) DESC, veh_brand)::INTEGER AS volume_rank
    FROM policies WHERE veh_brand IS NOT NULL GROUP BY veh_brand QUALIFY volume_rank <= 8
), points AS (
    SELECT veh_brand, ln(1 + avg_severity) AS x FROM {{analytical_table}} WHERE avg_severity > -1
), boxes AS (
    SELECT veh_brand, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75, q25 - 1.5 * (q75 - q25) AS low,
        q75 + 1.5 * (q75 - q25) AS high
    FROM points GROUP BY veh_brand
)
SELECT veh_brand, volume_rank, count(*) AS n_claimants, q25, q50, q75,
    min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
    count(*) FILTER (x NOT BETWEEN low AND high) AS n_outliers
FROM points JOIN brands USING (veh_brand) JOIN boxes USING (veh_brand)
GROUP BY ALL
