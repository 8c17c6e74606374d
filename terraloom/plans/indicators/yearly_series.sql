WITH known AS (SELECT * FROM {{country_values}} WHERE obs_year BETWEEN 1999 AND 2016),
years AS (
    SELECT *, unnest(range(1999, 2017))::INTEGER AS obs_year
    FROM (SELECT edition_id, iso3, indicator, min(obs_year) AS first_year FROM known GROUP BY ALL)
),
padded AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY edition_id, iso3, indicator ORDER BY obs_year) AS level
    FROM years LEFT JOIN known USING (edition_id, iso3, indicator, obs_year)
)
SELECT edition_id, iso3, indicator, obs_year, first_year, value, value - lag(value) OVER series AS abs_change,
    level / nullif(lag(level) OVER series, 0) - 1 AS pct_change
FROM padded
WINDOW series AS (PARTITION BY edition_id, iso3, indicator ORDER BY obs_year)
