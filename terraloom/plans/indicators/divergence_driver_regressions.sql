WITH ratios AS (
    SELECT edition_id, indicator, iso3,
        max(value) FILTER (obs_year = 2015) / nullif(max(value) FILTER (obs_year = 2000), 0) AS y
    FROM {{country_values}} GROUP BY ALL HAVING y IS NOT NULL
),
predictors AS (
    SELECT edition_id, iso3, (2 - co2.y) * gdp.y - co2.y + gdp.y AS x
    FROM ratios gdp JOIN ratios co2 USING (edition_id, iso3)
    WHERE gdp.indicator = 'gdp' AND co2.indicator = 'co2_territorial'
),
points AS (
    SELECT *, row_number() OVER (PARTITION BY edition_id, indicator ORDER BY md5(iso3)) <= 30 AS held_out
    FROM predictors JOIN ratios USING (edition_id, iso3)
),
fitted AS (
    SELECT *, regr_intercept(y, x) FILTER (NOT held_out) OVER fit + regr_slope(y, x) FILTER (NOT held_out) OVER fit * x
        AS predicted
    FROM points WINDOW fit AS (PARTITION BY edition_id, indicator)
),
scored AS (
    SELECT edition_id, indicator, count(iso3) AS n_countries, coalesce(n_all, 0) - count(iso3) AS n_skipped,
        CASE WHEN n_countries >= 32 THEN list(iso3 ORDER BY iso3) FILTER (held_out) END AS test_countries,
        CASE WHEN count(DISTINCT x) FILTER (NOT held_out) > 1 AND count(DISTINCT y) FILTER (held_out) > 1
            THEN 1 - avg((y - predicted) ** 2) FILTER (held_out) / var_pop(y) FILTER (held_out) END AS r_squared
    FROM (
        SELECT DISTINCT edition_id, indicator FROM indicator_records WHERE indicator NOT IN ('gdp', 'co2_territorial')
    )
    LEFT JOIN (SELECT edition_id, count(*) AS n_all FROM predictors GROUP BY ALL) USING (edition_id)
    LEFT JOIN fitted USING (edition_id, indicator)
    GROUP BY edition_id, indicator, n_all
)
SELECT *, CASE WHEN r_squared < 1 AND n_skipped < 40 THEN row_number() OVER (
        PARTITION BY edition_id, r_squared < 1 AND n_skipped < 40 ORDER BY r_squared DESC, indicator
    ) END::INTEGER AS fit_rank
FROM scored
