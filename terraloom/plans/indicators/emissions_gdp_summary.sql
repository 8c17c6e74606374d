WITH ends AS (
    SELECT edition_id, iso3, indicator, start_year || '-' || end_year AS summary_years,
        max(value) FILTER (obs_year = start_year) AS opening, max(value) FILTER (obs_year = end_year) AS closing
    FROM (
        SELECT *, if(indicator = 'gdp', coalesce(gdp_start_year, 2000), 2000) AS start_year,
            CASE indicator WHEN 'gdp' THEN coalesce(gdp_end_year, 2015) WHEN 'co2_territorial' THEN 2015
                WHEN 'co2_consumption' THEN 2014 END AS end_year
        FROM {{country_values}} JOIN countries USING (iso3)
    )
    WHERE end_year IS NOT NULL
    GROUP BY ALL
)
SELECT edition_id, iso3, indicator, summary_years, closing - opening AS abs_change,
    closing / nullif(opening, 0) - 1 AS pct_change, min(pct_change) OVER everyone AS min_pct_change,
    max(pct_change) OVER everyone AS max_pct_change
FROM ends
WINDOW everyone AS (PARTITION BY edition_id, indicator)
