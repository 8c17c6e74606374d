SELECT recipient_iso3, obs_year, name AS country_name, count(*) AS n_projects, sum(usd_current) AS total_usd
FROM {{investment_projects}} LEFT JOIN countries ON iso3 = recipient_iso3
WHERE recipient_iso3 IS NOT NULL AND obs_year IS NOT NULL
GROUP BY ALL
