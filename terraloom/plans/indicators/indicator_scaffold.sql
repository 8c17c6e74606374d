SELECT edition_id, iso3, obs_year,
    max(value) FILTER (indicator = 'gdp') AS gdp,
    max(value) FILTER (indicator = 'net_migration') AS net_migration,
    max(value) FILTER (indicator = 'electricity_share') AS electricity_share,
    max(value) FILTER (indicator = 'internet_share') AS internet_share,
    max(pct_change) FILTER (indicator = 'renewable_share') AS renewable_share_change,
    max(pct_change) FILTER (indicator = 'imports') AS imports_change,
    max(pct_change) FILTER (indicator = 'industry_value') AS industry_value_change
FROM {{yearly_series}}
GROUP BY ALL
