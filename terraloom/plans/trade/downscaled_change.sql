SELECT iso3, region, sector, coalesce(sum(trade_value) FILTER (census_year = 1990), 0) AS value_1990,
    coalesce(sum(trade_value) FILTER (census_year = 2000), 0) AS value_2000,
    CASE WHEN value_1990 <> 0 THEN value_2000 / value_1990 - 1 WHEN value_2000 = 0 THEN -1 ELSE 9999 END
        AS relative_change
FROM {{trade_downscaling}}
GROUP BY iso3, region, sector
