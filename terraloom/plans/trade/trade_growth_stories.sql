SELECT src_country, src_industry, dst_country, dst_industry, v1990 AS value_1990, v2000 / v1990 AS ratio_2000,
    v2010 / v2000 AS ratio_2010
FROM (
    SELECT src_country, src_industry, dst_country, dst_industry, sum(value) FILTER (flow_year = 1990) AS v1990,
        sum(value) FILTER (flow_year = 2000) AS v2000, sum(value) FILTER (flow_year = 2010) AS v2010
    FROM trade_flows
    WHERE kind = 'trade' AND isfinite(value) AND src_country IS NOT NULL AND src_industry <> 'Total'
        AND dst_industry <> 'Total'
    GROUP BY ALL
)
WHERE v1990 > 500 AND v2000 <> 0 AND v2010 / v2000 > 10
