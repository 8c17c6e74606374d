WITH used AS (SELECT * FROM trade_flows WHERE kind = 'trade' AND src_country IS NOT NULL)
SELECT flow_year, src_country, dst_country, coalesce(sum(value) FILTER (isfinite(value)), 0) AS total_value,
    count(*) FILTER (isfinite(value)) AS n_flows
FROM (SELECT DISTINCT flow_year FROM used)
CROSS JOIN (SELECT DISTINCT src_country FROM used)
CROSS JOIN (SELECT DISTINCT dst_country FROM used)
LEFT JOIN used USING (flow_year, src_country, dst_country)
GROUP BY ALL
