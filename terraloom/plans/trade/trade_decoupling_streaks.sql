WITH sold AS (
    SELECT src_country AS country, src_industry AS industry, flow_year, sum(value ORDER BY value) AS production
    FROM trade_flows WHERE kind = 'trade' AND isfinite(value) GROUP BY ALL
),
emitted AS (
    SELECT dst_country AS country, dst_industry AS industry, flow_year, sum(value ORDER BY value) AS co2
    FROM trade_flows WHERE kind = 'impact' AND contains(category, 'CO2') AND isfinite(value) GROUP BY ALL
),
sums AS (SELECT * FROM sold JOIN emitted USING (country, industry, flow_year) WHERE country <> 'ROW'),
classified AS (
    SELECT now.*, now.production / nullif(past.production, 0) - 1 AS production_change,
        now.co2 / nullif(past.co2, 0) - 1 AS co2_change,
        CASE WHEN past.flow_year IS NULL THEN 'start record'
            WHEN coalesce(production_change, 0) = 0 OR coalesce(co2_change, 0) = 0 THEN 'Rare case: world stable'
            ELSE 'Production ' || if(production_change > 0, 'up', 'down')
                || ', emissions ' || if(co2_change > 0, 'up', 'down') END AS trend
    FROM sums now
    LEFT JOIN sums past
        ON past.country = now.country AND past.industry = now.industry AND past.flow_year = now.flow_year - 1
),
runs AS (
    SELECT *, flow_year - row_number() OVER (PARTITION BY country, industry, trend ORDER BY flow_year) AS run
    FROM classified
)
SELECT * EXCLUDE (run),
    (row_number() OVER (PARTITION BY country, industry, trend, run ORDER BY flow_year))::INTEGER AS streak
FROM runs
