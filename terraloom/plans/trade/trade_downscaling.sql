WITH sectors AS (SELECT DISTINCT unnest(targets) AS sector FROM code_lists WHERE list_name = 'census_industry'),
staffed AS (
    SELECT iso3, region, census_year, sector,
        coalesce(sum(100 * len([t FOR t IN targets IF t = sector]) / nullif(list_count(targets), 0)), 0) AS workers
    FROM {{census_persons}}, sectors
    WHERE census_year IN (1990, 2000) AND sector IS NOT NULL
    GROUP BY ALL
),
shared AS (
    SELECT *, coalesce(workers / nullif(sum(workers) OVER (PARTITION BY iso3, census_year, sector), 0), 0) AS share
    FROM staffed
),
national AS (
    SELECT dst_country AS iso3, flow_year AS census_year, dst_industry AS sector,
        sum(value) FILTER (kind = 'trade') AS traded,
        sum(value) FILTER (kind = 'impact' AND contains(category, 'CO2')) AS emitted
    FROM trade_flows WHERE isfinite(value)
    GROUP BY ALL
)
SELECT shared.*, share * coalesce(traded, 0) AS trade_value, share * coalesce(emitted, 0) AS co2
FROM shared LEFT JOIN national USING (iso3, census_year, sector)
