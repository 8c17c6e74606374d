WITH used AS (
    SELECT *, make_date(mp_year, mp_month, 1) - DATE '2000-01-01' AS t
    FROM market_prices
    WHERE mkt_name IS NOT NULL AND cm_name IS NOT NULL AND mp_year BETWEEN 1 AND 9999
        AND mp_month BETWEEN 1 AND 12 AND isfinite(mp_price)
),
centred AS (
    SELECT *, t - avg(t) OVER same_month AS dt, mp_price - avg(mp_price) OVER same_month AS dy
    FROM used WINDOW same_month AS (PARTITION BY mkt_name, cm_name, mp_month)
),
fitted AS (
    SELECT *, dy - dt * coalesce(sum(dt * dy) OVER series / nullif(sum(dt * dt) OVER series, 0), 0) AS residual
    FROM centred WINDOW series AS (PARTITION BY mkt_name, cm_name)
),
scaled AS (SELECT *, sqrt(avg(residual ** 2) OVER (PARTITION BY mkt_name, cm_name)) AS rmse FROM fitted),
counted AS (
    SELECT *, count(*) FILTER (abs(residual) < rmse) OVER (PARTITION BY mkt_name, cm_name, mp_month) AS n_close
    FROM scaled
)
SELECT *,
    rmse > 1e-6 AND count(DISTINCT mp_month) FILTER (n_close >= 3) OVER (PARTITION BY mkt_name, cm_name) = 12
        AS qualifies
FROM counted
