WITH used AS (SELECT * FROM {{price_residuals}} WHERE qualifies),
months AS (
    SELECT mkt_name, cm_name, mp_month, count(*) AS n, count(DISTINCT mp_year) AS n_years, avg(t) AS mid_t,
        avg(mp_price) AS mid_price, covar_pop(mp_price, t) AS covariance, var_pop(t) AS variance
    FROM used WHERE abs(residual) < rmse
    GROUP BY ALL
),
trends AS (
    SELECT mkt_name, cm_name, sum(n)::BIGINT AS n_inliers, sum(n * covariance) / sum(n * variance) AS daily_trend
    FROM months GROUP BY ALL HAVING max(n_years) > 1
),
levels AS (SELECT *, mid_price - daily_trend * mid_t AS level FROM months JOIN trends USING (mkt_name, cm_name)),
listed AS (SELECT mkt_name, cm_name, list(level ORDER BY mp_month) AS month_levels FROM levels GROUP BY ALL)
SELECT mkt_name, cm_name, count(*) AS n_rows, n_inliers, daily_trend, month_levels,
    sqrt(avg((mp_price - daily_trend * t - level) ** 2)) AS rmse
FROM used JOIN levels USING (mkt_name, cm_name, mp_month) JOIN listed USING (mkt_name, cm_name)
GROUP BY ALL
