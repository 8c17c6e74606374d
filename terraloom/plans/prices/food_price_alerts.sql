SELECT line_id, mkt_name, cm_name, mp_year, mp_month, mp_price,
    CASE WHEN qualifies THEN residual / rmse END AS deviation,
    CASE WHEN deviation < 0.25 THEN 'white' WHEN deviation < 1 THEN 'yellow' WHEN deviation < 2 THEN 'orange'
        WHEN deviation >= 2 THEN 'red' END AS alert
FROM {{price_residuals}}
