SELECT line_id, row_number() OVER (ORDER BY line_id) AS row_no,
    CASE WHEN row_no <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS half
FROM market_prices
