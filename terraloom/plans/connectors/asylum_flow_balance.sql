SELECT country, obs_year, obs_month,
    coalesce(sum(value) FILTER (side = 'country_of_origin'), 0)::BIGINT AS fleeing,
    coalesce(sum(value) FILTER (side = 'country_of_asylum'), 0)::BIGINT AS arriving
FROM {{asylum_requests}}
GROUP BY ALL
