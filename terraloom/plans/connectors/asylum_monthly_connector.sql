SELECT concat_ws('_', country, month_end, value_type) AS uid, *
FROM (
    SELECT last_day(make_date(obs_year, obs_month, 1)) AS month_end, country, side AS value_type,
        coalesce(sum(value), 0)::BIGINT AS num_people, count(value) < count(*) AS some_stats_confidential
    FROM {{asylum_requests}}
    WHERE obs_year BETWEEN 1999 AND 2018
    GROUP BY ALL
)
ORDER BY month_end DESC, uid
LIMIT 1000000
