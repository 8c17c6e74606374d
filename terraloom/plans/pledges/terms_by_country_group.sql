SELECT group_kind, group_name, term, count(*) AS n_mentions
FROM {{term_mentions}}
JOIN (UNPIVOT countries ON region_group, income_group INTO NAME group_kind VALUE group_name) ON iso3 = country
GROUP BY ALL
