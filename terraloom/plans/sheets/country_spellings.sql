SELECT iso3, replace(replace(lower(unnest(list_append(aliases, name))), ' ', ''), '’', '''') AS spelling
FROM countries
