PIVOT (
    SELECT edition_id, indicator, iso3, country, 'yr_' || obs_year AS heading, value
    FROM {{country_values}} WHERE obs_year BETWEEN 1999 AND 2016
)
ON heading IN (
    'yr_1999', 'yr_2000', 'yr_2001', 'yr_2002', 'yr_2003', 'yr_2004', 'yr_2005', 'yr_2006', 'yr_2007',
    'yr_2008', 'yr_2009', 'yr_2010', 'yr_2011', 'yr_2012', 'yr_2013', 'yr_2014', 'yr_2015', 'yr_2016'
)
USING first(value)
