PIVOT (
    SELECT book_id, sheet, col_no, iso3, name AS country_name, 'yr_' || obs_year AS heading, value
    FROM {{emissions_sheet_cleanup}}
    JOIN (SELECT spelling, min(iso3) AS iso3 FROM {{country_spellings}} GROUP BY ALL)
        ON spelling = replace(replace(lower(entity), ' ', ''), '’', '''')
    JOIN countries USING (iso3)
)
ON heading IN (
    'yr_1999', 'yr_2000', 'yr_2001', 'yr_2002', 'yr_2003', 'yr_2004', 'yr_2005', 'yr_2006', 'yr_2007',
    'yr_2008', 'yr_2009', 'yr_2010', 'yr_2011', 'yr_2012', 'yr_2013', 'yr_2014', 'yr_2015'
)
USING max(value)
