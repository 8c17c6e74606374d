SELECT book_id, sheet, row_no, sheet[1:3] AS iso3, texts[[0, c]] AS country, texts[[m - 1, c + 1]] AS year_text,
    texts[[row_no, c]] AS crop, numbers[[row_no, c + 1]] AS crop_area,
    [round_even(numbers[[row_no, c + step::INTEGER]], 0) FOR step IN range(2, 14)] AS months
FROM (SELECT *, unnest(range(m + 2, h))::INTEGER AS row_no FROM {{calendar_layouts}})
WHERE crop IS NOT NULL
