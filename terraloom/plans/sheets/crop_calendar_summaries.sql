SELECT book_id, sheet, texts[[0, c]] AS country, numbers[[h, c + 1]] AS harvested_area,
    numbers[[h + 1, c + 1]] AS irrigated_area, numbers[[h + 2, c + 1]] AS crop_intensity,
    numbers[[h + 3, c + 1]] AS equipped_area, numbers[[h + 4, c + 1]] AS irrigated_share,
    numbers[[h + 5, c + 1]] AS equipped_total,
    [round_even(numbers[[h + 1, c + step::INTEGER]], 0) FOR step IN range(2, 14)] AS irrigated_by_month,
    texts[[n + 1, c]] AS narrative
FROM {{calendar_layouts}}
