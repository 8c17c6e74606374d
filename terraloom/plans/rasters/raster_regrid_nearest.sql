SELECT layer, band, out_row::INTEGER AS out_row, out_col::INTEGER AS out_col, reading AS value
FROM {{cleaned_pixels}}
JOIN range(1800) target_rows(out_row) ON px_row = floor(2.5 * (out_row + 0.5))
JOIN range(3600) target_cols(out_col) ON px_col = floor(2.5 * (out_col + 0.5))
