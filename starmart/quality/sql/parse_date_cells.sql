-- uses: sheet_dates
SELECT cell_text, parsed, n_cells FROM sheet_dates
