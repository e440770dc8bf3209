-- uses: text_ids
SELECT cell_text, parsed, n_cells FROM text_ids
