-- uses: headline_figures
SELECT * EXCLUDE (selection, year) FROM headline_figures WHERE selection = 'none'
