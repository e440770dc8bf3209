-- uses: headline_figures
SELECT * EXCLUDE (year) FROM headline_figures WHERE selection IS NOT NULL
