-- uses: headline_figures
SELECT * EXCLUDE (selection) FROM headline_figures WHERE year IS NOT NULL
