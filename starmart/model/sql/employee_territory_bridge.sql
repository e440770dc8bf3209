-- uses: keyed_assignments
SELECT DISTINCT employee_key, territory_key FROM keyed_assignments WHERE territory_key IS NOT NULL
