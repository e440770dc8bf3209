-- uses: calendar_variants
SELECT * FROM calendar_variants WHERE variant <> 'data'
