-- uses: calendar_variants
SELECT * EXCLUDE (variant) FROM calendar_variants WHERE variant = 'data'
