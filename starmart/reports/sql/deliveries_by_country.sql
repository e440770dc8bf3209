-- uses: country_stats
SELECT country_region, delivered, position FROM country_stats
