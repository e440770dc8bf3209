-- uses: order_details
SELECT * EXCLUDE (position)
FROM order_details
WHERE year(date_value) = 2023
  AND employee IN ('Ilvane Torvessik', 'Brusko Maldrevi', 'Oshenna Quillbrand', 'Perrow Zandelith')
  AND region_name IN ('Calvessa', 'Dorrowmere')
  AND territory_name IN ('Velmorrin', 'Tashkerry', 'Ondrevale')
