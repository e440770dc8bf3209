-- Each date text of the sheets with the time it stands for.
SELECT cell_text, count(*) AS n_cells, any_value(parsed) AS parsed
FROM (
    SELECT cell_text,
           regexp_replace(cell_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare,
           regexp_extract(bare, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})'
                                || '(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?)?$',
                          ['d', 'h', 'm', 's', 'fraction']) AS piece,
           try_strptime(piece['d'], ['%Y-%m-%d', '%m/%d/%Y']) AS midnight,
           ('0' || piece['h'])::INT AS h, ('0' || piece['m'])::INT AS m,
           ('0' || piece['s'])::INT AS s,
           CASE WHEN year(midnight) >= 1 AND h < 24 AND m < 60 AND s < 60
                THEN midnight + to_seconds(h * 3600 + m * 60 + s)
                              + to_microseconds(rpad(piece['fraction'], 6, '0')::INT) END AS parsed
    FROM (SELECT unnest([order_date, shipped_date, required_date]) AS cell_text FROM xl_orders)
    WHERE cell_text IS NOT NULL
)
GROUP BY cell_text
