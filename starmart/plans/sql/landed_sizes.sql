-- uses: check_source_keys, reconcile_sources
SELECT sized.table_name[:2] AS source, sized.table_name[4:] AS table_name, sized.n_rows, n_only_here
FROM check_source_keys sized
LEFT JOIN reconcile_sources compared
       ON compared.source || '_' || compared.table_name = sized.table_name
