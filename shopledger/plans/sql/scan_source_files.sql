, landed AS (
  SELECT DISTINCT path, 'bank' AS kind FROM statement_files
  UNION SELECT DISTINCT path, 'tpa' FROM terminal_files
  UNION SELECT DISTINCT path, 'sales' FROM report_pages
  UNION SELECT DISTINCT path, 'sales' FROM workbook_rows
),
named AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file, kind FROM landed)
SELECT path, file, kind,
       CASE WHEN kind = 'sales'
            THEN starts_with(file, 'Vendas') AND NOT starts_with(file, '~$') AND (lower(file) LIKE '%.pdf' OR lower(file) LIKE '%.xlsx')
            ELSE lower(file) LIKE '%.csv' END AS selected,
       CASE kind WHEN 'bank' THEN regexp_matches(file, '^CGD_Conta_Extracto.*\.csv$', 'i')
                 WHEN 'tpa' THEN regexp_matches(file, '^TPA_Consulta_Movimento.*\.csv$', 'i')
                 ELSE regexp_matches(file, '^Vendas.*\.pdf$', 'i') END AS strict
FROM named
