-- Statement lines whose cleaned symbol is not a loaded company, counted per table and symbol.
WITH comp AS (
    SELECT upper(trim(regexp_replace(id, '[\t\r\n]', '', 'g'))) AS symbol,
           trim(regexp_replace(company_name, '[\t\r\n]', '', 'g')) AS t,
           source_file, source_row
    FROM companies
), latest AS (
    SELECT symbol, CASE WHEN t = '' OR t IN ('NULL', 'Null', 'null', 'None', 'none', 'nan') THEN NULL ELSE t END
           AS company_name
    FROM comp
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY source_file DESC, source_row DESC) = 1
), known AS (
    SELECT symbol FROM latest
    WHERE company_name IS NOT NULL AND length(company_name) <= 255 AND length(symbol) <= 20
), lines AS (
    SELECT DISTINCT 'profitandloss' AS table_name, company_id, source_file, source_row FROM profitandloss
    UNION ALL SELECT DISTINCT 'balancesheet', company_id, source_file, source_row FROM balancesheet
    UNION ALL SELECT DISTINCT 'cashflow', company_id, source_file, source_row FROM cashflow
), cleaned AS (
    SELECT table_name, upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol FROM lines
)
SELECT table_name, symbol, count(*) AS rows
FROM cleaned
WHERE symbol IS NULL OR symbol NOT IN (SELECT symbol FROM known)
GROUP BY table_name, symbol
