-- Per statement table: rows read, exact copies, rejected, superseded and loaded in one full load.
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
), profitandloss_lines AS (
    SELECT DISTINCT source_file, source_row,
           upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol,
           year, trim(regexp_replace(year, '[\t\r\n]', '', 'g')) AS t
    FROM profitandloss
), profitandloss_keyed AS (
    SELECT *, CASE WHEN regexp_extract(period_name, '([0-9]{4})', 1) <> ''
                   THEN CAST(regexp_extract(period_name, '([0-9]{4})', 1) AS INTEGER) END AS fiscal_year
    FROM (SELECT *, CASE
               WHEN year IS NULL OR t = '' THEN NULL
               WHEN upper(t) = 'TTM' THEN 'TTM'
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{2}$') THEN
                   substr(t, 1, 3) || ' ' || CAST(CASE WHEN CAST(substr(t, 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                                  + CAST(substr(t, 5, 2) AS INTEGER) AS VARCHAR)
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{4}$') THEN substr(t, 1, 3) || ' ' || substr(t, 5, 4)
               WHEN regexp_matches(t, '^[0-9]{4}$') THEN 'Mar ' || t
               ELSE t
           END AS period_name FROM profitandloss_lines)
), profitandloss_flagged AS (
    SELECT *, (period_name IS NULL OR period_name = 'TTM' OR fiscal_year IS NULL
               OR symbol IS NULL OR symbol NOT IN (SELECT symbol FROM known)) AS rejected
    FROM profitandloss_keyed
), profitandloss_counts AS (
    SELECT 'profitandloss' AS table_name,
           (SELECT count(*) FROM profitandloss) AS rows_read,
           count(*) AS distinct_rows,
           count(*) FILTER (WHERE rejected) AS rejected,
           count(DISTINCT (symbol, fiscal_year, period_name)) FILTER (WHERE NOT rejected) AS loaded
    FROM profitandloss_flagged), balancesheet_lines AS (
    SELECT DISTINCT source_file, source_row,
           upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol,
           year, trim(regexp_replace(year, '[\t\r\n]', '', 'g')) AS t
    FROM balancesheet
), balancesheet_keyed AS (
    SELECT *, CASE WHEN regexp_extract(period_name, '([0-9]{4})', 1) <> ''
                   THEN CAST(regexp_extract(period_name, '([0-9]{4})', 1) AS INTEGER) END AS fiscal_year
    FROM (SELECT *, CASE
               WHEN year IS NULL OR t = '' THEN NULL
               WHEN upper(t) = 'TTM' THEN 'TTM'
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{2}$') THEN
                   substr(t, 1, 3) || ' ' || CAST(CASE WHEN CAST(substr(t, 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                                  + CAST(substr(t, 5, 2) AS INTEGER) AS VARCHAR)
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{4}$') THEN substr(t, 1, 3) || ' ' || substr(t, 5, 4)
               WHEN regexp_matches(t, '^[0-9]{4}$') THEN 'Mar ' || t
               ELSE t
           END AS period_name FROM balancesheet_lines)
), balancesheet_flagged AS (
    SELECT *, (period_name IS NULL OR period_name = 'TTM' OR fiscal_year IS NULL
               OR symbol IS NULL OR symbol NOT IN (SELECT symbol FROM known)) AS rejected
    FROM balancesheet_keyed
), balancesheet_counts AS (
    SELECT 'balancesheet' AS table_name,
           (SELECT count(*) FROM balancesheet) AS rows_read,
           count(*) AS distinct_rows,
           count(*) FILTER (WHERE rejected) AS rejected,
           count(DISTINCT (symbol, fiscal_year, period_name)) FILTER (WHERE NOT rejected) AS loaded
    FROM balancesheet_flagged), cashflow_lines AS (
    SELECT DISTINCT source_file, source_row,
           upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol,
           year, trim(regexp_replace(year, '[\t\r\n]', '', 'g')) AS t
    FROM cashflow
), cashflow_keyed AS (
    SELECT *, CASE WHEN regexp_extract(period_name, '([0-9]{4})', 1) <> ''
                   THEN CAST(regexp_extract(period_name, '([0-9]{4})', 1) AS INTEGER) END AS fiscal_year
    FROM (SELECT *, CASE
               WHEN year IS NULL OR t = '' THEN NULL
               WHEN upper(t) = 'TTM' THEN 'TTM'
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{2}$') THEN
                   substr(t, 1, 3) || ' ' || CAST(CASE WHEN CAST(substr(t, 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                                  + CAST(substr(t, 5, 2) AS INTEGER) AS VARCHAR)
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{4}$') THEN substr(t, 1, 3) || ' ' || substr(t, 5, 4)
               WHEN regexp_matches(t, '^[0-9]{4}$') THEN 'Mar ' || t
               ELSE t
           END AS period_name FROM cashflow_lines)
), cashflow_flagged AS (
    SELECT *, (period_name IS NULL OR period_name = 'TTM' OR fiscal_year IS NULL
               OR symbol IS NULL OR symbol NOT IN (SELECT symbol FROM known)) AS rejected
    FROM cashflow_keyed
), cashflow_counts AS (
    SELECT 'cashflow' AS table_name,
           (SELECT count(*) FROM cashflow) AS rows_read,
           count(*) AS distinct_rows,
           count(*) FILTER (WHERE rejected) AS rejected,
           count(DISTINCT (symbol, fiscal_year, period_name)) FILTER (WHERE NOT rejected) AS loaded
    FROM cashflow_flagged
)
SELECT table_name, rows_read, rows_read - distinct_rows AS exact_copies, rejected,
       distinct_rows - rejected - loaded AS superseded, loaded, loaded AS inserted, CAST(0 AS BIGINT) AS updated
FROM (SELECT * FROM profitandloss_counts UNION ALL SELECT * FROM balancesheet_counts
      UNION ALL SELECT * FROM cashflow_counts)
