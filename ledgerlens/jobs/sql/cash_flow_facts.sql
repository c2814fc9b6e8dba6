-- The loaded cash-flow fact with free cash flow.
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
    SELECT upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol,
           year, trim(regexp_replace(year, '[\t\r\n]', '', 'g')) AS t,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS operating_cash_flow,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS investing_cash_flow,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS financing_cash_flow,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS net_cash_flow,
           source_file, source_row
    FROM cashflow
), periods AS (
    SELECT *,
           CASE
               WHEN year IS NULL OR t = '' THEN NULL
               WHEN upper(t) = 'TTM' THEN 'TTM'
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{2}$') THEN
                   substr(t, 1, 3) || ' ' || CAST(CASE WHEN CAST(substr(t, 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                                  + CAST(substr(t, 5, 2) AS INTEGER) AS VARCHAR)
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{4}$') THEN substr(t, 1, 3) || ' ' || substr(t, 5, 4)
               WHEN regexp_matches(t, '^[0-9]{4}$') THEN 'Mar ' || t
               ELSE t
           END AS period_name
    FROM lines
), loadable AS (
    SELECT *, CAST(regexp_extract(period_name, '([0-9]{4})', 1) AS INTEGER) AS fiscal_year
    FROM periods
    WHERE period_name IS NOT NULL AND period_name <> 'TTM' AND regexp_extract(period_name, '([0-9]{4})', 1) <> ''
      AND symbol IN (SELECT symbol FROM known)
), winners AS (
    SELECT * FROM loadable
    QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_year, period_name
                               ORDER BY source_file DESC, source_row DESC) = 1
), facts AS (
    SELECT symbol, fiscal_year, period_name,
           COALESCE(operating_cash_flow, CAST(0 AS DECIMAL(18,2))) AS operating_cash_flow,
           COALESCE(investing_cash_flow, CAST(0 AS DECIMAL(18,2))) AS investing_cash_flow,
           COALESCE(financing_cash_flow, CAST(0 AS DECIMAL(18,2))) AS financing_cash_flow,
           COALESCE(net_cash_flow, CAST(0 AS DECIMAL(18,2))) AS net_cash_flow
    FROM winners
)
SELECT symbol, fiscal_year, period_name, operating_cash_flow, investing_cash_flow, financing_cash_flow, net_cash_flow,
       CAST(operating_cash_flow + investing_cash_flow AS DECIMAL(18,2)) AS free_cash_flow
FROM facts
