-- The loaded balance-sheet fact with the stored debt-to-equity ratio.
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
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS equity_capital,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS reserves,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS borrowings,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS other_liabilities,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS total_liabilities,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS fixed_assets,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS cwip,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS investments,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS other_assets,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS total_assets,
           source_file, source_row
    FROM balancesheet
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
           COALESCE(equity_capital, CAST(0 AS DECIMAL(18,2))) AS equity_capital,
           COALESCE(reserves, CAST(0 AS DECIMAL(18,2))) AS reserves,
           COALESCE(borrowings, CAST(0 AS DECIMAL(18,2))) AS borrowings,
           COALESCE(other_liabilities, CAST(0 AS DECIMAL(18,2))) AS other_liabilities,
           COALESCE(total_liabilities, CAST(0 AS DECIMAL(18,2))) AS total_liabilities,
           COALESCE(fixed_assets, CAST(0 AS DECIMAL(18,2))) AS fixed_assets,
           COALESCE(cwip, CAST(0 AS DECIMAL(18,2))) AS cwip,
           COALESCE(investments, CAST(0 AS DECIMAL(18,2))) AS investments,
           COALESCE(other_assets, CAST(0 AS DECIMAL(18,2))) AS other_assets,
           COALESCE(total_assets, CAST(0 AS DECIMAL(18,2))) AS total_assets
    FROM winners
)
SELECT symbol, fiscal_year, period_name, equity_capital, reserves, borrowings, other_liabilities, total_liabilities, fixed_assets, cwip, investments, other_assets, total_assets,
       CASE WHEN (equity_capital + reserves) = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST((borrowings) * 100 AS HUGEINT)) * sign(CAST((equity_capital + reserves) * 100 AS HUGEINT)) * ((abs(CAST((borrowings) * 100 AS HUGEINT)) * 200 + abs(CAST((equity_capital + reserves) * 100 AS HUGEINT))) // (2 * abs(CAST((equity_capital + reserves) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS debt_to_equity
FROM facts
