-- The loaded profit-and-loss fact: cleaned lines of known companies, last line per company-period.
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
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS revenue,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS expenses,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS operating_profit,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS interest,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS net_profit,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS eps,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS dividend_payout_pct,
           source_file, source_row
    FROM profitandloss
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
           COALESCE(revenue, CAST(0 AS DECIMAL(18,2))) AS revenue,
           COALESCE(expenses, CAST(0 AS DECIMAL(18,2))) AS expenses,
           COALESCE(operating_profit, CAST(0 AS DECIMAL(18,2))) AS operating_profit,
           COALESCE(interest, CAST(0 AS DECIMAL(18,2))) AS interest,
           COALESCE(net_profit, CAST(0 AS DECIMAL(18,2))) AS net_profit,
           COALESCE(eps, CAST(0 AS DECIMAL(18,2))) AS eps,
           COALESCE(dividend_payout_pct, CAST(0 AS DECIMAL(18,2))) AS dividend_payout_pct
    FROM winners
)
SELECT symbol, fiscal_year, period_name, revenue, expenses, operating_profit, net_profit, eps, dividend_payout_pct,
       CASE WHEN revenue = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST(net_profit * 100 AS HUGEINT)) * sign(CAST(revenue * 100 AS HUGEINT)) * ((abs(CAST(net_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(revenue * 100 AS HUGEINT))) // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS net_profit_margin_pct,
       CASE WHEN revenue = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(CAST(sign(CAST(expenses * 100 AS HUGEINT)) * sign(CAST(revenue * 100 AS HUGEINT)) * ((abs(CAST(expenses * 100 AS HUGEINT)) * 20000 + abs(CAST(revenue * 100 AS HUGEINT))) // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS expense_ratio_pct
FROM facts
