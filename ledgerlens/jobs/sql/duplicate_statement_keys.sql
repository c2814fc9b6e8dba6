-- Company-periods delivered in two or more distinct lines: line and version counts and the winning line.
WITH profitandloss_lines AS (
    SELECT *, CASE WHEN regexp_extract(period_name, '([0-9]{4})', 1) <> ''
                   THEN CAST(regexp_extract(period_name, '([0-9]{4})', 1) AS INTEGER) END AS fiscal_year
    FROM (
        SELECT DISTINCT source_file, source_row,
               upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol,
               CASE
               WHEN year IS NULL OR trim(regexp_replace(year, '[\t\r\n]', '', 'g')) = '' THEN NULL
               WHEN upper(trim(regexp_replace(year, '[\t\r\n]', '', 'g'))) = 'TTM' THEN 'TTM'
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[A-Za-z]{3}-[0-9]{2}$') THEN
                   substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 1, 3) || ' ' || CAST(CASE WHEN CAST(substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                                  + CAST(substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 2) AS INTEGER) AS VARCHAR)
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[A-Za-z]{3}-[0-9]{4}$') THEN substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 1, 3) || ' ' || substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 4)
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[0-9]{4}$') THEN 'Mar ' || trim(regexp_replace(year, '[\t\r\n]', '', 'g'))
               ELSE trim(regexp_replace(year, '[\t\r\n]', '', 'g'))
           END AS period_name,
               CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(COALESCE(sales, total_income), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS revenue,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(expenses, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS expenses,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(operating_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS operating_profit,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(interest, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS interest,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(net_profit, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS net_profit,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(eps, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS eps,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(dividend_payout, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS dividend_payout_pct
        FROM profitandloss
    )
),
balancesheet_lines AS (
    SELECT *, CASE WHEN regexp_extract(period_name, '([0-9]{4})', 1) <> ''
                   THEN CAST(regexp_extract(period_name, '([0-9]{4})', 1) AS INTEGER) END AS fiscal_year
    FROM (
        SELECT DISTINCT source_file, source_row,
               upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol,
               CASE
               WHEN year IS NULL OR trim(regexp_replace(year, '[\t\r\n]', '', 'g')) = '' THEN NULL
               WHEN upper(trim(regexp_replace(year, '[\t\r\n]', '', 'g'))) = 'TTM' THEN 'TTM'
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[A-Za-z]{3}-[0-9]{2}$') THEN
                   substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 1, 3) || ' ' || CAST(CASE WHEN CAST(substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                                  + CAST(substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 2) AS INTEGER) AS VARCHAR)
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[A-Za-z]{3}-[0-9]{4}$') THEN substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 1, 3) || ' ' || substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 4)
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[0-9]{4}$') THEN 'Mar ' || trim(regexp_replace(year, '[\t\r\n]', '', 'g'))
               ELSE trim(regexp_replace(year, '[\t\r\n]', '', 'g'))
           END AS period_name,
               CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(equity_capital, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS equity_capital,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(reserves, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS reserves,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(COALESCE(borrowings, total_debt), '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS borrowings,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(other_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS other_liabilities,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(total_liabilities, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS total_liabilities,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(fixed_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS fixed_assets,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(cwip, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS cwip,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(investments, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS investments,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(other_asset, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS other_assets,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(total_assets, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS total_assets
        FROM balancesheet
    )
),
cashflow_lines AS (
    SELECT *, CASE WHEN regexp_extract(period_name, '([0-9]{4})', 1) <> ''
                   THEN CAST(regexp_extract(period_name, '([0-9]{4})', 1) AS INTEGER) END AS fiscal_year
    FROM (
        SELECT DISTINCT source_file, source_row,
               upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol,
               CASE
               WHEN year IS NULL OR trim(regexp_replace(year, '[\t\r\n]', '', 'g')) = '' THEN NULL
               WHEN upper(trim(regexp_replace(year, '[\t\r\n]', '', 'g'))) = 'TTM' THEN 'TTM'
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[A-Za-z]{3}-[0-9]{2}$') THEN
                   substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 1, 3) || ' ' || CAST(CASE WHEN CAST(substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                                  + CAST(substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 2) AS INTEGER) AS VARCHAR)
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[A-Za-z]{3}-[0-9]{4}$') THEN substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 1, 3) || ' ' || substr(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), 5, 4)
               WHEN regexp_matches(trim(regexp_replace(year, '[\t\r\n]', '', 'g')), '^[0-9]{4}$') THEN 'Mar ' || trim(regexp_replace(year, '[\t\r\n]', '', 'g'))
               ELSE trim(regexp_replace(year, '[\t\r\n]', '', 'g'))
           END AS period_name,
               CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(operating_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS operating_cash_flow,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(investing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS investing_cash_flow,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(financing_activity, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS financing_cash_flow,
           CASE WHEN regexp_matches(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\(.*\)$') THEN '-' || regexp_extract(regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g'), '^\((.*)\)$', 1) ELSE regexp_replace(trim(regexp_replace(net_cash_flow, '[\t\r\n]', '', 'g')), '[,₹]', '', 'g') END AS DECIMAL(18,2)) END AS net_cash_flow
        FROM cashflow
    )
)
SELECT 'profitandloss' AS table_name, symbol, fiscal_year, period_name, count(*) AS rows,
       count(DISTINCT (revenue, expenses, operating_profit, interest, net_profit, eps, dividend_payout_pct)) AS versions,
       arg_max(source_file, (source_file, source_row)) AS winning_file,
       arg_max(source_row, (source_file, source_row)) AS winning_row
FROM profitandloss_lines
WHERE fiscal_year IS NOT NULL AND period_name <> 'TTM'
GROUP BY symbol, fiscal_year, period_name
HAVING count(*) >= 2
UNION ALL
SELECT 'balancesheet' AS table_name, symbol, fiscal_year, period_name, count(*) AS rows,
       count(DISTINCT (equity_capital, reserves, borrowings, other_liabilities, total_liabilities, fixed_assets, cwip, investments, other_assets, total_assets)) AS versions,
       arg_max(source_file, (source_file, source_row)) AS winning_file,
       arg_max(source_row, (source_file, source_row)) AS winning_row
FROM balancesheet_lines
WHERE fiscal_year IS NOT NULL AND period_name <> 'TTM'
GROUP BY symbol, fiscal_year, period_name
HAVING count(*) >= 2
UNION ALL
SELECT 'cashflow' AS table_name, symbol, fiscal_year, period_name, count(*) AS rows,
       count(DISTINCT (operating_cash_flow, investing_cash_flow, financing_cash_flow, net_cash_flow)) AS versions,
       arg_max(source_file, (source_file, source_row)) AS winning_file,
       arg_max(source_row, (source_file, source_row)) AS winning_row
FROM cashflow_lines
WHERE fiscal_year IS NOT NULL AND period_name <> 'TTM'
GROUP BY symbol, fiscal_year, period_name
HAVING count(*) >= 2
