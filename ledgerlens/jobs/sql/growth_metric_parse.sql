-- Growth strings as (id, symbol, metric, years, value): one row per analysis row and metric.
WITH long AS (
    SELECT id, company_id, 'compounded_sales_growth' AS metric, compounded_sales_growth AS v FROM analysis
    UNION ALL SELECT id, company_id, 'compounded_profit_growth', compounded_profit_growth FROM analysis
    UNION ALL SELECT id, company_id, 'stock_price_cagr', stock_price_cagr FROM analysis
    UNION ALL SELECT id, company_id, 'roe', roe FROM analysis
), parsed AS (
    SELECT id, upper(trim(regexp_replace(company_id, '[\t\r\n]', '', 'g'))) AS symbol, metric,
           regexp_matches(v, '(?i)^\s*([0-9]+)\s*years?\s*:\s*([+-]?[0-9]+(\.[0-9]+)?)\s*%\s*$') AS ok,
           regexp_extract(v, '(?i)^\s*([0-9]+)\s*years?\s*:\s*([+-]?[0-9]+(\.[0-9]+)?)\s*%\s*$', 1) AS y,
           regexp_extract(v, '(?i)^\s*([0-9]+)\s*years?\s*:\s*([+-]?[0-9]+(\.[0-9]+)?)\s*%\s*$', 2) AS n
    FROM long
)
SELECT id, symbol, metric,
       CASE WHEN ok THEN CAST(y AS INTEGER) END AS years,
       CASE WHEN ok THEN CAST(n AS DOUBLE) / 100.0 END AS value
FROM parsed
