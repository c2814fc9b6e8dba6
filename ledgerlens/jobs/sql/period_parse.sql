-- Each distinct raw period with its standard form, both fiscal-year rules, a status and its row count.
WITH raw AS (
    SELECT year AS raw_year FROM profitandloss
    UNION ALL SELECT year FROM balancesheet
    UNION ALL SELECT year FROM cashflow
), counts AS (
    SELECT raw_year, count(*) AS rows, trim(regexp_replace(raw_year, '[\t\r\n]', '', 'g')) AS t
    FROM raw GROUP BY raw_year
), std AS (
    SELECT raw_year, rows, t,
           CASE
               WHEN raw_year IS NULL OR t = '' THEN NULL
               WHEN upper(t) = 'TTM' THEN 'TTM'
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{2}$') THEN
                   substr(t, 1, 3) || ' ' || CAST(CASE WHEN CAST(substr(t, 5, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                                                  + CAST(substr(t, 5, 2) AS INTEGER) AS VARCHAR)
               WHEN regexp_matches(t, '^[A-Za-z]{3}-[0-9]{4}$') THEN substr(t, 1, 3) || ' ' || substr(t, 5, 4)
               WHEN regexp_matches(t, '^[0-9]{4}$') THEN 'Mar ' || t
               ELSE t
           END AS period_name
    FROM counts
), years AS (
    SELECT *,
           CASE WHEN regexp_extract(period_name, '([0-9]{4})', 1) <> ''
                THEN CAST(regexp_extract(period_name, '([0-9]{4})', 1) AS INTEGER) END AS fy_first4,
           CASE WHEN upper(t) = 'TTM' THEN 9999
                WHEN length(list_last(regexp_extract_all(t, '([0-9]{2,4})', 1))) = 2
                    THEN CAST(list_last(regexp_extract_all(t, '([0-9]{2,4})', 1)) AS INTEGER) + 2000
                ELSE TRY_CAST(list_last(regexp_extract_all(t, '([0-9]{2,4})', 1)) AS INTEGER)
           END AS fy_trailing
    FROM std
)
SELECT raw_year, period_name, fy_first4, fy_trailing,
       CASE WHEN period_name IS NULL THEN 'blank' WHEN period_name = 'TTM' THEN 'ttm'
            WHEN fy_first4 IS NOT NULL THEN 'ok' ELSE 'unparsed' END AS status,
       rows
FROM years
