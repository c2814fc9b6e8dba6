-- uses: company_dimension
-- Distinct sectors of the current companies, numbered in code-point order of the name.
SELECT CAST(row_number() OVER (ORDER BY sector_name) AS INTEGER) AS sector_id, sector_name
FROM (SELECT DISTINCT sector_name FROM dim_company WHERE sector_name IS NOT NULL)
