-- uses: company_dimension
-- Companies per sector of the sector dimension (every sector comes from at least one company).
SELECT CAST(row_number() OVER (ORDER BY sector_name) AS INTEGER) AS sector_id, sector_name, count(*) AS companies
FROM dim_company
WHERE sector_name IS NOT NULL
GROUP BY sector_name
