-- uses: warehouse_load, company_dimension
-- Per sector over all loaded periods: mean revenue, total net profit, mean margin and distinct companies.
SELECT d.sector_name, avg(CAST(f.revenue AS DOUBLE)) AS avg_revenue,
       CAST(sum(f.net_profit) AS DECIMAL(38,2)) AS total_net_profit,
       avg(CAST(f.net_profit_margin_pct AS DOUBLE)) AS avg_margin_pct, count(DISTINCT f.symbol) AS companies
FROM fact_profit_loss f JOIN dim_company d ON f.symbol = d.symbol
GROUP BY d.sector_name
ORDER BY total_net_profit DESC, d.sector_name ASC NULLS LAST
