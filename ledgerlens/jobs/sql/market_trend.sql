-- uses: warehouse_load
-- Total revenue and net profit of the loaded facts per fiscal year.
SELECT fiscal_year, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(net_profit) AS DECIMAL(38,2)) AS total_net_profit, count(*) AS facts
FROM fact_profit_loss
GROUP BY fiscal_year
