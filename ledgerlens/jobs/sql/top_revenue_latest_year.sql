-- uses: warehouse_load
-- The ten largest revenues of the greatest loaded fiscal year.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, symbol, period_name) AS INTEGER) AS rank,
       symbol, period_name, revenue, net_profit
FROM fact_profit_loss
WHERE fiscal_year = (SELECT max(fiscal_year) FROM fact_profit_loss)
ORDER BY revenue DESC, symbol, period_name
LIMIT 10
