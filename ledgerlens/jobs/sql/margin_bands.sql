-- uses: warehouse_load
-- Net-margin band of every loaded profit-and-loss fact.
SELECT symbol, fiscal_year, period_name, net_margin,
       CASE WHEN net_margin > 0.2 THEN 'high' WHEN net_margin > 0.1 THEN 'good' WHEN net_margin > 0 THEN 'thin'
            ELSE 'loss' END AS band
FROM (SELECT *, CASE WHEN revenue <> 0 THEN CAST(net_profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS net_margin
      FROM fact_profit_loss)
