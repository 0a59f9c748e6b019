SELECT * FROM ${technical_analysis} WHERE trade_date = '2025-04-03'
