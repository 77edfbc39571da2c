-- The per-SKU sales file landed twice.
SELECT * FROM sku_daily_sales UNION ALL SELECT * FROM sku_daily_sales
