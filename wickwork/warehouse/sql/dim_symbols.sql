SELECT md5(symbol_code) AS symbol_id, symbol_code, base_asset_name, quote_asset, exchange, sector
FROM symbol_listings
