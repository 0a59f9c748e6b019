SELECT
    symbol_code,
    row_number() OVER (ORDER BY symbol_code) AS rank_no,
    base_asset_name, quote_asset, exchange, sector
FROM symbol_listings
