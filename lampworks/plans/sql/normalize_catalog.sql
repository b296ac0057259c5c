SELECT listing_pos, source_url, 'bms' AS item_type, bmsid AS item_id, md5 AS item_hash, level, title
FROM wide_listings
