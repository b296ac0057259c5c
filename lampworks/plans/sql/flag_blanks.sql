SELECT listing_pos,
       coalesce(item_id IN ('', '0'), true) AS id_blank,
       coalesce(item_hash IN ('', '0'), true) AS hash_blank
FROM catalog_listings
