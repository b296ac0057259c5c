SELECT CAST(row_number() OVER (ORDER BY entry_pos) - 1 AS INTEGER) AS ordinal, entry_pos, url
FROM source_index WHERE contains(url, '//diff.example.org')
