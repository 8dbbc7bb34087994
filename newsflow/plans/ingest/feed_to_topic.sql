-- A message spells each character beyond U+FFFF as a pair of escapes.
SELECT poll_id, pos, uuid, published_at, title,
       list_reduce(
           regexp_extract_all(raw, '[\x{10000}-\x{10FFFF}]'),
           lambda doc, wide: replace(
               doc, wide, printf('\u%04X\u%04X', 55232 + unicode(wide) // 1024, 56320 + unicode(wide) % 1024)
           ),
           raw
       ) AS message
FROM ${feed_elements}
