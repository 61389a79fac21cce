-- Other spellings of discipline slugs and their standard names, in the order they are applied.
SELECT * FROM (VALUES
    (1, '100m-hurdles', '100-metres-hurdles'),
    (2, '110m-hurdles', '110-metres-hurdles'),
    (3, '400m-hurdles', '400-metres-hurdles'),
    (4, 'decathlon-u20', 'decathlon'),
    (5, 'decathlon-boys', 'decathlon'),
    (6, 'heptathlon-girls', 'heptathlon')) AS aliases (alias_no, alias_slug, target_slug)
