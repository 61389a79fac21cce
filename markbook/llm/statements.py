"""Reference DuckDB SQL that the tests use to verify query results."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id AS doc_id, CAST(item.id AS varchar) AS item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS position
    FROM runs doc JOIN runs item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), summed AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN summed ON doc_id = id WHERE NOT is_item
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 5], ' ')
        FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
JOIN sets USING (doc_id)
"""

CHAT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), whole AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS transcript,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained,
        sum(12 + length(replace(replace(replace(
            role || chr(10) || text, '\', '..'), '###', '..'), '</turn>', '..'))) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256, CAST(chars AS bigint) AS formatted_chars
FROM whole
"""

INFILLED_DOCUMENTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        [CAST('0x' || substr(sha256(concat('1:', doc_id)), 8 * i + 1, 8) AS bigint)
            FOR i IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT *, len(units) AS n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90
            THEN 'plain' WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT doc_id, whole, n, form,
        coalesce(array_to_string(units[1:cuts[1]], ''), '') AS prefix,
        coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS suffix
    FROM cut
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""

# DuckDB has no CRC-32, so it is computed bit by bit; 3988292384 is its reflected polynomial.
IMPORTANCE_RANKS_SQL = r"""
WITH texts AS (
    SELECT false AS is_target, doc_id, text FROM documents
    UNION ALL SELECT true, NULL, text FROM benchmark
), words AS (
    SELECT is_target, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), spelled AS (
    SELECT word, flatten([[(CAST('0x' || octet AS bigint) >> i) & 1 FOR i IN range(8)]
        FOR octet IN regexp_extract_all(hex(word), '..')]) AS bits
    FROM (SELECT DISTINCT word FROM words)
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(list_prepend(4294967295, bits),
        lambda crc, next: xor(crc >> 1, 3988292384 * (xor(crc, next) & 1)))) % 10000 AS bucket
    FROM spelled
), features AS (
    SELECT is_target, doc_id, bucket FROM words JOIN hashed USING (word)
), counts AS (
    SELECT bucket, count_if(is_target)::double AS t, count_if(NOT is_target)::double AS s
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::bigint AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::bigint AS weight,
        CAST('0x' || left(sha256('2024:' || doc_id), 8) AS bigint)::double AS lot
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scored AS (
    SELECT *, weight + floor(-1000 * ln(-ln((lot + 0.5) / 4294967296)))::bigint AS score
    FROM weighed
), placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features >= 20 DESC, score DESC, doc_id) AS place,
        10 * count_if(n_features >= 20) OVER () // 100 AS wanted
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(place <= wanted, place, NULL) AS rank FROM placed
"""
