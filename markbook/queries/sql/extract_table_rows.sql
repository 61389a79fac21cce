-- The cell texts of each page. This holds for tables whose rows and cells are closed and not
-- nested, with numeric and the most common named character entities.
WITH bodies AS (
    SELECT page_id,
           regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS markup,
           regexp_extract(markup, '(?s)<(?i:table)(?:[^>"]|"[^"]*")*? (?i:class)=["''](?:[^"'']* )?'
                                  || 'records-table[ "''].*?</(?i:table)>') AS results,
           regexp_extract_all(regexp_extract(results, '(?is)<tbody.*?</tbody>'),
                              '(?is)<tr[ >].*?</tr>') AS lines
    FROM result_pages
    WHERE ok
), marked_up AS (
    SELECT page_id, generate_subscripts(lines, 1)::INTEGER AS row_no,
           regexp_extract_all(unnest(lines), '(?is)<td[ >].*?</td>') AS elements
    FROM bodies
)
SELECT page_id, row_no, len(elements)::INTEGER AS cell_count,
       [regexp_replace(coalesce(array_to_string(
           [CASE WHEN piece LIKE '&#x%;' THEN chr(('0' || piece[3:-2])::INTEGER)
                 WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INTEGER)
                 ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                                    '&nbsp;': chr(160), '&aacute;': 'á'}[piece], piece) END
            FOR piece IN regexp_extract_all(regexp_replace(element, '<[^>]*>', '', 'g'),
                '&#?\w+;|&|[^&]+')],
           ''), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        FOR element IN elements] AS cells
FROM marked_up
