WITH lacking AS (
    SELECT
        row_number() OVER () AS id, ts, request_id, channel_id, session_id,
        [p[6:] FOR p IN string_split(query, '&') IF starts_with(p, 'CMCD=')][1] AS encoded
    FROM cdn_log
    WHERE coalesce(cardinality(cmcd), 0) = 0
),
split AS (
    SELECT *, regexp_extract_all(try(url_decode(encoded)), '([^,"]|"[^"]*("|$))+') AS pieces
    FROM lacking
    WHERE NOT contains(regexp_replace(encoded, '%[0-9A-Fa-f]{2}', ' ', 'g'), '%')
),
entries AS (
    SELECT
        id, ts, request_id, channel_id, session_id,
        split_part(piece, '=', 1) AS key,
        regexp_replace(piece[strpos(piece, '=') + 1:], '(?s)^"(.*)"$', '\1') AS value
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split)
    WHERE strpos(piece, '=') > 1
    QUALIFY row_number() OVER (PARTITION BY id, key ORDER BY place DESC) = 1
)
SELECT
    ts, request_id, channel_id, session_id,
    count(*)::INTEGER AS pairs,
    string_agg(key || '=' || value, ';' ORDER BY key) AS cmcd_text
FROM entries
GROUP BY id, ts, request_id, channel_id, session_id
