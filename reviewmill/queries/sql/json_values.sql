-- Every distinct raw value that should be JSON: its decoded text, its JSON type (null if it is not
-- strict JSON) and, for an object, its fields with the last value of a repeated key.
WITH raws AS (
    SELECT 'control' AS source, msg_value AS raw FROM control_messages
    UNION SELECT 'landing', raw_line FROM landing_lines
    UNION SELECT 'conf', encode(conf) FROM crawl_requests
    UNION SELECT 'body', encode(body) FROM crawl_responses
    UNION SELECT 'keywords', encode(keywords) FROM reviews
), decoded AS (
    SELECT source, raw, try(decode(raw)) AS text FROM raws WHERE text IS NOT NULL
    UNION ALL
    -- In hexadecimal: a run of whole UTF-8 characters, a cut-off character, or any other byte.
    SELECT source, raw,
           array_to_string(list_transform(
               regexp_extract_all(hex(raw),
                   '(?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)[89AB].'
                   || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)+'
                   || '|E0[AB].|ED[89].|E[1-9A-CEF][89AB].'
                   || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].)?|..'),
               lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')
    FROM raws
    WHERE try(decode(raw)) IS NULL
), typed AS (
    -- DuckDB also takes trailing commas, NaN and infinity, so look for them outside of strings.
    SELECT *,
           CASE WHEN json_valid(text) AND NOT regexp_matches(
                    regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN text::JSON END AS value
    FROM decoded
), taken_apart AS (
    SELECT *, json_type(value) AS kind, json_keys(value) AS names,
           json_extract(value, '$.*') AS items
    FROM typed
)
SELECT source, raw, text, value, kind,
       CASE WHEN kind = 'OBJECT' THEN map_from_entries(list_filter(
           list_zip(names, items),
           lambda pair, i: NOT list_contains(names[i + 1:], pair[1]))) END AS fields
FROM taken_apart
