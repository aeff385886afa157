-- Every delivered row with its body as text. Ill-formed UTF-8 is repaired on the hex digits: the
-- pattern takes a whole character or, failing that, the longest beginning of one.
SELECT
    event_id, headers, received_at, sender_ip, body AS body_bytes,
    headers['host'] AS host,
    headers['syslogtag'] AS syslogtag,
    headers['programname'] AS programname,
    coalesce(try(decode(body)), array_to_string(list_transform(
        regexp_extract_all(
            hex(body),
            '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'
        ),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
    ), '')) AS body
FROM raw_logs
