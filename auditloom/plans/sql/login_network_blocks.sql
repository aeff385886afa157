WITH texts AS (
    SELECT remote_ip AS address FROM login_history
    UNION
    SELECT split_part(block_cidr, '/', 1) FROM net_blocks
), spelled AS (
    -- Each piece becomes its bits, '::' becomes '_' and anything malformed '?'.
    SELECT address, array_to_string(list_transform(
        string_split(regexp_replace(regexp_replace(
            replace(replace(address, '_', '?'), '::', ':_:'), '^:_', '_'), '_:$', '_'
        ), ':'),
        lambda piece: CASE
            WHEN piece = '_' THEN '_'
            WHEN regexp_full_match(piece, '[0-9A-Fa-f]{1,4}')
                THEN lpad(bin(try_cast('0x' || piece AS INT)), 16, '0')
            WHEN regexp_full_match(piece || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
                THEN array_to_string(list_transform(
                    string_split(piece, '.'), lambda n: lpad(bin(try_cast(n AS INT)), 8, '0')
                ), '')
            ELSE '?'
        END
    ), '') AS digits
    FROM texts
    WHERE NOT regexp_matches(address, '\..*:')
), addresses AS (
    SELECT address, replace(digits, '_', repeat('0', 129 - length(digits))) AS bits
    FROM spelled
    WHERE CASE
        WHEN NOT regexp_full_match(digits, '[01]*_?[01]*') THEN false
        WHEN contains(digits, '_') THEN length(digits) <= 113
        ELSE length(digits) = if(contains(address, ':'), 128, 32)
    END
), blocks AS (
    SELECT *, try_cast(split_part(block_cidr, '/', 2) AS INT) AS size
    FROM net_blocks JOIN addresses ON address = split_part(block_cidr, '/', 1)
    WHERE regexp_full_match(block_cidr, '[^/]+/\d+') AND size <= length(bits)
), holders AS (
    SELECT DISTINCT ON (a.address) a.address, block_id, net_name, geo_region
    FROM addresses a
    JOIN blocks b ON length(a.bits) = length(b.bits) AND starts_with(a.bits, left(b.bits, size))
    ORDER BY size DESC, block_id DESC
)
SELECT remote_ip, count(DISTINCT event_id) AS n_events, block_id, net_name, geo_region
FROM login_history LEFT JOIN holders ON address = remote_ip
WHERE remote_ip IS NOT NULL
GROUP BY ALL
