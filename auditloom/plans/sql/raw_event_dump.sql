-- uses: events_decoded
SELECT event_id, concat(
    'Event: header:{',
    array_to_string(list_transform(
        list_sort(map_entries(headers)),
        lambda entry: entry.key || '=' || coalesce(entry.value, 'null')
    ), ', '),
    '} body:',
    body
) AS line
FROM events_decoded
