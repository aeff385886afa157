-- uses: events_routed
SELECT event_id, no_addr, test_account FROM events_routed WHERE route = 'windows'
