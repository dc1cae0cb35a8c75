-- uses: checked_pages, checked_payloads
SELECT 'demand' AS feed, page_id AS source_id, pulled_at, reason, body FROM checked_pages WHERE reason IS NOT NULL
UNION ALL
SELECT 'weather', payload_id, pulled_at, reason, body FROM checked_payloads WHERE reason IS NOT NULL
