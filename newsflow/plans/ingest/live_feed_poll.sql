SELECT poll_id, p.polled_at, if(body IS NULL, NULL, 200) AS http_status, status, served.* EXCLUDE (poll_id)
FROM feed_pages p
JOIN ${checked_pages} USING (poll_id)
LEFT JOIN ${feed_request} served USING (poll_id)
